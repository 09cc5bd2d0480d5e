WITH r AS (
  SELECT refund_id, chip_id,
         CASE WHEN regexp_full_match(regexp_replace(amount, '[ ' || chr(160) || chr(8239) || ']', '', 'g'), '[+-]?\d+([.,]\d{1,2})?')
              THEN CAST(CAST(replace(regexp_replace(amount, '[ ' || chr(160) || chr(8239) || ']', '', 'g'), ',', '.') AS DECIMAL(38, 2)) * 100 AS BIGINT)
         END AS amount_minor,
         email, country, bank_code, bank_name, request_source,
         CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%f')
              WHEN regexp_full_match(trim(created_at), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(trim(created_at), '%d.%m.%Y %H:%M')
         END AS created_ts,
         CASE WHEN regexp_full_match(trim(approved_at), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(approved_at), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(approved_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN try_strptime(trim(approved_at), '%Y-%m-%dT%H:%M:%S.%f')
              WHEN regexp_full_match(trim(approved_at), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(trim(approved_at), '%d.%m.%Y %H:%M')
         END AS approved_ts,
         amount AS amount_text, created_at AS created_text, approved_at AS approved_text
  FROM credit_refunds),
lr AS (SELECT *, row_number() OVER (PARTITION BY chip_id ORDER BY created_ts DESC NULLS LAST, refund_id DESC) AS rn FROM r),
agg AS (SELECT chip_id, count(*) AS br_request_count,
              coalesce(sum(amount_minor) FILTER (WHERE approved_ts IS NOT NULL), 0)::BIGINT AS br_amount FROM r GROUP BY 1)
SELECT agg.chip_id, agg.br_request_count, agg.br_amount,
       CASE WHEN strpos(trim(lr.email), '@') > 0 THEN lower(string_split(trim(lr.email), '@')[-1]) END AS br_email_domain,
       lr.country AS br_country, lr.request_source AS br_source, lr.bank_name AS br_bank,
       lr.created_ts AS br_created_at, lr.approved_ts AS br_approved_at
FROM agg JOIN lr ON lr.chip_id = agg.chip_id AND lr.rn = 1
