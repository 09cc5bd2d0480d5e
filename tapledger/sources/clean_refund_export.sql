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
  FROM credit_refunds)
SELECT refund_id, chip_id, amount_minor, email, country, bank_code, bank_name, request_source, created_ts, approved_ts,
       list_filter([CASE WHEN NOT (amount_text IS NULL OR trim(amount_text) = '') AND amount_minor IS NULL THEN 'amount' END,
                    CASE WHEN NOT (created_text IS NULL OR trim(created_text) = '') AND created_ts IS NULL THEN 'created_at' END,
                    CASE WHEN NOT (approved_text IS NULL OR trim(approved_text) = '') AND approved_ts IS NULL THEN 'approved_at' END],
                   lambda x: x IS NOT NULL) AS failed_fields
FROM r
