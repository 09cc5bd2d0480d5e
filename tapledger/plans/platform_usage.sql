WITH acc AS (SELECT c.chip_id, a.request_source AS a_source FROM chips c JOIN accounts a USING (account_id)),
eo AS (SELECT chip_id, request_source AS eo_source FROM (
         SELECT chip_id, request_source, row_number() OVER (PARTITION BY chip_id ORDER BY created_at DESC, order_id DESC) AS rn
         FROM online_orders WHERE chip_id IS NOT NULL) WHERE rn = 1),
br AS (SELECT chip_id, request_source AS br_source FROM (
         SELECT chip_id, request_source, refund_id,
                row_number() OVER (PARTITION BY chip_id ORDER BY
                  coalesce(try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S'),
                           try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%f'),
                           try_strptime(trim(created_at), '%d.%m.%Y %H:%M')) DESC NULLS LAST, refund_id DESC) AS rn
         FROM credit_refunds) WHERE rn = 1),
s AS (SELECT coalesce(acc.a_source, eo.eo_source, br.br_source, 'unknown') AS source
      FROM chips c LEFT JOIN acc USING (chip_id) LEFT JOIN eo USING (chip_id) LEFT JOIN br USING (chip_id))
SELECT source, count(*) AS customer_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM s GROUP BY 1
