WITH acc AS (
  SELECT c.chip_id,
         CASE WHEN strpos(trim(a.email), '@') > 0 THEN lower(string_split(trim(a.email), '@')[-1]) END AS a_email_domain,
         a.country AS a_country, a.request_source AS a_source
  FROM chips c JOIN accounts a USING (account_id)),
eo AS (SELECT chip_id, payment_method AS eo_method, card_brand AS eo_card_brand, request_source AS eo_source FROM (
         SELECT *, row_number() OVER (PARTITION BY chip_id ORDER BY created_at DESC, order_id DESC) AS rn
         FROM online_orders WHERE chip_id IN (SELECT chip_id FROM chips)) WHERE rn = 1)
SELECT coalesce(acc.chip_id, eo.chip_id) AS chip_id, a_email_domain, a_country, a_source, eo_method, eo_card_brand, eo_source
FROM acc FULL JOIN eo ON acc.chip_id = eo.chip_id
