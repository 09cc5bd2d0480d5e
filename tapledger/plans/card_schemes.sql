WITH tx AS (SELECT DISTINCT * FROM transactions WHERE amount > 0),
p AS (
  SELECT 'onsite' AS channel, card_brand FROM tx WHERE payment_method = 'card'
  UNION ALL
  SELECT 'online', card_brand FROM tx WHERE txn_type = 'topup' AND payment_method = 'online' AND card_brand IS NOT NULL
  UNION ALL
  SELECT 'online', card_brand FROM online_orders WHERE payment_method = 'card')
SELECT false AS by_channel, NULL::VARCHAR AS channel, card_brand, count(*) AS payment_count FROM p GROUP BY card_brand
UNION ALL
SELECT true, channel, card_brand, count(*) FROM p GROUP BY channel, card_brand
