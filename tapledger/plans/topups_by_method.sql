WITH tx AS (SELECT DISTINCT txn_id, payment_method, amount FROM transactions WHERE txn_type = 'topup' AND amount > 0),
g AS (
  SELECT payment_method, false AS is_total, count(*) AS topup_count, sum(amount)::BIGINT AS topup_value FROM tx GROUP BY 1
  UNION ALL
  SELECT NULL, true, count(*), coalesce(sum(amount), 0)::BIGINT FROM tx)
SELECT payment_method, is_total, topup_count, topup_value,
       CAST(topup_count AS DOUBLE) * 100 / NULLIF(max(CASE WHEN is_total THEN topup_count END) OVER (), 0) AS count_share,
       CAST(topup_value AS DOUBLE) * 100 / NULLIF(max(CASE WHEN is_total THEN topup_value END) OVER (), 0) AS value_share
FROM g
