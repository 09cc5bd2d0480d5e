WITH pre AS (SELECT DISTINCT chip_id FROM transactions
             WHERE txn_type = 'topup' AND payment_method = 'online' AND amount > 0),
o AS (SELECT chip_id, chip_id IN (SELECT chip_id FROM pre) AS preloaded FROM chips WHERE chip_type = 'Online')
SELECT count(*) AS online_chips, count(*) FILTER (WHERE preloaded) AS preloaded_chips,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE preloaded) AS DOUBLE) * 100 / count(*) END AS preload_share
FROM o
