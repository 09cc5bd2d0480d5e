WITH tx AS (SELECT DISTINCT txn_id, chip_id, txn_type, created_at FROM transactions WHERE chip_id IS NOT NULL),
d AS (SELECT chip_id, CAST(created_at - INTERVAL 6 HOUR AS DATE) AS day,
             min(created_at) FILTER (WHERE txn_type = 'chip_register') AS reg_at,
             min(created_at) FILTER (WHERE txn_type <> 'chip_register') AS first,
             max(created_at) FILTER (WHERE txn_type <> 'chip_register') AS last,
             count(*) FILTER (WHERE txn_type <> 'chip_register') AS n
      FROM tx GROUP BY 1, 2)
SELECT chip_id, min(reg_at) AS reg_at, min(first) AS first_trx, max(last) AS last_trx, sum(n)::BIGINT AS t_count,
       count(*) FILTER (WHERE n > 0) AS days_active,
       coalesce(sum(date_diff('microsecond', first, last) / 3600000000.0::DOUBLE), 0.0) AS hours_active
FROM d GROUP BY 1
