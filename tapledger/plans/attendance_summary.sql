WITH cd AS (SELECT DISTINCT chip_id, CAST(created_at - INTERVAL 6 HOUR AS DATE) AS day
            FROM transactions WHERE chip_id IS NOT NULL),
a AS (SELECT day, count(*) AS active_chips FROM cd GROUP BY 1),
b AS (SELECT day, active_chips FROM a ORDER BY active_chips DESC, day LIMIT 1)
SELECT (SELECT count(DISTINCT chip_id) FROM cd) AS total_customers,
       (SELECT day FROM b) AS busiest_day, (SELECT active_chips FROM b) AS busiest_day_chips
