WITH cd AS (SELECT DISTINCT chip_id, CAST(created_at - INTERVAL 6 HOUR AS DATE) AS day
            FROM transactions WHERE chip_id IS NOT NULL),
a AS (SELECT day, count(*) AS active_chips FROM cd GROUP BY 1),
f AS (SELECT day, count(*) AS new FROM (SELECT chip_id, min(day) AS day FROM cd GROUP BY 1) GROUP BY 1)
SELECT a.day, a.active_chips, (sum(coalesce(f.new, 0)) OVER (ORDER BY a.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_chips
FROM a LEFT JOIN f USING (day)
