SELECT chip_type, count(*) AS chip_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM chips GROUP BY 1
