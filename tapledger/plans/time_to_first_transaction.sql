WITH tx AS (SELECT DISTINCT txn_id, chip_id, txn_type, created_at FROM transactions WHERE chip_id IS NOT NULL),
reg AS (SELECT chip_id, min(created_at) AS reg_at FROM tx WHERE txn_type = 'chip_register' GROUP BY 1),
f AS (SELECT tx.chip_id, min(tx.created_at) AS first, any_value(reg.reg_at) AS reg_at
      FROM tx JOIN reg USING (chip_id) WHERE tx.txn_type <> 'chip_register' AND tx.created_at >= reg.reg_at GROUP BY 1),
pc AS (SELECT f.chip_id, c.chip_type, CAST(floor(date_diff('microsecond', reg_at, first) / 60000000.0) AS BIGINT) AS minutes
       FROM f LEFT JOIN chips c USING (chip_id)),
cnt AS (SELECT chip_type, minutes, count(*) AS c FROM pc GROUP BY 1, 2),
mode_t AS (SELECT chip_type, minutes AS mode_minutes FROM (
             SELECT chip_type, minutes, row_number() OVER (PARTITION BY chip_type ORDER BY c DESC, minutes) AS rn FROM cnt) WHERE rn = 1),
tot_cnt AS (SELECT minutes, sum(c) AS c FROM cnt GROUP BY 1),
mode_all AS (SELECT minutes AS mode_minutes FROM tot_cnt ORDER BY c DESC, minutes LIMIT 1),
per AS (SELECT chip_type, false AS is_total, count(*) AS chip_count, avg(minutes) AS mean_minutes,
               median(minutes)::DOUBLE AS median_minutes, max(minutes) AS max_minutes FROM pc GROUP BY 1),
al AS (SELECT NULL::VARCHAR AS chip_type, true AS is_total, count(*) AS chip_count, avg(minutes) AS mean_minutes,
              median(minutes)::DOUBLE AS median_minutes, max(minutes) AS max_minutes FROM pc)
SELECT per.chip_type, per.is_total, per.chip_count, per.mean_minutes, mode_t.mode_minutes, per.median_minutes, per.max_minutes
FROM per LEFT JOIN mode_t ON mode_t.chip_type IS NOT DISTINCT FROM per.chip_type
UNION ALL
SELECT al.chip_type, al.is_total, al.chip_count, al.mean_minutes, (SELECT mode_minutes FROM mode_all), al.median_minutes, al.max_minutes
FROM al
