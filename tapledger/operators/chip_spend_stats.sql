WITH tx AS (SELECT DISTINCT txn_id, chip_id, txn_type, payment_method, card_brand, amount FROM transactions
            WHERE chip_id IS NOT NULL AND txn_type IN ('order', 'topup')),
chips_ AS (SELECT DISTINCT chip_id FROM tx),
o AS (SELECT chip_id, count(*) AS o_count, sum(amount) AS o_total, max(amount) AS o_max, avg(amount) AS o_mean
      FROM tx WHERE txn_type = 'order' GROUP BY 1),
om AS (SELECT chip_id, amount AS o_mode FROM (
         SELECT chip_id, amount, row_number() OVER (PARTITION BY chip_id ORDER BY count(*) DESC, amount) AS rn
         FROM tx WHERE txn_type = 'order' GROUP BY chip_id, amount) WHERE rn = 1),
os AS (SELECT chip_id, avg(amount) AS os_mean FROM tx WHERE txn_type = 'order' AND amount > 0 GROUP BY 1),
osm AS (SELECT chip_id, amount AS os_mode FROM (
          SELECT chip_id, amount, row_number() OVER (PARTITION BY chip_id ORDER BY count(*) DESC, amount) AS rn
          FROM tx WHERE txn_type = 'order' AND amount > 0 GROUP BY chip_id, amount) WHERE rn = 1),
tu AS (SELECT chip_id, count(*) AS tu_count, sum(amount) AS tu_total, max(amount) AS tu_max, avg(amount) AS tu_mean
       FROM tx WHERE txn_type = 'topup' GROUP BY 1),
tum AS (SELECT chip_id, amount AS tu_mode FROM (
          SELECT chip_id, amount, row_number() OVER (PARTITION BY chip_id ORDER BY count(*) DESC, amount) AS rn
          FROM tx WHERE txn_type = 'topup' GROUP BY chip_id, amount) WHERE rn = 1),
br AS (SELECT chip_id, card_brand AS tu_card_brand FROM (
         SELECT chip_id, card_brand, row_number() OVER (PARTITION BY chip_id ORDER BY count(*) DESC, card_brand) AS rn
         FROM tx WHERE txn_type = 'topup' AND payment_method = 'card' AND card_brand IS NOT NULL
         GROUP BY chip_id, card_brand) WHERE rn = 1)
SELECT c.chip_id, coalesce(o.o_count, 0) AS o_count, coalesce(o.o_total, 0)::BIGINT AS o_total, o.o_max, o.o_mean, om.o_mode,
       os.os_mean, osm.os_mode, coalesce(tu.tu_count, 0) AS tu_count, coalesce(tu.tu_total, 0)::BIGINT AS tu_total,
       tu.tu_max, tu.tu_mean, tum.tu_mode, br.tu_card_brand
FROM chips_ c LEFT JOIN o USING (chip_id) LEFT JOIN om USING (chip_id) LEFT JOIN os USING (chip_id) LEFT JOIN osm USING (chip_id)
     LEFT JOIN tu USING (chip_id) LEFT JOIN tum USING (chip_id) LEFT JOIN br USING (chip_id)
