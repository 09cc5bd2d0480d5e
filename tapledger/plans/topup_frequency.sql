WITH tu AS (SELECT DISTINCT txn_id, chip_id FROM transactions
            WHERE txn_type = 'topup' AND amount > 0 AND payment_method IN ('card', 'cash', 'vip')),
n AS (SELECT chip_id, count(*) AS n FROM tu GROUP BY 1)
SELECT c.chip_type, coalesce(n.n, 0)::BIGINT AS onsite_topup_count, count(*) AS count
FROM chips c LEFT JOIN n USING (chip_id) GROUP BY 1, 2
