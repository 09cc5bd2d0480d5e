WITH tx AS (SELECT DISTINCT txn_id, txn_type FROM transactions)
SELECT txn_type, false AS is_total, count(*) AS transaction_count FROM tx GROUP BY txn_type
UNION ALL
SELECT NULL, true, count(*) FROM tx
