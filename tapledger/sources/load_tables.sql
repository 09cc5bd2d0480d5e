SELECT 'transactions' AS table_name, count(*) AS row_count FROM transactions
UNION ALL
SELECT 'transaction_items' AS table_name, count(*) AS row_count FROM transaction_items
UNION ALL
SELECT 'chips' AS table_name, count(*) AS row_count FROM chips
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL
SELECT 'credit_refunds' AS table_name, count(*) AS row_count FROM credit_refunds
UNION ALL
SELECT 'online_orders' AS table_name, count(*) AS row_count FROM online_orders
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'merchants' AS table_name, count(*) AS row_count FROM merchants
UNION ALL
SELECT 'deals' AS table_name, count(*) AS row_count FROM deals
UNION ALL
SELECT 'places' AS table_name, count(*) AS row_count FROM places
UNION ALL
SELECT 'lineup' AS table_name, count(*) AS row_count FROM lineup
UNION ALL
SELECT 'brand_rules' AS table_name, count(*) AS row_count FROM brand_rules
