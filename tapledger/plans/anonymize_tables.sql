SELECT 'accounts' AS table_name, account_id AS row_key, 'first_name' AS column_name, first_name AS original_value FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, account_id AS row_key, 'last_name' AS column_name, last_name AS original_value FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, account_id AS row_key, 'email' AS column_name, email AS original_value FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, account_id AS row_key, 'phone' AS column_name, phone AS original_value FROM accounts
UNION ALL
SELECT 'merchants' AS table_name, vendor_id AS row_key, 'legal_name' AS column_name, legal_name AS original_value FROM merchants
UNION ALL
SELECT 'places' AS table_name, place_id AS row_key, 'name' AS column_name, name AS original_value FROM places
