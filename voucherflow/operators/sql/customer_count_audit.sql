{{_customer_model}}
SELECT 'raw' AS layer, count(DISTINCT user_uuid) FILTER (WHERE user_uuid <> '') AS distinct_users,
  count(*) FILTER (WHERE user_uuid IS NULL OR user_uuid = '') AS null_user_rows FROM raw_union
UNION ALL SELECT 'standardised', count(DISTINCT user_uuid) FILTER (WHERE user_uuid <> ''),
  count(*) FILTER (WHERE user_uuid IS NULL OR user_uuid = '') FROM standardised
UNION ALL SELECT 'orders', count(DISTINCT user_uuid) FILTER (WHERE user_uuid <> ''),
  count(*) FILTER (WHERE user_uuid IS NULL OR user_uuid = '') FROM orders
UNION ALL SELECT 'master_customer', count(*), 0 FROM master_customer
