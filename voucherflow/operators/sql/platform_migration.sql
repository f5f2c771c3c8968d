{{_customer_model}}
SELECT first_platform, primary_platform, count(*) AS customers,
  count(*) FILTER (WHERE is_multi_platform) AS multi_platform_customers
FROM master_customer GROUP BY first_platform, primary_platform
