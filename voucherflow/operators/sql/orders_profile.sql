SELECT count(*) AS total_rows, count(DISTINCT user_uuid) AS distinct_users, count(DISTINCT order_uuid) AS distinct_orders,
  min(operational_view_date) AS min_date, max(operational_view_date) AS max_date,
  count(*) FILTER (WHERE customer_country IS NULL) AS null_country,
  count(*) FILTER (WHERE platform IS NULL) AS null_platform
FROM orders
