{{_customer_model}}
SELECT count(*) AS total_customers, count(DISTINCT user_uuid) AS distinct_uuids,
  count(*) FILTER (WHERE gross_bookings_usd IS NULL) AS null_bookings,
  count(*) FILTER (WHERE first_order_date IS NULL) AS null_first_date,
  count(*) FILTER (WHERE customer_segment IS NULL) AS null_segment,
  min(first_order_date) AS earliest_customer, max(first_order_date) AS latest_customer
FROM master_customer
