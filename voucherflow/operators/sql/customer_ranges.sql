{{_customer_model}}
SELECT min(total_orders) AS min_orders, max(total_orders) AS max_orders,
  round(avg(total_orders), 2) AS avg_orders,
  min(gross_bookings_usd) AS min_bookings_usd, max(gross_bookings_usd) AS max_bookings_usd
FROM master_customer
