SELECT CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month, customer_country,
  count(*) AS orders, count(*) FILTER (WHERE last_status = 'refunded') AS refunds,
  round(sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn), 2) AS gross_bookings_usd,
  round(sum(margin_1_operational * fx_rate_loc_to_usd_fxn), 2) AS margin_1_usd
FROM orders GROUP BY 1, 2
