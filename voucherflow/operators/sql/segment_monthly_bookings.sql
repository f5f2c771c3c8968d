{{_customer_model}}
SELECT CAST(date_trunc('month', o.operational_view_date) AS DATE) AS order_month, c.customer_segment,
  count(DISTINCT o.user_uuid) AS customers, count(*) AS orders,
  round(sum(o.gross_bookings_operational * o.fx_rate_loc_to_usd_fxn), 2) AS gross_bookings_usd
FROM orders o JOIN master_customer c ON o.user_uuid = c.user_uuid
GROUP BY 1, 2
