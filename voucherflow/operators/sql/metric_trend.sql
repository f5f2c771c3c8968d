, m AS (
  SELECT CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month, count(*) AS orders,
    count(DISTINCT user_uuid) AS customers, sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn) AS g
  FROM orders WHERE last_status IS NOT NULL AND last_status <> 'refunded' AND operational_view_date IS NOT NULL
  GROUP BY 1
)
SELECT c.order_month, c.orders, c.customers, round(c.g, 2) AS gross_bookings_usd,
  p.orders AS prev_orders, p.customers AS prev_customers, round(p.g, 2) AS prev_gross_bookings_usd,
  round((c.g - p.g) * 100.0 / nullif(p.g, 0), 2) AS gross_change_pct
FROM m c LEFT JOIN m p ON p.order_month = CAST(c.order_month - INTERVAL 1 MONTH AS DATE)
