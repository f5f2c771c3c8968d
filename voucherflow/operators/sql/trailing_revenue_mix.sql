{{_revenue}}
SELECT order_type, count(DISTINCT user_uuid) AS customers, count(*) AS orders,
  round(sum(usd), 2) AS gross_bookings_usd,
  round(sum(usd) * 100.0 / nullif(sum(sum(usd)) OVER (), 0), 2) AS share_pct
FROM nr_classified
WHERE operational_view_date >= CAST((SELECT max(operational_view_date) FROM orders) - INTERVAL 6 MONTH AS DATE)
GROUP BY order_type
