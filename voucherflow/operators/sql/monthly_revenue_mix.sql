{{_revenue}}
SELECT order_month, order_type, count(DISTINCT user_uuid) AS customers, count(*) AS orders,
  round(sum(usd), 2) AS gross_bookings_usd,
  round(sum(usd) * 100.0 / nullif(sum(sum(usd)) OVER (PARTITION BY order_month), 0), 2) AS share_pct
FROM nr_classified GROUP BY order_month, order_type
