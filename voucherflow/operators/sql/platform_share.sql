, t AS (SELECT CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month, platform,
          gross_bookings_operational * fx_rate_loc_to_usd_fxn AS g
        FROM orders WHERE last_status IS NOT NULL AND last_status <> 'refunded')
SELECT order_month, platform, count(*) AS orders, round(sum(g), 2) AS gross_bookings_usd,
  round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY order_month), 2) AS order_share_pct,
  round(sum(g) * 100.0 / nullif(sum(sum(g)) OVER (PARTITION BY order_month), 0), 2) AS bookings_share_pct
FROM t GROUP BY order_month, platform
