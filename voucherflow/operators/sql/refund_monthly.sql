SELECT CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month, platform,
  count(*) AS orders, count(*) FILTER (WHERE last_status = 'refunded') AS refunds,
  round(CAST(count(*) FILTER (WHERE last_status = 'refunded') AS DOUBLE) / count(*), 4) AS refund_rate,
  round(sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn) FILTER (WHERE last_status = 'refunded'), 2) AS refunded_gross_usd
FROM orders GROUP BY 1, 2
