SELECT CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month, count(*) AS rows,
  count(DISTINCT regexp_replace(order_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS distinct_orders,
  sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn) AS gross_bookings_usd
FROM typed WHERE source_file = '2024_2025' GROUP BY 1
