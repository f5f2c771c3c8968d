SELECT parent_order_uuid, count(*) AS lines, count(DISTINCT user_uuid) AS customers,
  min(operational_view_date) AS first_date, max(operational_view_date) AS last_date,
  round(sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn), 2) AS gross_bookings_usd,
  count(*) FILTER (WHERE last_status = 'refunded') AS refunded_lines
FROM orders WHERE parent_order_uuid IS NOT NULL GROUP BY parent_order_uuid
