, nr_gaps AS (
  SELECT user_uuid, order_uuid, operational_view_date,
    gross_bookings_operational * fx_rate_loc_to_usd_fxn AS usd,
    lag(operational_view_date) OVER (
      PARTITION BY user_uuid ORDER BY operational_view_date ASC NULLS FIRST, order_uuid ASC NULLS FIRST
    ) AS prev
  FROM orders WHERE last_status IS NOT NULL AND last_status <> 'refunded'
),
nr_classified AS (
  SELECT *, CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month,
    CASE WHEN prev IS NULL THEN 'activation'
         WHEN operational_view_date - prev > 365 THEN 'reactivation'
         ELSE 'retained' END AS order_type
  FROM nr_gaps
)
