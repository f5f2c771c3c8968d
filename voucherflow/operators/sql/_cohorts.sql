, cohort_rows AS (
  SELECT user_uuid, CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month,
    gross_bookings_operational * fx_rate_loc_to_usd_fxn AS g
  FROM orders WHERE user_uuid IS NOT NULL AND operational_view_date IS NOT NULL
),
cohort_of AS (SELECT user_uuid, min(order_month) AS cohort_month FROM cohort_rows GROUP BY user_uuid)
