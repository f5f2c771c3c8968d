, gaps AS (
  SELECT order_uuid, user_uuid, operational_view_date, prev_order_date,
    CAST(operational_view_date - prev_order_date AS BIGINT) AS days_since_prev_order
  FROM (
    SELECT order_uuid, user_uuid, operational_view_date,
      lag(operational_view_date) OVER (
        PARTITION BY user_uuid ORDER BY operational_view_date ASC NULLS FIRST, order_uuid ASC NULLS FIRST
      ) AS prev_order_date
    FROM orders WHERE user_uuid IS NOT NULL
  )
),
classified AS (
  SELECT *, CASE WHEN prev_order_date IS NULL THEN 'activation'
                 WHEN days_since_prev_order > 365 THEN 'reactivation'
                 ELSE 'retained' END AS order_type
  FROM gaps
)
