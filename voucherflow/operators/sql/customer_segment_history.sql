, days AS (
  SELECT DISTINCT user_uuid, operational_view_date AS d FROM orders
  WHERE user_uuid IS NOT NULL AND operational_view_date < DATE '2025-03-01'
),
gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY user_uuid ORDER BY d) > 365 AS returned FROM days),
known AS (
  SELECT user_uuid, d, min(d) OVER (PARTITION BY user_uuid) AS first_day,
    count(*) FILTER (WHERE returned) OVER (PARTITION BY user_uuid ORDER BY d) AS reactivations
  FROM gaps
),
calendar AS (
  SELECT user_uuid, CAST(unnest(generate_series(min(d) + 1, DATE '2025-03-01', INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY user_uuid
),
daily AS (
  SELECT c.user_uuid, c.day,
    CASE WHEN c.day - k.d > 365 THEN 'churned' WHEN k.first_day >= c.day - 90 THEN 'new'
      WHEN k.reactivations > 0 THEN 'reactivated' ELSE 'regular' END AS customer_segment
  FROM calendar c ASOF JOIN known k ON c.user_uuid = k.user_uuid AND c.day > k.d
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_uuid ORDER BY day)
    - row_number() OVER (PARTITION BY user_uuid, customer_segment ORDER BY day) AS run
  FROM daily
)
SELECT user_uuid, min(day) AS valid_from, max(day) AS valid_to, customer_segment
FROM numbered GROUP BY user_uuid, customer_segment, run
