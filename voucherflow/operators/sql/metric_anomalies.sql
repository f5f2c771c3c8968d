, placed AS (
  SELECT *, gross_bookings_operational * fx_rate_loc_to_usd_fxn AS usd FROM orders
  WHERE operational_view_date IS NOT NULL AND customer_country <> ''
),
calendar AS (
  SELECT customer_country, min(operational_view_date) AS first_day,
    CAST(unnest(generate_series(min(operational_view_date), (SELECT max(operational_view_date) FROM placed), INTERVAL 1 DAY)) AS DATE) AS day
  FROM placed GROUP BY customer_country
),
daily AS (
  SELECT c.customer_country, c.first_day, c.day, CAST(count(p.customer_country) AS DOUBLE) AS orders,
    CAST(count(DISTINCT p.user_uuid) AS DOUBLE) AS customers, coalesce(sum(p.usd), 0) AS gross_bookings_usd
  FROM calendar c LEFT JOIN placed p ON p.customer_country = c.customer_country AND p.operational_view_date = c.day
  GROUP BY ALL
),
figures AS (UNPIVOT daily ON orders, customers, gross_bookings_usd INTO NAME metric VALUE value),
typical AS (
  SELECT f.customer_country, f.day, f.metric, f.value, median(b.value) AS expected, list(b.value) AS before
  FROM figures f JOIN figures b
    ON b.customer_country = f.customer_country AND b.metric = f.metric AND b.day BETWEEN f.day - 56 AND f.day - 1
  WHERE f.day - f.first_day >= 56 GROUP BY ALL
),
judged AS (
  SELECT * EXCLUDE (before), list_median(list_transform(before, lambda v: abs(v - expected))) AS spread FROM typical
)
SELECT customer_country, day AS operational_view_date, metric, value, expected, spread
FROM judged WHERE expected > 0 AND spread > 0 AND abs(value - expected) > 8 * spread
