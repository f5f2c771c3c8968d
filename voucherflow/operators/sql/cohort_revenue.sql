{{_cohorts}}
, m AS (
  SELECT c.cohort_month, r.order_month, count(DISTINCT r.user_uuid) AS customers, sum(r.g) AS g
  FROM cohort_rows r JOIN cohort_of c USING (user_uuid) GROUP BY 1, 2
)
SELECT cohort_month, order_month, customers, round(g, 2) AS gross_bookings_usd,
  round(sum(g) OVER (PARTITION BY cohort_month ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_gross_usd
FROM m
