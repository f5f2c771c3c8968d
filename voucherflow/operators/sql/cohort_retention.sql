{{_cohorts}}
, active AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, r.order_month) AS BIGINT) AS months_since_first,
    count(DISTINCT r.user_uuid) AS active_customers
  FROM cohort_rows r JOIN cohort_of c USING (user_uuid) GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort_of GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since_first, a.active_customers, s.cohort_size,
  round(a.active_customers * 100.0 / s.cohort_size, 2) AS retention_pct
FROM active a JOIN sizes s USING (cohort_month)
