, ltv_rows AS (
  SELECT user_uuid, CAST(date_trunc('month', operational_view_date) AS DATE) AS order_month,
    margin_1_operational * fx_rate_loc_to_usd_fxn AS m
  FROM orders WHERE user_uuid IS NOT NULL AND operational_view_date IS NOT NULL
),
ltv_cohort AS (SELECT user_uuid, min(order_month) AS cohort_month FROM ltv_rows GROUP BY user_uuid),
ltv_offsets AS (
  SELECT c.cohort_month,
    CAST((year(r.order_month) - year(c.cohort_month)) * 12 + month(r.order_month) - month(c.cohort_month) AS BIGINT)
      AS months_since_first,
    count(DISTINCT r.user_uuid) AS active_customers, sum(r.m) AS m
  FROM ltv_rows r JOIN ltv_cohort c USING (user_uuid) GROUP BY 1, 2
),
ltv AS (
  SELECT *,
    max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
    sum(m) OVER (PARTITION BY cohort_month ORDER BY months_since_first
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cm
  FROM ltv_offsets
)
SELECT cohort_month, months_since_first, cohort_size, active_customers,
  round(m, 2) AS margin_usd, round(cm, 2) AS cumulative_margin_usd,
  round(cm / cohort_size, 2) AS lifetime_value_usd
FROM ltv
