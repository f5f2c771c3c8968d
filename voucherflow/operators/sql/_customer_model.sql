{{_gaps}}
, known AS (
  SELECT *, gross_bookings_operational * fx_rate_loc_to_usd_fxn AS g,
    margin_1_operational * fx_rate_loc_to_usd_fxn AS m, vfm_operational * fx_rate_loc_to_usd_fxn AS v,
    last_status IS NOT NULL AND last_status <> 'refunded' AS nr
  FROM orders WHERE user_uuid IS NOT NULL
),
latest_city AS (
  SELECT user_uuid, customer_city FROM (
    SELECT user_uuid, customer_city, row_number() OVER (
      PARTITION BY user_uuid ORDER BY operational_view_date DESC NULLS LAST, order_uuid DESC NULLS LAST) AS rn
    FROM known WHERE customer_city IS NOT NULL) WHERE rn = 1
),
latest_country AS (
  SELECT user_uuid, customer_country FROM (
    SELECT user_uuid, customer_country, row_number() OVER (
      PARTITION BY user_uuid ORDER BY operational_view_date DESC NULLS LAST, order_uuid DESC NULLS LAST) AS rn
    FROM known WHERE customer_country IS NOT NULL) WHERE rn = 1
),
primary_platform AS (
  SELECT user_uuid, platform AS primary_platform FROM (
    SELECT user_uuid, platform, row_number() OVER (
      PARTITION BY user_uuid ORDER BY n DESC, platform ASC NULLS FIRST) AS rn
    FROM (SELECT user_uuid, platform, count(*) AS n FROM known GROUP BY user_uuid, platform)) WHERE rn = 1
),
first_platform AS (
  SELECT user_uuid, platform AS first_platform FROM (
    SELECT user_uuid, platform, row_number() OVER (
      PARTITION BY user_uuid ORDER BY operational_view_date ASC NULLS FIRST, order_uuid ASC NULLS FIRST) AS rn
    FROM known) WHERE rn = 1
),
financials AS (
  SELECT user_uuid, sum(g) AS gross_bookings_usd, sum(m) AS margin_1_usd, sum(v) AS vfm_usd,
    avg(g) FILTER (WHERE nr) AS avg_order_value_usd,
    CAST(count(*) FILTER (WHERE nr AND incentive_promo_code IS NOT NULL) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE nr), 0) AS promo_usage_rate
  FROM known GROUP BY user_uuid
),
reactivations AS (
  SELECT user_uuid, count(*) FILTER (WHERE order_type = 'reactivation') AS total_reactivations
  FROM classified GROUP BY user_uuid
),
activity AS (
  SELECT k.user_uuid, min(operational_view_date) AS first_order_date, max(operational_view_date) AS last_order_date,
    CAST(DATE '2025-03-01' - max(operational_view_date) AS BIGINT) AS days_since_last_order,
    count(*) AS total_orders, count(DISTINCT parent_order_uuid) AS total_sessions,
    count(*) FILTER (WHERE last_status = 'refunded') AS total_refunds,
    count(DISTINCT platform) > 1 AS is_multi_platform
  FROM known k GROUP BY k.user_uuid
),
activity_full AS (
  SELECT a.*, r.total_reactivations FROM activity a JOIN reactivations r USING (user_uuid)
),
segments AS (
  SELECT user_uuid,
    CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month,
    days_since_last_order <= 365 AS is_active_last_12m,
    CASE WHEN days_since_last_order > 365 THEN 'churned'
         WHEN first_order_date >= DATE '2025-03-01' - INTERVAL 90 DAY THEN 'new'
         WHEN total_reactivations > 0 THEN 'reactivated'
         ELSE 'regular' END AS customer_segment
  FROM activity_full
),
master_customer AS (
  SELECT a.user_uuid, lc.customer_city, lk.customer_country, pp.primary_platform,
    a.first_order_date, s.cohort_month, a.last_order_date, a.days_since_last_order,
    a.total_orders, a.total_sessions, fp.first_platform, a.is_multi_platform,
    round(f.gross_bookings_usd, 2) AS gross_bookings_usd, round(f.margin_1_usd, 2) AS margin_1_usd,
    round(f.vfm_usd, 2) AS vfm_usd, round(f.avg_order_value_usd, 2) AS avg_order_value_usd,
    round(f.promo_usage_rate, 4) AS promo_usage_rate, a.total_refunds,
    round(CAST(a.total_refunds AS DOUBLE) / a.total_orders, 4) AS refund_rate,
    a.total_reactivations, s.is_active_last_12m, s.customer_segment
  FROM activity_full a
  LEFT JOIN latest_city lc USING (user_uuid)
  LEFT JOIN latest_country lk USING (user_uuid)
  LEFT JOIN primary_platform pp USING (user_uuid)
  LEFT JOIN first_platform fp USING (user_uuid)
  JOIN financials f USING (user_uuid)
  JOIN segments s USING (user_uuid)
)
