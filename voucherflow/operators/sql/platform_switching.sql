, sw_rows AS (
  SELECT * FROM orders WHERE user_uuid IS NOT NULL AND operational_view_date < DATE '2025-03-01'
),
sw_pick AS (
  SELECT user_uuid, platform,
    row_number() OVER (PARTITION BY user_uuid ORDER BY n DESC, platform ASC NULLS FIRST) AS rn
  FROM (SELECT user_uuid, platform, count(*) AS n FROM sw_rows
        WHERE operational_view_date < DATE '2024-03-01' GROUP BY user_uuid, platform)
),
sw_pick_later AS (
  SELECT user_uuid, platform,
    row_number() OVER (PARTITION BY user_uuid ORDER BY n DESC, platform ASC NULLS FIRST) AS rn
  FROM (SELECT user_uuid, platform, count(*) AS n FROM sw_rows GROUP BY user_uuid, platform)
),
sw_gross AS (
  SELECT user_uuid,
    sum(CASE WHEN operational_view_date < DATE '2024-03-01'
             THEN gross_bookings_operational * fx_rate_loc_to_usd_fxn END) AS g_before,
    sum(CASE WHEN operational_view_date >= DATE '2024-03-01'
             THEN gross_bookings_operational * fx_rate_loc_to_usd_fxn END) AS g_after
  FROM sw_rows GROUP BY user_uuid
)
SELECT e.platform AS platform_from, l.platform AS platform_to, count(*) AS customers,
  round(sum(g.g_before), 2) AS gross_before_usd, round(sum(g.g_after), 2) AS gross_after_usd
FROM sw_pick e
JOIN sw_pick_later l ON l.user_uuid = e.user_uuid AND l.rn = 1
JOIN sw_gross g ON g.user_uuid = e.user_uuid
WHERE e.rn = 1 AND e.platform IS DISTINCT FROM l.platform
GROUP BY 1, 2
