, late AS (
  SELECT t.operational_view_date AS d, regexp_replace(t.order_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS o
  FROM typed t WHERE t.source_file = '2024_2025' AND t.operational_view_date < DATE '2023-07-01'
),
hist AS (
  SELECT DISTINCT regexp_replace(order_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS o
  FROM feed_historical WHERE order_uuid IS NOT NULL
)
SELECT CAST(date_trunc('month', d) AS DATE) AS order_month, count(*) AS late_rows,
  count(*) FILTER (WHERE o IN (SELECT o FROM hist)) AS replayed_rows,
  count(*) - count(*) FILTER (WHERE o IN (SELECT o FROM hist)) AS new_rows
FROM late GROUP BY 1
