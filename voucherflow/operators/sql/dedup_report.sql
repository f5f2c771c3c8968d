SELECT 'before dedup' AS stage, count(*) AS total_rows, count(DISTINCT order_uuid) AS distinct_orders,
  count(*) - count(DISTINCT order_uuid) AS duplicates_removed FROM clean
UNION ALL
SELECT 'after dedup', count(*), count(DISTINCT order_uuid), count(*) - count(DISTINCT order_uuid) FROM deduped
