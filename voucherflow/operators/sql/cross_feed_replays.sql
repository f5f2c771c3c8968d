SELECT order_uuid,
  count(*) FILTER (WHERE source_file = 'historical') AS historical_rows,
  count(*) FILTER (WHERE source_file = '2024_2025') AS recent_rows,
  min(operational_view_date) FILTER (WHERE source_file = 'historical') AS historical_date,
  min(operational_view_date) FILTER (WHERE source_file = '2024_2025') AS recent_date,
  coalesce(list_sort(list_distinct(list(last_status) FILTER (WHERE source_file = 'historical' AND last_status IS NOT NULL))), [])
    <> coalesce(list_sort(list_distinct(list(last_status) FILTER (WHERE source_file = '2024_2025' AND last_status IS NOT NULL))), []) AS status_changed
FROM standardised WHERE order_uuid IS NOT NULL
GROUP BY order_uuid
HAVING count(*) FILTER (WHERE source_file = 'historical') > 0 AND count(*) FILTER (WHERE source_file = '2024_2025') > 0
