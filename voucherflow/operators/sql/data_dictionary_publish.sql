{{_published_columns}}
, wanted AS (
  SELECT table_name, column_name FROM published_columns
  UNION ALL SELECT 'orders', CAST(NULL AS VARCHAR)
  UNION ALL SELECT 'master_customer', CAST(NULL AS VARCHAR)
)
SELECT w.table_name, w.column_name, n.description
FROM wanted w LEFT JOIN current_notes n
  ON w.table_name = n.table_name AND w.column_name IS NOT DISTINCT FROM n.column_name
