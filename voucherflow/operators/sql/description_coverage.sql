{{_published_columns}}
, named AS (
  SELECT * FROM current_notes WHERE column_name IS NOT NULL AND table_name IN ('orders', 'master_customer')
)
SELECT c.table_name, c.column_name, 'missing_note' AS issue, CAST(0 AS BIGINT) AS superseded_notes
FROM published_columns c ANTI JOIN named n ON c.table_name = n.table_name AND c.column_name = n.column_name
UNION ALL
SELECT n.table_name, n.column_name, 'orphan_note', n.notes - 1
FROM named n ANTI JOIN published_columns c ON c.table_name = n.table_name AND c.column_name = n.column_name
