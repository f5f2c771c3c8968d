SELECT source_file, count(*) AS row_count, min(operational_view_date) AS min_date, max(operational_view_date) AS max_date
FROM raw_union GROUP BY source_file
