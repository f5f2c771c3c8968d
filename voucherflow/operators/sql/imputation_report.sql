SELECT CASE WHEN NOT country_was_null THEN 'a · original value'
            WHEN customer_country IS NOT NULL THEN 'b · backfilled'
            ELSE 'c · still null' END AS country_resolution, count(*) AS row_count
FROM clean GROUP BY 1
