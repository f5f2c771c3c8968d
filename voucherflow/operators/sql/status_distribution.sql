SELECT last_status, count(*) AS row_count FROM standardised GROUP BY last_status
