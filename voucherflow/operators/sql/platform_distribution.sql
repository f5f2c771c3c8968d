SELECT platform, platform_unknown, count(*) AS row_count FROM standardised GROUP BY platform, platform_unknown
