{{_gaps}}
SELECT CAST(floor(days_since_prev_order / 30) * 30 AS BIGINT) AS bucket_start, count(*) AS gaps,
  count(*) FILTER (WHERE days_since_prev_order > 365) AS reactivations
FROM gaps WHERE days_since_prev_order IS NOT NULL GROUP BY 1
