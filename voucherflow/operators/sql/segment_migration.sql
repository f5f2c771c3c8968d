, early_known AS (SELECT * FROM orders WHERE user_uuid IS NOT NULL AND operational_view_date < DATE '2024-03-01'),
early_gaps AS (
  SELECT user_uuid, operational_view_date,
    lag(operational_view_date) OVER (PARTITION BY user_uuid ORDER BY operational_view_date ASC NULLS FIRST, order_uuid ASC NULLS FIRST) AS prev
  FROM early_known
),
early AS (
  SELECT user_uuid,
    CASE WHEN DATE '2024-03-01' - max(operational_view_date) > 365 THEN 'churned'
         WHEN min(operational_view_date) >= DATE '2024-03-01' - INTERVAL 90 DAY THEN 'new'
         WHEN count(*) FILTER (WHERE operational_view_date - prev > 365) > 0 THEN 'reactivated'
         ELSE 'regular' END AS segment_from
  FROM early_gaps GROUP BY user_uuid
)
{{_customer_model}}
SELECT e.segment_from, s.customer_segment AS segment_to, count(*) AS customers
FROM segments s LEFT JOIN early e USING (user_uuid)
GROUP BY 1, 2
