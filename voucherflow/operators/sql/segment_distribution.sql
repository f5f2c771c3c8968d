{{_customer_model}}
SELECT customer_segment, count(*) AS customers,
  round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS pct
FROM master_customer GROUP BY customer_segment
