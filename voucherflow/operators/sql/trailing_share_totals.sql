{{_revenue}}
, mix AS (
  SELECT order_type, round(sum(usd) * 100.0 / nullif(sum(sum(usd)) OVER (), 0), 2) AS share_pct
  FROM nr_classified
  WHERE operational_view_date >= CAST((SELECT max(operational_view_date) FROM orders) - INTERVAL 6 MONTH AS DATE)
  GROUP BY order_type
)
SELECT round(sum(share_pct), 1) AS total_share FROM mix
