{{_revenue}}
, mix AS (
  SELECT order_month, order_type,
    round(sum(usd) * 100.0 / nullif(sum(sum(usd)) OVER (PARTITION BY order_month), 0), 2) AS share_pct
  FROM nr_classified GROUP BY order_month, order_type
)
SELECT order_month, round(sum(share_pct), 1) AS total_share
FROM mix WHERE order_month IS NOT NULL GROUP BY order_month ORDER BY order_month DESC LIMIT 10
