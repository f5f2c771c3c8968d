, placed AS (
  SELECT customer_country, operational_view_date AS d, last_status FROM standardised
  WHERE source_file = '2024_2025' AND operational_view_date IS NOT NULL AND customer_country <> ''
),
ends AS (SELECT DISTINCT customer_country, d + k AS window_end FROM placed, (SELECT unnest(range(7))::INTEGER AS k)),
overall AS (
  SELECT customer_country, count(*) AS n, count(*) FILTER (WHERE last_status = 'refunded') AS r FROM placed GROUP BY customer_country
),
weeks AS (
  SELECT e.customer_country, e.window_end, count(*) AS lines, count(*) FILTER (WHERE last_status = 'refunded') AS refunds
  FROM ends e JOIN placed p ON p.customer_country = e.customer_country AND p.d BETWEEN e.window_end - 6 AND e.window_end
  GROUP BY ALL
)
SELECT customer_country, window_end, lines, refunds, CAST(lines * r AS DOUBLE) / n AS expected_refunds
FROM weeks JOIN overall USING (customer_country)
WHERE lines >= 20 AND refunds - expected_refunds > 3 * sqrt(expected_refunds)
