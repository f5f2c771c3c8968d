, per_rate AS (
  SELECT customer_country, operational_view_date AS day, round(fx_rate_loc_to_usd_fxn, 6) AS rate, count(*) AS n
  FROM orders WHERE customer_country <> '' AND operational_view_date IS NOT NULL AND fx_rate_loc_to_usd_fxn IS NOT NULL
  GROUP BY ALL
),
daily AS (SELECT customer_country, day, arg_min(rate, (-n, rate)) AS rate FROM per_rate GROUP BY ALL),
typical AS (
  SELECT d.customer_country, d.day, median(e.rate) AS typical_rate, mad(e.rate) AS spread
  FROM daily d JOIN daily e ON e.customer_country = d.customer_country AND e.day BETWEEN d.day - 15 AND d.day + 15
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT order_uuid, o.customer_country, operational_view_date, fx_rate_loc_to_usd_fxn AS fx_rate, typical_rate, spread
FROM orders o JOIN typical t ON t.customer_country = o.customer_country AND t.day = operational_view_date
WHERE abs(fx_rate_loc_to_usd_fxn - typical_rate) > greatest(6 * spread, 0.02 * typical_rate)
