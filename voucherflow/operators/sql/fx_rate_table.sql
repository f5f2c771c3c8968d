, r AS (
  SELECT customer_country, operational_view_date, round(fx_rate_loc_to_usd_fxn, 6) AS rate, count(*) AS n
  FROM orders WHERE customer_country IS NOT NULL AND operational_view_date IS NOT NULL AND fx_rate_loc_to_usd_fxn IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT customer_country, operational_view_date,
  arg_min(rate, (-n, rate)) AS rate, sum(n)::BIGINT AS lines, count(*) AS distinct_rates
FROM r GROUP BY 1, 2
