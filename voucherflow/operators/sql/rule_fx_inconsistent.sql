SELECT 'F12 - inconsistent fx_rate for same country + date' AS check_name, customer_country, operational_view_date,
  count(DISTINCT round(fx_rate_loc_to_usd_fxn, 6)) AS distinct_rates,
  min(fx_rate_loc_to_usd_fxn) AS min_rate, max(fx_rate_loc_to_usd_fxn) AS max_rate
FROM orders WHERE customer_country IS NOT NULL
GROUP BY customer_country, operational_view_date
HAVING count(DISTINCT round(fx_rate_loc_to_usd_fxn, 6)) > 1
