SELECT 'F01 - fx_rate out of range' AS check_name, order_uuid, customer_country, fx_rate_loc_to_usd_fxn AS failing_value
FROM orders
WHERE coalesce(fx_rate_loc_to_usd_fxn <= 0 OR fx_rate_loc_to_usd_fxn > 10000, false)
