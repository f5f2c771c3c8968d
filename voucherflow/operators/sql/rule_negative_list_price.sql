SELECT 'F03 - negative list_price' AS check_name, order_uuid, list_price_operational AS failing_value
FROM orders
WHERE coalesce(list_price_operational < 0, false)
