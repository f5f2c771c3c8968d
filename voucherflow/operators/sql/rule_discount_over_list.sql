SELECT 'F05 - discount exceeds list_price' AS check_name, order_uuid, list_price_operational, deal_discount_operational
FROM orders
WHERE coalesce(last_status <> 'refunded' AND deal_discount_operational > list_price_operational + 0.01, false)
