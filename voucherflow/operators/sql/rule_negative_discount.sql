SELECT 'F04 - negative discount' AS check_name, order_uuid, deal_discount_operational AS failing_value
FROM orders
WHERE coalesce(deal_discount_operational < 0, false)
