SELECT 'F11 - vfm exceeds margin_1' AS check_name, order_uuid, margin_1_operational, vfm_operational
FROM orders
WHERE coalesce(last_status <> 'refunded' AND vfm_operational > margin_1_operational + 0.01, false)
