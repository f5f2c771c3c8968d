SELECT 'F09 - positive margin/vfm on refunded row' AS check_name, order_uuid, margin_1_operational, vfm_operational
FROM orders
WHERE coalesce(last_status = 'refunded' AND (margin_1_operational > 0 OR vfm_operational > 0), false)
