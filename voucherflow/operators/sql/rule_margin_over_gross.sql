SELECT 'F10 - margin_1 exceeds gross_bookings' AS check_name, order_uuid, gross_bookings_operational, margin_1_operational
FROM orders
WHERE coalesce(last_status <> 'refunded' AND margin_1_operational > gross_bookings_operational + 0.01, false)
