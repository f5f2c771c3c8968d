SELECT 'F07 - refund with non-negative gross_bookings' AS check_name, order_uuid, gross_bookings_operational
FROM orders
WHERE coalesce(last_status = 'refunded' AND gross_bookings_operational >= 0, false)
