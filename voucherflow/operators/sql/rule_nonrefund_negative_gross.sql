SELECT 'F08 - non-refund with negative gross_bookings' AS check_name, order_uuid, last_status, gross_bookings_operational
FROM orders
WHERE coalesce(last_status <> 'refunded' AND gross_bookings_operational < 0, false)
