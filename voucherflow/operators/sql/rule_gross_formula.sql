SELECT 'F06 - gross_bookings formula mismatch' AS check_name, order_uuid, list_price_operational, deal_discount_operational, gross_bookings_operational, list_price_operational - deal_discount_operational AS expected_gross
FROM orders
WHERE coalesce(last_status <> 'refunded' AND abs(gross_bookings_operational - (list_price_operational - deal_discount_operational)) > greatest(0.10, 0.01 * abs(list_price_operational)), false)
