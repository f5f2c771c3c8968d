{{_gaps}}
SELECT order_uuid, user_uuid, operational_view_date, prev_order_date, days_since_prev_order FROM gaps
