{{_gaps}}
SELECT order_uuid, user_uuid, order_type FROM classified
