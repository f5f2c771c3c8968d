{{_customer_model}}
SELECT user_uuid, first_order_date, last_order_date, days_since_last_order, total_orders,
  total_sessions, total_refunds, is_multi_platform, total_reactivations
FROM activity_full
