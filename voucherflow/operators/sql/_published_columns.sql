, published_columns(table_name, column_name) AS (
  VALUES
    ('orders', 'operational_view_date'),
    ('orders', 'user_uuid'),
    ('orders', 'customer_city'),
    ('orders', 'customer_country'),
    ('orders', 'order_uuid'),
    ('orders', 'parent_order_uuid'),
    ('orders', 'platform'),
    ('orders', 'fx_rate_loc_to_usd_fxn'),
    ('orders', 'list_price_operational'),
    ('orders', 'deal_discount_operational'),
    ('orders', 'gross_bookings_operational'),
    ('orders', 'margin_1_operational'),
    ('orders', 'vfm_operational'),
    ('orders', 'incentive_promo_code'),
    ('orders', 'last_status'),
    ('orders', 'source_file'),
    ('master_customer', 'user_uuid'),
    ('master_customer', 'customer_city'),
    ('master_customer', 'customer_country'),
    ('master_customer', 'primary_platform'),
    ('master_customer', 'first_order_date'),
    ('master_customer', 'cohort_month'),
    ('master_customer', 'last_order_date'),
    ('master_customer', 'days_since_last_order'),
    ('master_customer', 'total_orders'),
    ('master_customer', 'total_sessions'),
    ('master_customer', 'first_platform'),
    ('master_customer', 'is_multi_platform'),
    ('master_customer', 'gross_bookings_usd'),
    ('master_customer', 'margin_1_usd'),
    ('master_customer', 'vfm_usd'),
    ('master_customer', 'avg_order_value_usd'),
    ('master_customer', 'promo_usage_rate'),
    ('master_customer', 'total_refunds'),
    ('master_customer', 'refund_rate'),
    ('master_customer', 'total_reactivations'),
    ('master_customer', 'is_active_last_12m'),
    ('master_customer', 'customer_segment')
),
current_notes AS (
  SELECT table_name, column_name,
    regexp_replace(arg_max(description, updated_at), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS description,
    count(DISTINCT updated_at) AS notes
  FROM column_notes GROUP BY table_name, column_name
)
