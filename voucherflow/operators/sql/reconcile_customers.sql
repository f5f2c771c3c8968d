{{_customer_model}}
, o AS (
  SELECT user_uuid, count(*) AS orders_rows, round(sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn), 2) AS orders_gross_usd
  FROM orders WHERE user_uuid IS NOT NULL GROUP BY user_uuid
),
r AS (
  SELECT coalesce(o.user_uuid, c.user_uuid) AS user_uuid,
    CASE WHEN c.user_uuid IS NULL THEN 'missing_in_customers'
         WHEN o.user_uuid IS NULL THEN 'missing_in_orders'
         WHEN o.orders_rows <> c.total_orders THEN 'count_mismatch'
         WHEN (o.orders_gross_usd IS NULL) <> (c.gross_bookings_usd IS NULL)
           OR abs(o.orders_gross_usd - c.gross_bookings_usd) > 0.01 THEN 'total_mismatch' END AS issue,
    o.orders_rows, o.orders_gross_usd, c.total_orders AS customer_total_orders, c.gross_bookings_usd AS customer_gross_usd
  FROM o FULL OUTER JOIN master_customer c ON o.user_uuid = c.user_uuid
)
SELECT * FROM r WHERE issue IS NOT NULL
