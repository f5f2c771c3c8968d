{{_customer_model}}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY gross_bookings_usd DESC, user_uuid ASC) AS rank,
    user_uuid, gross_bookings_usd, total_orders, customer_segment
  FROM master_customer WHERE gross_bookings_usd IS NOT NULL
) WHERE rank <= 100
