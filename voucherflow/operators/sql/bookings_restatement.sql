, old_country AS (
  SELECT user_uuid, customer_country FROM standardised
  WHERE source_file = 'historical' AND user_uuid IS NOT NULL AND customer_country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_uuid
    ORDER BY operational_view_date DESC NULLS LAST, order_uuid DESC NULLS LAST, customer_country DESC) = 1
),
old_clean AS (
  SELECT s.* REPLACE (coalesce(s.customer_country, b.customer_country, c.country) AS customer_country),
    s.customer_country IS NULL AS country_was_null
  FROM standardised s LEFT JOIN old_country b USING (user_uuid) LEFT JOIN city_map c ON s.customer_city = c.city
  WHERE s.source_file = 'historical'
),
old_orders AS (
  SELECT * FROM old_clean
  QUALIFY row_number() OVER (PARTITION BY order_uuid
    ORDER BY operational_view_date NULLS FIRST, user_uuid NULLS FIRST, customer_city NULLS FIRST,
      customer_country NULLS FIRST, parent_order_uuid NULLS FIRST, platform NULLS FIRST,
      fx_rate_loc_to_usd_fxn NULLS FIRST, list_price_operational NULLS FIRST, deal_discount_operational NULLS FIRST,
      gross_bookings_operational NULLS FIRST, margin_1_operational NULLS FIRST, vfm_operational NULLS FIRST,
      incentive_promo_code NULLS FIRST, last_status NULLS FIRST, country_was_null, platform_unknown, platform_raw NULLS FIRST) = 1
),
versions AS (
  SELECT operational_view_date AS d, customer_country, gross_bookings_operational * fx_rate_loc_to_usd_fxn AS usd,
    false AS restated, false AS added
  FROM old_orders
  UNION ALL
  SELECT operational_view_date, customer_country, gross_bookings_operational * fx_rate_loc_to_usd_fxn,
    true, NOT EXISTS (SELECT 1 FROM old_orders r WHERE r.order_uuid IS NOT DISTINCT FROM o.order_uuid)
  FROM orders o
)
SELECT CAST(date_trunc('month', d) AS DATE) AS order_month, customer_country,
  count(*) FILTER (WHERE NOT restated) AS reported_orders, count(*) FILTER (WHERE restated) AS restated_orders,
  count(*) FILTER (WHERE added) AS added_orders,
  restated_orders - reported_orders - added_orders AS moved_orders,
  coalesce(sum(usd) FILTER (WHERE NOT restated), 0) AS reported_gross_usd,
  coalesce(sum(usd) FILTER (WHERE restated), 0) AS restated_gross_usd
FROM versions WHERE d < DATE '2023-07-01' GROUP BY 1, 2
