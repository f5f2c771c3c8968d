, groups AS (
  SELECT order_uuid, count(*) AS rows,
    count(DISTINCT (operational_view_date, user_uuid, customer_city, customer_country, order_uuid, parent_order_uuid, platform,
      fx_rate_loc_to_usd_fxn, list_price_operational, deal_discount_operational, gross_bookings_operational,
      margin_1_operational, vfm_operational, incentive_promo_code, last_status)) AS versions,
    count(DISTINCT source_file) = 2 AS in_both_feeds
  FROM clean WHERE order_uuid IS NOT NULL GROUP BY order_uuid HAVING count(*) > 1
)
SELECT g.order_uuid, g.rows, g.versions, g.in_both_feeds, d.source_file AS kept_source, d.operational_view_date AS kept_date
FROM groups g JOIN deduped d ON g.order_uuid = d.order_uuid
