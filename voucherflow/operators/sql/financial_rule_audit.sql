SELECT check_name, order_uuid, customer_country, operational_view_date FROM (
  SELECT unnest([
    CASE WHEN coalesce(fx_rate_loc_to_usd_fxn <= 0 OR fx_rate_loc_to_usd_fxn > 10000, false) THEN 'F01 - fx_rate out of range' END,
    CASE WHEN fx_rate_loc_to_usd_fxn IS NULL OR list_price_operational IS NULL OR deal_discount_operational IS NULL
      OR gross_bookings_operational IS NULL OR margin_1_operational IS NULL OR vfm_operational IS NULL THEN 'F02 - NULL financial column' END,
    CASE WHEN coalesce(list_price_operational < 0, false) THEN 'F03 - negative list_price' END,
    CASE WHEN coalesce(deal_discount_operational < 0, false) THEN 'F04 - negative discount' END,
    CASE WHEN coalesce(last_status <> 'refunded' AND deal_discount_operational > list_price_operational + 0.01, false) THEN 'F05 - discount exceeds list_price' END,
    CASE WHEN coalesce(last_status <> 'refunded' AND abs(gross_bookings_operational - (list_price_operational - deal_discount_operational)) > greatest(0.10, 0.01 * abs(list_price_operational)), false) THEN 'F06 - gross_bookings formula mismatch' END,
    CASE WHEN coalesce(last_status = 'refunded' AND gross_bookings_operational >= 0, false) THEN 'F07 - refund with non-negative gross_bookings' END,
    CASE WHEN coalesce(last_status <> 'refunded' AND gross_bookings_operational < 0, false) THEN 'F08 - non-refund with negative gross_bookings' END,
    CASE WHEN coalesce(last_status = 'refunded' AND (margin_1_operational > 0 OR vfm_operational > 0), false) THEN 'F09 - positive margin/vfm on refunded row' END,
    CASE WHEN coalesce(last_status <> 'refunded' AND margin_1_operational > gross_bookings_operational + 0.01, false) THEN 'F10 - margin_1 exceeds gross_bookings' END,
    CASE WHEN coalesce(last_status <> 'refunded' AND vfm_operational > margin_1_operational + 0.01, false) THEN 'F11 - vfm exceeds margin_1' END
  ]) AS check_name, order_uuid, customer_country, operational_view_date
  FROM orders
) WHERE check_name IS NOT NULL
UNION ALL
SELECT 'F12 - inconsistent fx_rate for same country + date', NULL, customer_country, operational_view_date
FROM orders WHERE customer_country IS NOT NULL
GROUP BY customer_country, operational_view_date
HAVING count(DISTINCT round(fx_rate_loc_to_usd_fxn, 6)) > 1
