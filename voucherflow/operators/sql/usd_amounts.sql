SELECT order_uuid,
  gross_bookings_operational * fx_rate_loc_to_usd_fxn AS gross_bookings_usd,
  margin_1_operational * fx_rate_loc_to_usd_fxn AS margin_1_usd,
  vfm_operational * fx_rate_loc_to_usd_fxn AS vfm_usd
FROM orders
