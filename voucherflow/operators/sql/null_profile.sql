SELECT count(*) FILTER (WHERE operational_view_date IS NULL) AS null_date,
  count(*) FILTER (WHERE fx_rate_loc_to_usd_fxn IS NULL) AS null_fx_rate,
  count(*) FILTER (WHERE list_price_operational IS NULL) AS null_list_price,
  count(*) FILTER (WHERE deal_discount_operational IS NULL) AS null_deal_discount,
  count(*) FILTER (WHERE gross_bookings_operational IS NULL) AS null_gross_bookings,
  count(*) FILTER (WHERE margin_1_operational IS NULL) AS null_margin_1,
  count(*) FILTER (WHERE vfm_operational IS NULL) AS null_vfm,
  count(*) AS total_rows
FROM typed
