SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE operational_view_date IS NULL) AS bad_date,
  count(*) FILTER (WHERE fx_rate_loc_to_usd_fxn IS NULL OR list_price_operational IS NULL OR deal_discount_operational IS NULL
    OR gross_bookings_operational IS NULL OR margin_1_operational IS NULL OR vfm_operational IS NULL) AS null_amount,
  count(*) FILTER (WHERE platform_unknown) AS unknown_platform,
  count(*) FILTER (WHERE user_uuid IS NULL OR user_uuid = '') AS null_user,
  count(*) FILTER (WHERE customer_country IS NULL) AS null_country
FROM standardised GROUP BY source_file
