SELECT incentive_promo_code, count(*) AS lines, count(DISTINCT user_uuid) AS customers,
  round(sum(gross_bookings_operational * fx_rate_loc_to_usd_fxn), 2) AS gross_bookings_usd,
  round(sum(deal_discount_operational * fx_rate_loc_to_usd_fxn), 2) AS discount_usd
FROM orders
WHERE last_status IS NOT NULL AND last_status <> 'refunded' AND incentive_promo_code IS NOT NULL
GROUP BY incentive_promo_code
