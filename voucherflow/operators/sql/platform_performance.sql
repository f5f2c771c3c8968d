, t AS (SELECT *, gross_bookings_operational * fx_rate_loc_to_usd_fxn AS g, margin_1_operational * fx_rate_loc_to_usd_fxn AS m,
          last_status IS NOT NULL AND last_status <> 'refunded' AS nr FROM orders)
SELECT platform, count(DISTINCT user_uuid) AS customers, count(*) FILTER (WHERE nr) AS orders,
  round(avg(g) FILTER (WHERE nr), 2) AS avg_order_value_usd,
  round(CAST(count(*) FILTER (WHERE nr AND user_uuid IS NOT NULL) AS DOUBLE)
        / nullif(count(DISTINCT user_uuid) FILTER (WHERE nr), 0), 4) AS orders_per_customer,
  round(sum(m) FILTER (WHERE user_uuid IS NOT NULL) / nullif(count(DISTINCT user_uuid), 0), 2) AS margin_per_customer_usd
FROM t GROUP BY platform
