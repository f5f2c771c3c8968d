-- Cleaning chain from the two raw feeds to published orders.
WITH raw_union AS (
  SELECT *, 'historical' AS source_file FROM feed_historical
  UNION ALL
  SELECT *, '2024_2025' AS source_file FROM feed_recent
),
trimmed AS (
  SELECT
    *,
    regexp_replace(operational_view_date, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_date,
    regexp_replace(fx_rate_loc_to_usd_fxn, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_fx,
    regexp_replace(list_price_operational, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_list,
    regexp_replace(deal_discount_operational, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_disc,
    regexp_replace(gross_bookings_operational, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_gross,
    regexp_replace(margin_1_operational, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_margin,
    regexp_replace(vfm_operational, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS t_vfm
  FROM raw_union
),
typed AS (
  SELECT
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t_date AS DATE) END AS operational_view_date,
    user_uuid, customer_city, customer_country, order_uuid, parent_order_uuid, platform,
    CASE WHEN regexp_full_match(t_fx, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_fx AS DOUBLE) END AS fx_rate_loc_to_usd_fxn,
    CASE WHEN regexp_full_match(t_list, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_list AS DOUBLE) END AS list_price_operational,
    CASE WHEN regexp_full_match(t_disc, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_disc AS DOUBLE) END AS deal_discount_operational,
    CASE WHEN regexp_full_match(t_gross, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_gross AS DOUBLE) END AS gross_bookings_operational,
    CASE WHEN regexp_full_match(t_margin, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_margin AS DOUBLE) END AS margin_1_operational,
    CASE WHEN regexp_full_match(t_vfm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_vfm AS DOUBLE) END AS vfm_operational,
    incentive_promo_code, last_status, source_file
  FROM trimmed
),
pre_std AS (
  SELECT
    *,
    regexp_replace(user_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS s_user,
    regexp_replace(order_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS s_order,
    regexp_replace(parent_order_uuid, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS s_parent,
    lower(regexp_replace(customer_city, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS s_city,
    upper(regexp_replace(customer_country, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS s_country,
    regexp_replace(platform, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS s_platform_raw,
    lower(regexp_replace(platform, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS s_platform_key,
    regexp_replace(incentive_promo_code, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS s_promo,
    lower(regexp_replace(last_status, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS s_status
  FROM typed
),
standardised AS (
  SELECT
    operational_view_date,
    s_user AS user_uuid,
    array_to_string(
      list_transform(
        regexp_extract_all(s_city, '[^\s\x{0B}\pZ\x{85}\-./(]*[\s\x{0B}\pZ\x{85}\-./(]?'),
        lambda w: upper(substring(w, 1, 1)) || substring(w, 2)),
      '') AS customer_city,
    s_country AS customer_country,
    s_order AS order_uuid,
    s_parent AS parent_order_uuid,
    CASE
      WHEN s_platform_key IN ('app', 'web', 'touch') THEN s_platform_key
      WHEN s_platform_key IN ('mobile', 'mobile app') THEN 'app'
      WHEN s_platform_key = 'desktop' THEN 'web'
    END AS platform,
    fx_rate_loc_to_usd_fxn, list_price_operational, deal_discount_operational,
    gross_bookings_operational, margin_1_operational, vfm_operational,
    nullif(s_promo, '') AS incentive_promo_code,
    s_status AS last_status,
    source_file,
    coalesce(s_platform_key NOT IN ('app', 'web', 'touch', 'mobile', 'mobile app', 'desktop'), false) AS platform_unknown,
    s_platform_raw AS platform_raw
  FROM pre_std
),
country_backfill AS (
  SELECT user_uuid, customer_country FROM (
    SELECT user_uuid, customer_country,
      row_number() OVER (
        PARTITION BY user_uuid
        ORDER BY operational_view_date DESC NULLS LAST, order_uuid DESC NULLS LAST, customer_country DESC
      ) AS rn
    FROM standardised
    WHERE user_uuid IS NOT NULL AND customer_country IS NOT NULL
  ) WHERE rn = 1
),
city_map AS (
  SELECT city,
    CASE WHEN count(DISTINCT country) = 1 THEN min(country) END AS country,
    count(DISTINCT country) > 1 AS is_ambiguous
  FROM city_country GROUP BY city
),
clean AS (
  SELECT
    s.operational_view_date, s.user_uuid, s.customer_city,
    coalesce(s.customer_country, b.customer_country, CASE WHEN NOT c.is_ambiguous THEN c.country END) AS customer_country,
    s.order_uuid, s.parent_order_uuid, s.platform,
    s.fx_rate_loc_to_usd_fxn, s.list_price_operational, s.deal_discount_operational,
    s.gross_bookings_operational, s.margin_1_operational, s.vfm_operational,
    s.incentive_promo_code, s.last_status, s.source_file,
    s.customer_country IS NULL AS country_was_null,
    s.platform_unknown, s.platform_raw
  FROM standardised s
  LEFT JOIN country_backfill b ON s.user_uuid = b.user_uuid
  LEFT JOIN city_map c ON s.customer_city = c.city
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (
        PARTITION BY order_uuid
        ORDER BY CASE WHEN source_file = 'historical' THEN 0 ELSE 1 END,
          operational_view_date NULLS FIRST, user_uuid NULLS FIRST, customer_city NULLS FIRST,
          customer_country NULLS FIRST, order_uuid NULLS FIRST, parent_order_uuid NULLS FIRST,
          platform NULLS FIRST, fx_rate_loc_to_usd_fxn NULLS FIRST, list_price_operational NULLS FIRST,
          deal_discount_operational NULLS FIRST, gross_bookings_operational NULLS FIRST,
          margin_1_operational NULLS FIRST, vfm_operational NULLS FIRST,
          incentive_promo_code NULLS FIRST, last_status NULLS FIRST, source_file NULLS FIRST,
          country_was_null NULLS FIRST, platform_unknown NULLS FIRST, platform_raw NULLS FIRST
      ) AS rn
    FROM clean
  ) WHERE rn = 1
),
orders AS (
  SELECT operational_view_date, user_uuid, customer_city, customer_country, order_uuid,
    parent_order_uuid, platform, fx_rate_loc_to_usd_fxn, list_price_operational,
    deal_discount_operational, gross_bookings_operational, margin_1_operational,
    vfm_operational, incentive_promo_code, last_status, source_file
  FROM deduped
),
