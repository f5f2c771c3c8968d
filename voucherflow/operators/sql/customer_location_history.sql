, dated AS (
  SELECT user_uuid, operational_view_date AS day, order_uuid,
    CASE WHEN customer_city <> '' AND customer_country <> '' THEN {'city': customer_city, 'country': customer_country} END AS place
  FROM orders WHERE user_uuid IS NOT NULL AND operational_view_date IS NOT NULL
),
days AS (
  SELECT DISTINCT ON (user_uuid, day) user_uuid, day, place FROM dated WHERE place IS NOT NULL
  ORDER BY user_uuid, day, order_uuid DESC NULLS LAST
),
moves AS (
  SELECT user_uuid, day, place FROM days
  QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY user_uuid ORDER BY day)
),
periods AS (
  SELECT user_uuid, day AS valid_from, lead(day) OVER (PARTITION BY user_uuid ORDER BY day) - 1 AS valid_to, place FROM moves
)
SELECT p.user_uuid, p.valid_from, p.valid_to, p.place.city AS customer_city, p.place.country AS customer_country, count(*) AS order_lines
FROM periods p JOIN dated d ON d.user_uuid = p.user_uuid AND d.day BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
GROUP BY ALL
