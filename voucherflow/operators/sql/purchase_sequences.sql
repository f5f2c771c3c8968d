, dated AS (SELECT * FROM orders WHERE user_uuid IS NOT NULL AND operational_view_date IS NOT NULL),
events AS (
  SELECT user_uuid, operational_view_date AS d, platform AS event FROM dated WHERE platform IS NOT NULL
  UNION SELECT user_uuid, operational_view_date, 'promo' FROM dated WHERE incentive_promo_code IS NOT NULL
  UNION SELECT user_uuid, operational_view_date, 'refunded' FROM dated WHERE last_status = 'refunded'
),
one AS (SELECT user_uuid, [event] AS sequence, min(d) AS done FROM events GROUP BY ALL),
two AS (
  SELECT user_uuid, list_append(sequence, event) AS sequence, min(d) AS done
  FROM one JOIN events USING (user_uuid) WHERE d > done GROUP BY ALL
),
three AS (
  SELECT user_uuid, list_append(sequence, event) AS sequence, min(d) AS done
  FROM two JOIN events USING (user_uuid) WHERE d > done GROUP BY ALL
),
four AS (
  SELECT user_uuid, list_append(sequence, event) AS sequence, min(d) AS done
  FROM three JOIN events USING (user_uuid) WHERE d > done GROUP BY ALL
),
lost AS (SELECT user_uuid, DATE '2025-03-01' - max(operational_view_date) > 365 AS churned FROM dated GROUP BY user_uuid)
SELECT sequence, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned_customers
FROM (FROM two UNION ALL FROM three UNION ALL FROM four) JOIN lost USING (user_uuid)
GROUP BY sequence HAVING count(*) * 20 >= (SELECT count(*) FROM lost)
