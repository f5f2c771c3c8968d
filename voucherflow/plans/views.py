"""Spark SQL text of the two revenue-mix views.

The views are stored as SQL so that every read re-plans against the current
``orders`` table: replacing the table changes the views without a rebuild.
Only the first line of a customer's day can be an activation or a reactivation, so
lines are summed per customer and day, the first one's amount apart, and no line is
joined with its gap.
"""

from __future__ import annotations

from voucherflow.operators.lifecycle import REACTIVATION_GAP_DAYS
from voucherflow.operators.revenue import TRAILING_MONTHS

# Undated lines are all activations. A day's other lines are what is left of its sums.
_CLASSIFIED = """
WITH days AS (
  SELECT user_uuid, operational_view_date AS d, count(*) AS n, count(usd) AS n_usd, sum(usd) AS usd,
         min(struct(order_uuid, usd)).usd AS first_usd
  FROM (SELECT *, gross_bookings_operational * fx_rate_loc_to_usd_fxn AS usd FROM {orders})
  WHERE last_status IS NOT NULL AND last_status <> 'refunded'
  GROUP BY user_uuid, operational_view_date
),
gaps AS (
  SELECT user_uuid, d, n, n_usd, usd, first_usd,
         lag(d) OVER (PARTITION BY user_uuid ORDER BY d ASC NULLS FIRST) AS prev
  FROM days
),
typed AS (
  SELECT *, CASE WHEN prev IS NULL THEN 'activation'
                 WHEN datediff(d, prev) > {gap_days} THEN 'reactivation'
                 ELSE 'retained' END AS first_type
  FROM gaps
),
classified AS (
  SELECT user_uuid, d, inline(
    CASE WHEN d IS NULL OR n = 1 OR first_type = 'retained'
         THEN array(struct(first_type AS order_type, n AS lines, usd AS usd))
         ELSE array(struct(first_type AS order_type, 1L AS lines, first_usd AS usd),
                    struct('retained' AS order_type, n - 1 AS lines,
                           CASE WHEN n_usd > int(first_usd IS NOT NULL) THEN usd - coalesce(first_usd, 0) END AS usd))
    END)
  FROM typed
)
"""

# Rows of a customer are still together after the gaps, so grouping by customer
# first counts distinct ones without another shuffle.
MONTHLY_SQL = _CLASSIFIED + """
SELECT order_month, order_type, count(user_uuid) AS customers, sum(lines) AS orders,
       round(sum(usd), 2) AS gross_bookings_usd,
       round(try_divide(sum(usd) * 100.0, sum(sum(usd)) OVER (PARTITION BY order_month)), 2) AS share_pct
FROM (SELECT trunc(d, 'MM') AS order_month, order_type, user_uuid, sum(lines) AS lines, sum(usd) AS usd
      FROM classified GROUP BY trunc(d, 'MM'), order_type, user_uuid)
GROUP BY order_month, order_type
"""

TRAILING_SQL = _CLASSIFIED + """
SELECT order_type, count(user_uuid) AS customers, sum(lines) AS orders,
       round(sum(usd), 2) AS gross_bookings_usd,
       round(try_divide(sum(usd) * 100.0, sum(sum(usd)) OVER ()), 2) AS share_pct
FROM (SELECT order_type, user_uuid, sum(lines) AS lines, sum(usd) AS usd
      FROM classified
      WHERE d >= add_months((SELECT max(operational_view_date) FROM {orders}), -{months})
      GROUP BY order_type, user_uuid)
GROUP BY order_type
"""


def monthly_view_sql(orders_table: str, gap_days: int = REACTIVATION_GAP_DAYS) -> str:
    return MONTHLY_SQL.format(orders=orders_table, gap_days=gap_days)


def trailing_view_sql(
    orders_table: str, months: int = TRAILING_MONTHS, gap_days: int = REACTIVATION_GAP_DAYS
) -> str:
    return TRAILING_SQL.format(orders=orders_table, gap_days=gap_days, months=months)
