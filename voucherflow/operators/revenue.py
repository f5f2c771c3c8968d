"""Revenue mix by order type: which share of bookings came from activations,
reactivations and retained customers, per month and for a trailing period.

Refunded lines are removed before lines are classified, so a line can be a
reactivation here and retained in the customer model. Lines with a NULL
customer share one history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import is_non_refunded, month_start, round_to, to_usd
from voucherflow.operators.lifecycle import REACTIVATION_GAP_DAYS, order_type, with_order_gaps
from voucherflow.schema import DATE, GROSS, ORDER, USER

TRAILING_MONTHS = 6


def classified_bookings(orders: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Non-refunded lines with their dollar gross and order type."""
    rows = orders.where(is_non_refunded()).select(
        USER, ORDER, DATE, to_usd(GROSS).alias("gross_bookings_usd")
    )
    return with_order_gaps(rows).withColumn("order_type", order_type(gap_days))


def _mix(classified: DataFrame, period_cols: list[str]) -> DataFrame:
    grouped = classified.groupBy(*period_cols, "order_type").agg(
        F.count_distinct(USER).alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_bookings_usd").alias("_gross"),
    )
    period = Window.partitionBy(*period_cols) if period_cols else Window.partitionBy()
    total = F.sum("_gross").over(period)
    return grouped.select(
        *period_cols,
        "order_type",
        "customers",
        "orders",
        round_to(F.col("_gross"), 2).alias("gross_bookings_usd"),
        round_to(F.try_divide(F.col("_gross") * 100.0, total), 2).alias("share_pct"),
    )


def monthly_revenue_mix(orders: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Per month and order type: distinct customers, lines, dollar gross and
    share of the month's gross (NULL when the month totals 0)."""
    classified = classified_bookings(orders, gap_days).withColumn(
        "order_month", month_start(F.col(DATE))
    )
    return _mix(classified, ["order_month"]).orderBy("order_month", "order_type")


def trailing_cutoff(orders: DataFrame, months: int = TRAILING_MONTHS):
    """Latest date over all lines (refunds included) minus ``months`` calendar
    months, the day clamped to the month's end; a scalar subquery."""
    anchor = orders.agg(F.max(DATE)).scalar()
    return F.add_months(anchor, -months)


def trailing_revenue_mix(
    orders: DataFrame, months: int = TRAILING_MONTHS, gap_days: int = REACTIVATION_GAP_DAYS
) -> DataFrame:
    """The same measures per order type over the trailing ``months``.

    Lines are classified on the full history first and filtered afterwards,
    so a line inside the period keeps a gap that reaches back before it.
    """
    classified = classified_bookings(orders, gap_days).where(
        F.col(DATE) >= trailing_cutoff(orders, months)
    )
    # The global share window runs over at most three aggregated rows.
    return _mix(classified, []).orderBy(F.col("orders").desc(), "order_type")


def monthly_share_totals(monthly_mix: DataFrame, latest: int = 10) -> DataFrame:
    """Sum of each month's shares, 1 place, for the ``latest`` non-NULL months."""
    return (
        monthly_mix.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(round_to(F.sum("share_pct"), 1).alias("total_share"))
        .orderBy(F.col("order_month").desc())
        .limit(latest)
    )


def trailing_share_totals(trailing_mix: DataFrame) -> DataFrame:
    """Sum of the trailing period's shares, 1 place; expected 100."""
    return trailing_mix.agg(round_to(F.sum("share_pct"), 1).alias("total_share"))
