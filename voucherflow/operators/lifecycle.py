"""Order-level lifecycle: dollar amounts, gaps between orders, order types.

Gaps are computed at the grain of (customer, day) instead of with a window
over each customer's full history. A customer's rows on one day share the
same previous-order date except the first row of the day, so the window only
ever sees one row per customer and day -- at most a few thousand rows per
customer however many orders a single account holds -- and a join on
(customer, day), whose keys spread a heavy account across its days, carries
the result back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import to_usd
from voucherflow.schema import DATE, GROSS, MARGIN, ORDER, USER, VFM

# Days without an order after which the next order counts as a reactivation.
REACTIVATION_GAP_DAYS = 365


def usd_amounts(orders: DataFrame) -> DataFrame:
    """Gross, margin and VFM in dollars with each row's own rate, unrounded."""
    return orders.select(
        ORDER,
        to_usd(GROSS).alias("gross_bookings_usd"),
        to_usd(MARGIN).alias("margin_1_usd"),
        to_usd(VFM).alias("vfm_usd"),
    )


def daily_gaps(rows: DataFrame, key: str = USER, date: str = DATE, order: str = ORDER) -> DataFrame:
    """One row per (key, day) with the previous day the key ordered on.

    Also carries the first order id of the day (NULL ids first), which tells
    the rows of that day apart. NULL keys and NULL days are groups of their
    own; the NULL day sorts first, so it never precedes a dated day with a
    date.
    """
    days = rows.groupBy(key, date).agg(F.min(F.struct(F.col(order))).alias("_first"))
    by_key = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_first())
    return days.select(
        F.col(key).alias("_gk"),
        F.col(date).alias("_gd"),
        F.col(f"_first.{order}").alias("_first_order"),
        F.lag(date).over(by_key).alias("_prev_day"),
    )


def with_order_gaps(
    rows: DataFrame, key: str = USER, date: str = DATE, order: str = ORDER
) -> DataFrame:
    """Add ``prev_order_date`` and ``days_since_prev_order`` to every row.

    Rows of one key are ordered by date then order id, NULLs first. The first
    row of a day takes the previous ordering day; later rows of the same day
    take that day itself (a gap of 0). Undated rows have no previous date,
    and neither does the first dated row after them.
    """
    days = daily_gaps(rows, key, date, order)
    # The last key equals the day for dated rows. Undated ones match nothing, and
    # it spreads them over the shuffle by order id.
    spread = F.coalesce(F.unix_date(date), F.hash(order)) == F.unix_date("_gd")
    same_day = F.col(key).eqNullSafe(F.col("_gk")) & (F.col(date) == F.col("_gd")) & spread
    joined = rows.join(days, same_day, "left")
    first_of_day = F.col(order).eqNullSafe(F.col("_first_order"))
    prev = F.when(first_of_day, F.col("_prev_day")).otherwise(F.col(date))
    return (
        joined.withColumn("prev_order_date", prev)
        .withColumn(
            "days_since_prev_order", F.datediff(F.col(date), F.col("prev_order_date")).cast("long")
        )
        .drop("_gk", "_gd", "_first_order", "_prev_day")
    )


def order_type(gap_days: int = REACTIVATION_GAP_DAYS) -> F.Column:
    """activation without a previous date, reactivation after more than
    ``gap_days`` idle days, otherwise retained."""
    return (
        F.when(F.col("prev_order_date").isNull(), F.lit("activation"))
        .when(F.col("days_since_prev_order") > gap_days, F.lit("reactivation"))
        .otherwise(F.lit("retained"))
    )


def order_gaps(orders: DataFrame, *keep: str) -> DataFrame:
    """Previous order date and idle days for every order line of a known customer,
    with the columns named in ``keep``.

    Refunds are included; rows with a NULL customer are left out.
    """
    rows = orders.where(F.col(USER).isNotNull()).select(USER, ORDER, DATE, *keep)
    return with_order_gaps(rows).select(
        ORDER, USER, DATE, "prev_order_date", "days_since_prev_order", *keep
    )


def order_classification(orders: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each order line of a known customer activation, reactivation or retained.
    Columns named in ``keep`` stay with their line, so it needn't be looked up again."""
    return order_gaps(orders, *keep).select(ORDER, USER, order_type(gap_days).alias("order_type"), *keep)
