"""How the base of active customers grows and shrinks from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import month_start
from voucherflow.operators.lifecycle import REACTIVATION_GAP_DAYS
from voucherflow.schema import DATE, USER


def customer_base_movement(orders: DataFrame, active_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Customers joining, returning and lapsing in every calendar month.

    A customer is active for ``active_days`` days after an order; the opening and
    closing counts are taken on the last day of a month. Refunded lines count as
    activity; lines without a customer or a date don't.

    Only the last order day of a customer's month decides when they lapse, so
    lines are first reduced to one row per customer and month.
    """
    months = (
        orders.where(F.col(USER).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(USER, month_start(F.col(DATE)).alias("month"))
        .agg(F.max(DATE).alias("_last"))
        # The first month at whose end the customer is no longer active.
        .withColumn("_gone", month_start(F.date_add("_last", active_days + 1)))
    )
    history = Window.partitionBy(USER).orderBy("month")
    before, after = F.lag("_gone").over(history), F.lead("month").over(history)
    steps = months.select(
        "month",
        "_gone",
        before.isNull().cast("long").alias("joined"),
        F.coalesce(before < F.col("month"), F.lit(False)).cast("long").alias("returned"),
        F.coalesce(after > F.col("_gone"), F.lit(True)).cast("long").alias("lapsed"),
    )
    none = F.lit(0).cast("long")
    events = steps.select(
        F.inline(
            F.array(
                F.struct("month", F.lit(True).alias("ordered"), "joined", "returned", none.alias("lapsed")),
                F.struct(F.col("_gone").alias("month"), F.lit(False).alias("ordered"), none.alias("joined"), none.alias("returned"), "lapsed"),
            )
        )
    )
    by_month = events.groupBy("month").agg(
        F.max("ordered").alias("ordered"), *[F.sum(c).alias(c) for c in ("joined", "returned", "lapsed")]
    )
    # From here on there is one row per month.
    every, ordered = Window.partitionBy(), Window.orderBy("month")
    following = F.coalesce(F.add_months(F.lead("month").over(ordered), -1), F.col("month"))
    filled = (
        by_month.withColumn("_end", F.max(F.when(F.col("ordered"), F.col("month"))).over(every))
        .where("month <= _end")
        .withColumn("_until", following)
        .withColumn("order_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    )
    count = lambda c: F.when(F.col("order_month") == F.col("month"), F.col(c)).otherwise(0).alias(c)
    filled = filled.select("order_month", count("joined"), count("returned"), count("lapsed"))
    net = F.col("joined") + F.col("returned") - F.col("lapsed")
    closing = F.sum(net).over(Window.orderBy("order_month"))
    return filled.select("order_month", (closing - net).alias("opening"), "joined", "returned", "lapsed", closing.alias("closing"))
