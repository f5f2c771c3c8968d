"""How monthly figures that were already reported change when late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.functions import month_start, to_usd
from voucherflow.schema import COUNTRY, DATE, GROSS, ORDER


def reported_lines(orders: DataFrame, before: str) -> DataFrame:
    """What a month's figures are made of: order id, month, country and dollar gross
    of the lines dated before the day up to which months were reported."""
    return orders.where(F.col(DATE) < F.lit(before).cast("date")).select(
        ORDER, month_start(F.col(DATE)).alias("order_month"), COUNTRY, to_usd(GROSS).alias("gross_usd")
    )


def bookings_restatement(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Reported and restated lines and dollar gross per month and country.

    ``added_orders`` are restated lines whose order id was not reported, and
    ``moved_orders`` what else changed a count: a line that got another country.
    Both inputs have one line per order id, NULL included, so the two versions of a
    line meet in one group of at most two rows. No join is needed.
    """
    values = F.struct("order_month", COUNTRY, "gross_usd")
    versions = reported.select(ORDER, values.alias("old"), F.lit(None).alias("new")).unionByName(
        restated.select(ORDER, F.lit(None).alias("old"), values.alias("new"))
    )
    per_order = versions.groupBy(ORDER).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    is_added = F.col("old").isNull()
    sides = F.array(
        F.struct(F.col("old").alias("line"), F.lit(False).alias("is_new"), F.lit(False).alias("is_added")),
        F.struct(F.col("new").alias("line"), F.lit(True).alias("is_new"), is_added.alias("is_added")),
    )
    lines = per_order.select(F.inline(sides)).where(F.col("line").isNotNull()).select("line.*", "is_new", "is_added")
    usd = lambda new: F.coalesce(F.sum(F.when(F.col("is_new") == new, F.col("gross_usd"))), F.lit(0.0))
    counts = lines.groupBy("order_month", COUNTRY).agg(
        F.count_if(~F.col("is_new")).alias("reported_orders"),
        F.count_if("is_new").alias("restated_orders"),
        F.count_if("is_added").alias("added_orders"),
        usd(False).alias("reported_gross_usd"),
        usd(True).alias("restated_gross_usd"),
    )
    moved = F.col("restated_orders") - F.col("reported_orders") - F.col("added_orders")
    return counts.select(
        "order_month", COUNTRY, "reported_orders", "restated_orders", "added_orders",
        moved.alias("moved_orders"), "reported_gross_usd", "restated_gross_usd",
    )
