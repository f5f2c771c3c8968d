"""Active customers over sliding windows, from daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.schema import COUNTRY, DATE, USER

# Sketches of 2^14 cells have a standard error of about 0.8%.
SKETCH_SIZE = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """Per country and day the number of lines and a sketch of the customers, from
    which their number over any set of days can be estimated."""
    dated = orders.where(F.col(USER).isNotNull() & F.col(DATE).isNotNull())
    return dated.groupBy(COUNTRY, F.col(DATE).alias("day")).agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg(USER, SKETCH_SIZE).alias("customers"))


def rolling_customers(daily: DataFrame, days: int) -> DataFrame:
    """Lines and estimated customers of the ``days`` up to each day, by country.

    Each summary is handed to the windows that hold its day, none of which begins
    after the last day of all.
    """
    last = daily.agg(F.max("day")).first()[0]
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last)))
    windows = daily.select(COUNTRY, F.explode(ends).alias("day"), "lines", "customers").groupBy(COUNTRY, "day")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return windows.agg(F.sum("lines").alias("order_lines"), estimate.alias("customers_estimate"))
