"""Days and weeks on which a country's figures leave their usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import is_refunded, to_usd
from voucherflow.operators.revaluation import median_sql
from voucherflow.schema import COUNTRY, DATE, GROSS, USER

METRICS = ["orders", "customers", "gross_bookings_usd"]

# A day is judged by this many days before it, and stands out beyond this many
# times their usual spread.
DAYS_BEFORE, SPREADS = 56, 8

# A week is judged if it has enough lines, and stands out beyond this many times
# the square root of the refunds expected.
WEEK_DAYS, FEWEST_LINES, DEVIATIONS = 7, 20, 3


def in_a_country(rows: DataFrame) -> DataFrame:
    """Dated rows of a known country."""
    return rows.where(F.col(DATE).isNotNull() & (F.col(COUNTRY) != ""))


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Lines, customers and dollar gross per country and day with any line."""
    # One row per customer first: no task has to hold all customers of a day.
    per_customer = (
        in_a_country(orders).groupBy(COUNTRY, DATE, USER).agg(F.count(F.lit(1)).alias("_lines"), F.sum(to_usd(GROSS)).alias("_usd"))
    )
    return per_customer.groupBy(COUNTRY, DATE).agg(
        F.sum("_lines").cast("double").alias("orders"),
        F.count(USER).cast("double").alias("customers"),
        F.coalesce(F.sum("_usd"), F.lit(0.0)).alias("gross_bookings_usd"),
    )


def metric_anomalies(daily: DataFrame) -> DataFrame:
    """Days whose figure differs from the median of the 56 days before by more than
    eight times their median deviation.

    Days without any line count as 0, up to the latest day of all countries. Takes
    the rows of :func:`daily_metrics`, stored, as they are read several times; each
    window covers one country's days, however many lines these have.
    """
    last_day = F.lit(daily.agg(F.max(DATE)).first()[0]).cast("date")
    span = daily.groupBy(COUNTRY).agg(F.min(DATE).alias("first_day"))
    days = span.select(COUNTRY, "first_day", F.explode(F.sequence("first_day", last_day)).alias(DATE))
    filled = days.join(daily, [COUNTRY, DATE], "left").fillna(0.0, METRICS)
    before = Window.partitionBy(COUNTRY).orderBy(DATE).rowsBetween(-DAYS_BEFORE, -1)
    recent = filled.select(
        COUNTRY, DATE, "first_day", *METRICS, *[F.collect_list(m).over(before).alias(f"{m}_before") for m in METRICS]
    )
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.sort_array(f"{m}_before").alias("usual")) for m in METRICS]))
    judged = recent.where(F.datediff(DATE, "first_day") >= DAYS_BEFORE).select(COUNTRY, DATE, each.alias("_m")).select(COUNTRY, DATE, "_m.*")
    judged = judged.withColumn("expected", F.expr(median_sql("usual")))
    judged = judged.withColumn("apart", F.expr("array_sort(transform(usual, v -> abs(v - expected)))"))
    judged = judged.withColumn("spread", F.expr(median_sql("apart")))
    stands_out = F.abs(F.col("value") - F.col("expected")) > SPREADS * F.col("spread")
    return judged.where((F.col("expected") > 0) & (F.col("spread") > 0) & stands_out).select(
        COUNTRY, DATE, "metric", "value", "expected", "spread"
    )


def daily_refunds(rows: DataFrame) -> DataFrame:
    """Lines and refunded lines per country and day."""
    return in_a_country(rows).groupBy(COUNTRY, DATE).agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_refunded()).alias("refunds"))


def refund_alerts(daily: DataFrame) -> DataFrame:
    """Weeks, ending on any day, in which a country has far more refunds than its
    overall share of refunds lets expect.

    A day can have several rows in ``daily``, which are added up.
    """
    overall = daily.groupBy(COUNTRY).agg(F.sum("lines").alias("_all_lines"), F.sum("refunds").alias("_all_refunds"))
    ends = F.explode(F.sequence(F.col(DATE), F.date_add(DATE, WEEK_DAYS - 1))).alias("window_end")
    weeks = daily.select(COUNTRY, ends, "lines", "refunds").groupBy(COUNTRY, "window_end")
    weeks = weeks.agg(F.sum("lines").alias("lines"), F.sum("refunds").alias("refunds")).where(F.col("lines") >= FEWEST_LINES)
    # Multiplied first, so that the quotient is rounded once only.
    expected = (F.col("lines") * F.col("_all_refunds")).cast("double") / F.col("_all_lines")
    weeks = weeks.join(overall, COUNTRY).withColumn("expected_refunds", expected)
    many = F.col("refunds") - F.col("expected_refunds") > DEVIATIONS * F.sqrt("expected_refunds")
    return weeks.where(many).select(COUNTRY, "window_end", "lines", "refunds", "expected_refunds")
