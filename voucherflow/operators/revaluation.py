"""Order amounts in dollars at official daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import to_usd
from voucherflow.operators.joins import broadcast_if_small
from voucherflow.operators.reports import fx_rate_table
from voucherflow.schema import COUNTRY, DATE, FX, GROSS, MARGIN, ORDER, VFM


def country_day_rates(orders: DataFrame, country_currency: DataFrame, rates: DataFrame) -> DataFrame:
    """For every country and day of the orders (day NULL included) its currency
    and the latest rate published for that day or an earlier one.

    The days asked for and the days with a rate are put on one timeline per
    currency, along which the latest rate is carried forward.
    """
    currencies = country_currency.groupBy("country").agg(F.min("currency").alias("currency"))
    days = orders.select(F.col(COUNTRY).alias("country"), F.col(DATE).alias("day")).distinct().join(currencies, "country")
    # Of several publications for a day the latest counts.
    latest = F.max(F.struct("published_at", "usd_per_unit"))["usd_per_unit"]
    published = rates.groupBy("currency", F.col("rate_date").alias("day")).agg(latest.alias("usd_per_unit"))
    published = published.select("currency", "day", F.struct(F.col("day").alias("rate_date"), "usd_per_unit").alias("rate"))
    asked = days.where("day IS NOT NULL").select("currency", "day").distinct()
    timeline = asked.join(published, ["currency", "day"], "full_outer")
    so_far = Window.partitionBy("currency").orderBy("day")
    known = timeline.select("currency", "day", F.last("rate", ignorenulls=True).over(so_far).alias("rate"))
    return days.join(known, ["currency", "day"], "left").select("country", "day", "currency", "rate.rate_date", "rate.usd_per_unit")


def fx_revaluation(orders: DataFrame, country_currency: DataFrame, rates: DataFrame, *keep: str) -> DataFrame:
    """Gross, margin and VFM of every order line at the official rate, with the
    columns named in ``keep``.

    A line without a currency, a date or an earlier official rate keeps its own
    rate. ``orders`` is read several times, so it should be a stored table. Rates are
    few, one per country and day, so lines stay where they are.
    """
    per_day = broadcast_if_small(country_day_rates(orders, country_currency, rates))
    same_day = (F.col(COUNTRY) == per_day["country"]) & F.col(DATE).eqNullSafe(per_day["day"])
    valued = orders.join(per_day, same_day, "left").withColumn(
        "usd_rate", F.when(F.col("rate_date").isNull(), F.col(FX)).otherwise(F.col("usd_per_unit"))
    )
    return valued.select(
        ORDER,
        *keep,
        "currency",
        "rate_date",
        "usd_rate",
        to_usd(GROSS, "usd_rate").alias("gross_bookings_usd"),
        to_usd(MARGIN, "usd_rate").alias("margin_1_usd"),
        to_usd(VFM, "usd_rate").alias("vfm_usd"),
    )


# A rate is judged by those of this many days before and after, if there are enough.
DAYS_AROUND, FEWEST_RATES = 15, 10


def median_sql(values: str) -> str:
    """Middle value of a sorted array, or the mean of the middle two."""
    return f"(({values})[int((size({values}) - 1) / 2)] + ({values})[int(size({values}) / 2)]) / 2"


def fx_rate_outliers(orders: DataFrame) -> DataFrame:
    """Order lines whose rate differs from the typical rate of their country and
    weeks by more than 2% and by more than six times the usual spread.

    Medians are taken over one rate a day, so each is one of at most 31 values,
    however many lines a day has. ``orders`` is read twice, so it should be stored.
    """
    daily = fx_rate_table(orders.where(F.col(COUNTRY) != "")).select(F.col(COUNTRY).alias("country"), DATE, "rate")
    around = F.sequence(F.date_sub(DATE, DAYS_AROUND), F.date_add(DATE, DAYS_AROUND))
    near = daily.select("country", F.explode(around).alias("day"), "rate").groupBy("country", "day").agg(F.sort_array(F.collect_list("rate")).alias("rates"))
    typical = near.where(F.size("rates") >= FEWEST_RATES).withColumn("typical_rate", F.expr(median_sql("rates")))
    typical = typical.withColumn("apart", F.expr("array_sort(transform(rates, r -> abs(r - typical_rate)))"))
    typical = typical.select("country", "day", "typical_rate", F.expr(median_sql("apart")).alias("spread"))
    lines = orders.where(F.col(FX).isNotNull()).select(ORDER, COUNTRY, DATE, F.col(FX).alias("fx_rate"))
    judged = lines.join(typical, (F.col(COUNTRY) == F.col("country")) & (F.col(DATE) == F.col("day")))
    off = F.abs(F.col("fx_rate") - F.col("typical_rate"))
    return judged.where((off > 6 * F.col("spread")) & (off > 0.02 * F.col("typical_rate"))).select(ORDER, COUNTRY, DATE, "fx_rate", "typical_rate", "spread")
