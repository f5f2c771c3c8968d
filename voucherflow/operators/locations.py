"""Misspelt cities, and where customers lived over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.schema import CITY, COUNTRY, DATE, ORDER, USER

MOST_EDITS = 2


def edits_allowed(city: str) -> Column:
    """Typing errors that a name of this length may have."""
    return F.when(F.length(city) >= 9, 2).when(F.length(city) >= 5, 1).otherwise(0)


def shortened(name: str) -> Column:
    """``name`` without any up to two of its characters.

    Two names at most two edits apart have such a shortened form in common, so an
    equality join on these forms finds all candidates.
    """
    without_one = "transform(sequence(1, greatest(length({0}), 1)), i -> concat(substring({0}, 1, i - 1), substring({0}, i + 1)))"
    once = without_one.format(name)
    return F.expr(f"array_distinct(concat(array({name}), {once}, flatten(transform({once}, w -> {without_one.format('w')}))))")


def nearest_cities(cities: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each of distinct ``cities``, the one lookup city that is nearest and near enough."""
    known = lookup.select("city", "country", F.lower("city").alias("name"), F.length("city").alias("size"))
    longest = known.agg(F.max("size")).first()[0] or 0
    # Texts that are too long to be any known city have no forms made.
    asked = cities.where(F.length(CITY) <= longest + MOST_EDITS).select(CITY, F.lower(CITY).alias("typed"))
    forms = asked.select(CITY, "typed", F.explode(shortened("typed")).alias("form"))
    known_forms = known.select("city", "country", "name", F.explode(shortened("name")).alias("known_form"))
    pairs = forms.join(known_forms, F.col("form") == F.col("known_form")).select(CITY, "typed", "city", "country", "name").distinct()
    near = pairs.withColumn("edits", F.levenshtein("typed", "name")).where(F.col("edits") <= edits_allowed(CITY))
    best = near.groupBy(CITY, "edits").agg(F.count(F.lit(1)).alias("ways"), F.min(F.struct("city", "country")).alias("to"))
    best = best.groupBy(CITY).agg(F.min(F.struct("edits", "ways", "to")).alias("best")).where("best.ways = 1")
    return best.select(F.col(CITY).alias("_typed"), F.col("best.to.city").alias("repaired_city"), F.col("best.to.country").alias("country"))


def city_spelling_repair(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each city typed on orders, the lookup city it probably means, and how many
    lines without a country that would fill. ``lookup`` has one row per city."""
    lines = orders.where(F.col(CITY) != "").groupBy(CITY).agg(F.count(F.lit(1)).alias("order_lines"), F.count_if(F.col(COUNTRY).isNull()).alias("missing"))
    found = lines.join(nearest_cities(lines.select(CITY), lookup), F.col(CITY) == F.col("_typed"), "left")
    filled = F.when(F.col("country").isNotNull(), F.col("missing")).otherwise(0)
    return found.select(CITY, "repaired_city", "country", "order_lines", filled.cast("long").alias("filled_lines"))


def location_history(orders: DataFrame) -> DataFrame:
    """One row per customer and period spent at one location.

    Lines are first counted per customer and day, so however many a customer has,
    the window sees one row a day.
    """
    named = (F.col(CITY) != "") & (F.col(COUNTRY) != "")
    # Of a day's lines the one with the greatest id names the location, NULL being smallest.
    latest = F.max(F.when(named, F.struct(F.struct(ORDER, CITY, COUNTRY).alias("of"))))
    days = orders.where(F.col(USER).isNotNull() & F.col(DATE).isNotNull()).groupBy(USER, DATE).agg(latest.alias("last"), F.count(F.lit(1)).alias("n"))
    at = F.when(F.col("last").isNotNull(), F.struct(F.col(f"last.of.{CITY}").alias(CITY), F.col(f"last.of.{COUNTRY}").alias(COUNTRY)))
    by_day = Window.partitionBy(USER).orderBy(DATE)
    here = days.select(USER, DATE, "n", F.last(at, ignorenulls=True).over(by_day).alias("here")).where("here IS NOT NULL")
    moved = ~F.col("here").eqNullSafe(F.lag("here").over(by_day))
    periods = here.withColumn("period", F.count_if(moved).over(by_day)).groupBy(USER, "period")
    periods = periods.agg(F.min(DATE).alias("valid_from"), F.any_value("here").alias("here"), F.sum("n").alias("order_lines"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy(USER).orderBy("valid_from")), 1)
    return periods.select(USER, "valid_from", until.alias("valid_to"), f"here.{CITY}", f"here.{COUNTRY}", "order_lines")
