"""The few segments of orders that explain a change in revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators.lifecycle import order_classification
from voucherflow.schema import COUNTRY, DATE, PLATFORM, USER

DIMENSIONS = (COUNTRY, PLATFORM, "order_type")
# Segments that changed by at least this share of the largest change compete.
NEAR_LARGEST = 0.8


def revenue_cells(valued: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Lines and dollar gross of both periods per combination of dimensions.

    ``valued`` has the order lines with their ``gross_bookings_usd``. Periods include both
    their days. The result is as large as there are combinations, however many orders.
    """
    within = lambda period: F.col("day").between(*(F.lit(dt.date.fromisoformat(day)) for day in period))
    columns = (COUNTRY, PLATFORM, "day", "usd")
    lines = valued.withColumns({"day": F.col(DATE), "usd": F.coalesce("gross_bookings_usd", F.lit(0.0))})
    typed = order_classification(lines, keep=columns).select("order_type", *columns)
    unknown = lines.where(F.col(USER).isNull()).select(F.lit(None).cast("string").alias("order_type"), *columns)
    lines = typed.unionByName(unknown).where(within(before) | within(after))
    spent = lambda period: F.sum(F.when(within(period), F.col("usd")).otherwise(0.0))
    return lines.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("order_lines"), spent(before).alias("before_usd"), spent(after).alias("after_usd"))


def change_drivers(spark: SparkSession, cells: DataFrame, most: int = 5) -> DataFrame:
    """Find the smallest segment with nearly the largest change, set its lines
    aside, and go on with the rest, up to ``most`` times. Driver 0 is what is left.

    ``cells`` is read for every driver, so it should be stored. Only the chosen
    segment, one row, comes to the driver each time.
    """
    sums = [F.sum(c).alias(c) for c in ("order_lines", "before_usd", "after_usd")]
    fixed = [columns for n in range(1, len(DIMENSIONS) + 1) for columns in combinations(DIMENSIONS, n)]
    # Columns that a grouping set leaves out have their bit set, the first column the highest.
    left_out = {sum(1 << k for k, c in enumerate(reversed(DIMENSIONS)) if c not in columns): i for i, columns in enumerate(fixed)}
    place = F.create_map(*[F.lit(x) for pair in left_out.items() for x in pair])
    change = F.abs(F.col("after_usd") - F.col("before_usd"))
    found = []
    while len(found) < most:
        segments = cells.groupingSets([[F.col(c) for c in columns] for columns in fixed], *DIMENSIONS).agg(*sums, F.grouping_id().cast("int").alias("_set"))
        segments = segments.withColumn("_set", place[F.col("_set")])
        largest = segments.agg(F.max(change)).first()[0]
        if largest is None:
            break
        order = ["order_lines", "_set", *[F.col(c).asc_nulls_first() for c in DIMENSIONS]]
        best = segments.where(change >= NEAR_LARGEST * largest).orderBy(*order).first()
        columns = fixed[best["_set"]]
        found.append((len(found) + 1, list(columns), *[best[c] for c in (*DIMENSIONS, "order_lines", "before_usd", "after_usd")]))
        cells = cells.where(~all_of([F.col(c).eqNullSafe(F.lit(best[c])) for c in columns]))
    rest = cells.agg(*sums).first()
    found.append((0, [], None, None, None, *[x or 0 for x in rest[:1]], *[float(x or 0) for x in rest[1:]]))
    names = ", ".join(f"{c} string" for c in DIMENSIONS)
    return spark.createDataFrame(found, f"driver long, fixed_columns array<string>, {names}, order_lines long, before_usd double, after_usd double")


def all_of(conditions: Sequence[F.Column]) -> F.Column:
    whole = F.lit(True)
    for condition in conditions:
        whole = whole & condition
    return whole
