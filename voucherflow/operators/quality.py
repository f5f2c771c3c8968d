"""Profiles of every layer and the pass/fail scorecard.

Each profile is a single aggregate over its layer; the scorecard computes
one aggregate per table -- all checks of a table share one scan -- and
unpivots the counts into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.functions import canonical_platform, platform_unknown, safe_date, short_digest, trim_ws
from voucherflow.operators.rules import order_rules
from voucherflow.schema import (
    AMOUNT_COLUMNS,
    COUNTRY,
    DATE,
    HISTORICAL,
    ORDER,
    PLATFORM,
    RECENT,
    SOURCE,
    STATUS,
    USER,
)

PASS = "✓ PASS"
FAIL = "✗ FAIL"


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def source_profile(raw: DataFrame) -> DataFrame:
    """Rows and smallest and largest raw date text per feed, before casting."""
    return raw.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(DATE).alias("min_date"),
        F.max(DATE).alias("max_date"),
    ).orderBy(SOURCE)


def null_profile(typed: DataFrame) -> DataFrame:
    """NULL counts of the date and six amounts after casting, and all rows."""
    names = ["null_date", "null_fx_rate", "null_list_price", "null_deal_discount",
             "null_gross_bookings", "null_margin_1", "null_vfm"]
    cols = [DATE] + AMOUNT_COLUMNS
    return typed.agg(
        *[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(cols, names)],
        F.count(F.lit(1)).alias("total_rows"),
    )


def value_counts(df: DataFrame, cols: list[str], name: str = "row_count") -> DataFrame:
    """Distribution of the given columns, NULL included, most frequent first."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), *cols)


def platform_canonical(raw: DataFrame) -> DataFrame:
    """Every raw platform spelling with its canonical value and row count."""
    return raw.groupBy(F.col(PLATFORM).alias("raw_platform")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_platform",
        canonical_platform("raw_platform").alias(PLATFORM),
        platform_unknown("raw_platform").alias("platform_unknown"),
        "rows",
    )


def imputation_report(clean: DataFrame) -> DataFrame:
    """Rows whose country was original, filled, or still missing."""
    resolution = (
        F.when(~F.col("country_was_null"), F.lit("a · original value"))
        .when(F.col(COUNTRY).isNotNull(), F.lit("b · backfilled"))
        .otherwise(F.lit("c · still null"))
    )
    return clean.groupBy(resolution.alias("country_resolution")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).orderBy("country_resolution")


def _dedup_stage(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(ORDER).alias("distinct_orders")
    ).select(
        F.lit(stage).alias("stage"),
        "total_rows",
        "distinct_orders",
        (F.col("total_rows") - F.col("distinct_orders")).alias("duplicates_removed"),
    )


def dedup_report(clean: DataFrame, deduped: DataFrame) -> DataFrame:
    """Rows and distinct order ids before and after de-duplication."""
    return _dedup_stage(clean, "before dedup").unionByName(_dedup_stage(deduped, "after dedup"))


def orders_profile(orders: DataFrame) -> DataFrame:
    """Rows, distinct customers and orders, date range, missing values."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(USER).alias("distinct_users"),
        F.count_distinct(ORDER).alias("distinct_orders"),
        F.min(DATE).alias("min_date"),
        F.max(DATE).alias("max_date"),
        F.count_if(F.col(COUNTRY).isNull()).alias("null_country"),
        F.count_if(F.col(PLATFORM).isNull()).alias("null_platform"),
    )


STRUCTURAL_CHECKS = [
    "S1 · raw union: missing source_file",
    "S2 · typed: NULL from SAFE_CAST",
    "S3 · standardised: unknown platform values",
    "S4 · clean: country still null after backfill",
    "S5 · deduped: duplicate order_uuid remaining",
    "S6 · analytics.orders: null platform",
    "S7 · master_customer: duplicate user_uuid",
    "S7 · master_customer: null segment",
]


def _as_rows(counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (check_name, violations) rows."""
    pairs = [
        F.struct(F.lit(c).alias("check_name"), F.col(f"`{c}`").cast("long").alias("violations"))
        for c in counts.columns
    ]
    return counts.select(F.inline(F.array(*pairs)))


def scorecard(
    raw: DataFrame,
    typed: DataFrame,
    standardised: DataFrame,
    clean: DataFrame,
    deduped: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Nineteen (check_name, violations, status) rows sorted by name.

    A check passes at zero violations; a failure is a row, never an error. The
    cleaned layer keeps every line and the columns that the layers before it are
    judged by, so it can stand in for them. It is then read once for all of these.
    """
    s = STRUCTURAL_CHECKS
    by_line = [
        (raw, F.count_if(F.col(SOURCE).isNull()).alias(s[0])),
        (typed, F.count_if(_any_null(AMOUNT_COLUMNS)).alias(s[1])),
        (standardised, F.count_if(F.col("platform_unknown")).alias(s[2])),
        (clean, F.count_if(F.col("country_was_null") & F.col(COUNTRY).isNull()).alias(s[3])),
    ]
    parts = [
        *[layer.agg(count) for layer, count in by_line if layer is not clean],
        clean.agg(*[count for layer, count in by_line if layer is clean]),
        deduped.agg((F.count(F.lit(1)) - F.count_distinct(*short_digest(ORDER))).alias(s[4])),
        orders.agg(
            F.count_if(F.col(PLATFORM).isNull()).alias(s[5]),
            *[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(r.score_name) for r in order_rules()],
        ),
        customers.agg(
            (F.count(F.lit(1)) - F.count_distinct(USER)).alias(s[6]),
            F.count_if(F.col("customer_segment").isNull()).alias(s[7]),
        ),
    ]
    rows = reduce(DataFrame.unionByName, [_as_rows(p) for p in parts])
    return rows.select(
        "check_name",
        "violations",
        F.when(F.col("violations") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
    ).orderBy("check_name")


def late_arrivals(recent_raw: DataFrame, historical_raw: DataFrame, boundary: str = "2023-07-01") -> DataFrame:
    """Lines of the older period delivered only by the newer feed, per month,
    split into replays of historical lines and lines never seen before."""
    late = recent_raw.select(safe_date(DATE).alias("_date"), trim_ws(F.col(ORDER)).alias("_order")).where(
        F.col("_date") < F.lit(boundary).cast("date")
    )
    known = historical_raw.select(trim_ws(F.col(ORDER)).alias("_hist_order")).where(
        F.col("_hist_order").isNotNull()
    ).distinct()
    flagged = late.join(known, F.col("_order") == F.col("_hist_order"), "left").withColumn(
        "_replayed", F.col("_hist_order").isNotNull()
    )
    return (
        flagged.groupBy(F.trunc("_date", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.count_if("_replayed").alias("replayed_rows"))
        .withColumn("new_rows", F.col("late_rows") - F.col("replayed_rows"))
    )


def cross_feed_replays(standardised: DataFrame) -> DataFrame:
    """Order ids delivered by both feeds, with how the copies differ."""
    hist = F.col(SOURCE) == HISTORICAL
    rec = F.col(SOURCE) == RECENT
    per_order = standardised.where(F.col(ORDER).isNotNull()).groupBy(ORDER).agg(
        F.count_if(hist).alias("historical_rows"),
        F.count_if(rec).alias("recent_rows"),
        F.min(F.when(hist, F.col(DATE))).alias("historical_date"),
        F.min(F.when(rec, F.col(DATE))).alias("recent_date"),
        F.array_sort(F.collect_set(F.when(hist, F.col(STATUS)))).alias("_hs"),
        F.array_sort(F.collect_set(F.when(rec, F.col(STATUS)))).alias("_rs"),
    )
    return per_order.where((F.col("historical_rows") > 0) & (F.col("recent_rows") > 0)).select(
        ORDER,
        "historical_rows",
        "recent_rows",
        "historical_date",
        "recent_date",
        (F.col("_hs") != F.col("_rs")).alias("status_changed"),
    )


def duplicate_order_conflicts(clean: DataFrame, deduped: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Order ids delivered more than once: copies, distinct versions, and the
    kept copy's feed and date."""
    versions = clean.where(F.col(ORDER).isNotNull()).groupBy(*feed_columns).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col(SOURCE) == HISTORICAL).alias("_h"),
        F.max(F.col(SOURCE) == RECENT).alias("_r"),
    )
    per_order = versions.groupBy(ORDER).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        (F.max("_h") & F.max("_r")).alias("in_both_feeds"),
    ).where(F.col("rows") > 1)
    kept = deduped.select(ORDER, F.col(SOURCE).alias("kept_source"), F.col(DATE).alias("kept_date"))
    return per_order.join(kept, ORDER).select(
        ORDER, "rows", "versions", "in_both_feeds", "kept_source", "kept_date"
    )
