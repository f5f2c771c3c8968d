"""From the raw union to published orders: typing, standardising, imputing
missing countries, de-duplicating and publishing.

Every step keeps the row count except de-duplication, and none needs Python:
casting and normalisation are projections, imputation is an aggregate joined
back to the rows that need it, and de-duplication is a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.functions.casting import safe_date_sql, safe_double_sql
from voucherflow.functions.text import (
    blank_to_null_sql,
    canonical_platform_sql,
    platform_unknown_sql,
    title_case_sql,
    trim_ws_sql,
)
from voucherflow.operators.joins import broadcast_if_small, mark_candidates
from voucherflow.schema import (
    AMOUNT_COLUMNS,
    CITY,
    CLEAN_COLUMNS,
    COUNTRY,
    DATE,
    HISTORICAL,
    ORDER,
    ORDERS_COLUMNS,
    PARENT,
    PLATFORM,
    PROMO,
    QUALITY_LOG_COLUMNS,
    SOURCE,
    STANDARDISED_COLUMNS,
    STATUS,
    TYPED_COLUMNS,
    USER,
)


def typed_orders(raw: DataFrame) -> DataFrame:
    """Cast the date and the six amounts; malformed values become NULL.

    Other columns, ``source_file`` included, keep their text. No row is dropped.
    """
    casts = {DATE: safe_date_sql(f"`{DATE}`")}
    casts.update({c: safe_double_sql(f"`{c}`") for c in AMOUNT_COLUMNS})
    return raw.selectExpr(*[f"{casts[c]} AS `{c}`" if c in casts else f"`{c}`" for c in TYPED_COLUMNS])


def standardised_orders(typed: DataFrame) -> DataFrame:
    """Normalise text columns and flag unrecognised platforms.

    Identifiers are trimmed; country trimmed and upper-cased (empty stays
    empty); city title-cased; platform mapped to app, web or touch; promo code
    trimmed with blanks as NULL; status trimmed and lower-cased.
    """
    rules = {
        USER: trim_ws_sql(f"`{USER}`"),
        ORDER: trim_ws_sql(f"`{ORDER}`"),
        PARENT: trim_ws_sql(f"`{PARENT}`"),
        CITY: title_case_sql(f"`{CITY}`"),
        COUNTRY: f"upper({trim_ws_sql(f'`{COUNTRY}`')})",
        PLATFORM: canonical_platform_sql(f"`{PLATFORM}`"),
        PROMO: blank_to_null_sql(f"`{PROMO}`"),
        STATUS: f"lower({trim_ws_sql(f'`{STATUS}`')})",
        "platform_unknown": platform_unknown_sql(f"`{PLATFORM}`"),
        "platform_raw": trim_ws_sql(f"`{PLATFORM}`"),
    }
    return typed.selectExpr(*[f"{rules[c]} AS `{c}`" if c in rules else f"`{c}`" for c in STANDARDISED_COLUMNS])


def latest_countries(standardised: DataFrame) -> DataFrame:
    """Each user's latest line with a country, as a struct of date, order id and
    country, whose order says which of two lines is later.

    NULL dates and ids count earliest. An empty country is a value. Users without
    any country and the NULL user are absent. This is a partial aggregate, so a
    user holding a large share of the rows is combined map-side.
    """
    latest = F.max(F.struct(F.col(DATE), F.col(ORDER), F.col(COUNTRY)))
    return standardised.where(F.col(USER).isNotNull() & F.col(COUNTRY).isNotNull()).groupBy(USER).agg(latest.alias("latest"))


def country_backfill_by_user(standardised: DataFrame) -> DataFrame:
    """Each user's latest known country over their whole history."""
    return latest_countries(standardised).select(USER, f"latest.{COUNTRY}")


def country_from_city(city_country: DataFrame) -> DataFrame:
    """Resolve the city lookup: one row per city; ambiguous cities fill nothing."""
    return (
        city_country.groupBy("city")
        .agg(F.count_distinct("country").alias("_n"), F.min("country").alias("_c"))
        .select(
            "city",
            F.when(F.col("_n") == 1, F.col("_c")).alias("country"),
            (F.col("_n") > 1).alias("is_ambiguous"),
        )
    )


def clean_orders(
    standardised: DataFrame, city_country: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Fill missing countries from the user's history, then from the city lookup.

    ``country_was_null`` records whether the standardised country was NULL.
    ``countries`` has each user's country; it defaults to that of the rows being
    cleaned, and an incremental merge, which cleans only some rows, passes what it
    knows from all. Only rows with a NULL country take part in the joins; the rest
    pass through untouched, so the shuffle carries just the rows being filled.
    """
    backfill = (country_backfill_by_user(standardised) if countries is None else countries).select(
        F.col(USER).alias("_bf_user"), F.col(COUNTRY).alias("_bf_country")
    )
    cities = broadcast_if_small(
        country_from_city(city_country)
        .where(~F.col("is_ambiguous"))
        .select(F.col("city").alias("_lk_city"), F.col("country").alias("_lk_country"))
    )

    present = standardised.where(F.col(COUNTRY).isNotNull()).select(
        *[c for c in STANDARDISED_COLUMNS if c not in ("platform_unknown", "platform_raw")],
        F.lit(False).alias("country_was_null"),
        "platform_unknown",
        "platform_raw",
    )
    # The second key equals the first for known users. Rows without one match
    # nothing, and it spreads them over the shuffle by order id.
    same_user = (F.col(USER) == F.col("_bf_user")) & (F.coalesce(USER, ORDER) == F.col("_bf_user"))
    missing = (
        standardised.where(F.col(COUNTRY).isNull())
        .join(backfill, same_user, "left")
        .join(cities, F.col(CITY) == F.col("_lk_city"), "left")
        .withColumn(COUNTRY, F.coalesce(F.col("_bf_country"), F.col("_lk_country")))
        .withColumn("country_was_null", F.lit(True))
    )
    return present.select(*CLEAN_COLUMNS).unionByName(missing.select(*CLEAN_COLUMNS))


def dedup_priority(df: DataFrame) -> list:
    """Sort key that picks the kept copy of an order line.

    The historical feed first, then the earliest date, then the smallest
    values of the remaining columns in column order, NULLs first.
    """
    rest = [c for c in df.columns if c not in (DATE,)]
    return [F.when(F.col(SOURCE) == HISTORICAL, 0).otherwise(1).alias("_priority"), F.col(DATE)] + [
        F.col(c) for c in rest
    ]


def deduped_orders(clean: DataFrame) -> DataFrame:
    """Keep one row per order id; all NULL ids form one group.

    Expressed as ``min(struct(priority, row))`` per order id rather than a
    ranking window: the aggregate combines copies map-side, so even a group
    holding a large share of all rows (such as the NULL id) reaches the
    final task as one row per input partition. Running it again on its own
    output changes nothing.
    """
    kept = F.min(F.struct(*dedup_priority(clean))).alias("_kept")
    cols = clean.columns
    return clean.groupBy(ORDER).agg(kept).select(*[F.col(f"_kept.{c}").alias(c) for c in cols])


def deduped_stored_orders(clean: DataFrame) -> DataFrame:
    """:func:`deduped_orders` for rows that are stored, so that reading them again
    costs little.

    Most order ids come once, and their rows stay where they are. A first pass
    shuffles hashes of the ids alone, and only rows whose id may come again are
    shuffled whole.
    """
    hashes = clean.groupBy(F.xxhash64(ORDER).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    again, once = mark_candidates(clean, F.col(ORDER), hashes.where("_n > 1"))
    return once.unionByName(deduped_orders(again))


def publish_orders(deduped: DataFrame) -> DataFrame:
    """The analyst-facing orders: 15 typed feed columns plus ``source_file``."""
    return deduped.select(*ORDERS_COLUMNS)


def quality_log(deduped: DataFrame) -> DataFrame:
    """The audit flags that publishing drops, one row per kept order line."""
    return deduped.select(*QUALITY_LOG_COLUMNS)


def orders_from_raw(raw: DataFrame, city_country: DataFrame) -> DataFrame:
    """The whole cleaning chain from the raw union to published orders."""
    std = standardised_orders(typed_orders(raw))
    return publish_orders(deduped_orders(clean_orders(std, city_country)))


__all__ = [
    "clean_orders",
    "country_backfill_by_user",
    "country_from_city",
    "deduped_orders",
    "deduped_stored_orders",
    "latest_countries",
    "orders_from_raw",
    "publish_orders",
    "quality_log",
    "standardised_orders",
    "typed_orders",
]
