"""Merging a newly arrived feed batch into stored orders and customer model,
giving the same rows a full rebuild would.

A merge joins the stored table with the affected keys and writes the result as
a new version, so readers of the old one are never disturbed.

A batch can change rows it does not contain: a late row can supply the
latest country for a customer's earlier lines, and a historical copy keeps
priority over a newer one of the same order id. So the merge keeps every
standardised row seen so far, works out which order ids the batch can
affect, re-cleans and re-deduplicates only those, and swaps them into the
table. The customer model is then recomputed only for customers whose
lines changed.

Each customer's latest line with a country is kept as a table of its own, so the
history is read for the affected order ids only, and for lines without a country,
which have their own partitions.

Applying the same batch twice changes nothing: standardised rows are stored
per batch id and replaced, not appended, on a repeat, and the latest of the same
lines stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators import cleaning, customers
from voucherflow.operators.joins import mark_candidates
from voucherflow.schema import COUNTRY, HISTORICAL, ORDER, ORDERS_COLUMNS, RECENT, USER
from voucherflow.sources import COMPACT, TableStore, ensure_checkpoint_dir, union_sources, working_tables

STANDARDISED_HISTORY = "incremental.standardised_batches"
COUNTRIES = "incremental.latest_countries"
ORDERS = "incremental.orders"
MASTER_CUSTOMER = "incremental.master_customer"
BATCH = "batch_id"
NO_COUNTRY = "has_no_country"


def _null_safe_keys(df: DataFrame, key: str, other: DataFrame, how: str) -> DataFrame:
    """Semi or anti join that shuffles only rows whose key may be in ``other``."""
    found, apart = mark_candidates(df, F.col(key), other.select(F.xxhash64(f"_{key}").alias("_digest")))
    joined = found.join(other, found[key].eqNullSafe(other[f"_{key}"]), how)
    return joined.unionByName(apart) if how == "left_anti" else joined


def replace_rows(store: TableStore, name: str, rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Write a new version of a table in which ``rows`` take the place of all rows
    whose key is in ``keys`` (column ``_<key>``, NULL allowed). The version before
    stays for its readers; earlier ones of the same store object are removed."""
    kept = _null_safe_keys(store.read(name), key, keys, "left_anti")
    merged = store.write(kept.unionByName(rows), name)
    store.drop_replaced(name, keep=2)
    return merged


def store_batch(
    store: TableStore, feeds: dict[str, DataFrame], batch_id: str, first: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store a batch's standardised rows in their own partitions, and bring the
    customers' latest countries up to date.

    Returns every stored row, those of the batch, and each customer's country.
    Writing the same batch id again replaces its partitions, so a repeat adds
    nothing; the first batch replaces the whole history.
    """
    path = store.path(STANDARDISED_HISTORY)
    standardised = cleaning.standardised_orders(cleaning.typed_orders(union_sources(feeds)))
    (
        standardised.withColumns({BATCH: F.lit(batch_id), NO_COUNTRY: F.col(COUNTRY).isNull().cast("int")})
        .write.mode("overwrite")
        .options(**COMPACT)
        .option("partitionOverwriteMode", "static" if first else "dynamic")
        .partitionBy(BATCH, NO_COUNTRY)
        .parquet(path)
    )
    history = store.spark.read.parquet(path)
    batch = history.where(F.col(BATCH) == batch_id)
    latest = cleaning.latest_countries(batch)
    if not first:
        latest = store.read(COUNTRIES).unionByName(latest).groupBy(USER).agg(F.max("latest").alias("latest"))
    countries = store.write(latest, COUNTRIES).select(USER, f"latest.{COUNTRY}")
    store.drop_replaced(COUNTRIES)
    return history, batch, countries


def affected_orders(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Order ids (NULL included) whose published row the batch can change:
    its own ids, and ids of lines with a missing country belonging to a
    customer the batch mentions."""
    own = batch.select(F.col(ORDER).alias(f"_{ORDER}"))
    users = batch.where(F.col(USER).isNotNull()).select(F.col(USER).alias("_u")).distinct()
    backfilled = (
        history.where(F.col(NO_COUNTRY) == 1)
        .join(users, F.col(USER) == F.col("_u"), "left_semi")
        .select(F.col(ORDER).alias(f"_{ORDER}"))
    )
    return own.unionByName(backfilled).distinct()


def initial_load(store: TableStore, feeds: dict[str, DataFrame], city_country: DataFrame, batch_id: str) -> DataFrame:
    """Start an incremental store from a first set of feeds."""
    history, _, countries = store_batch(store, feeds, batch_id, first=True)
    with working_tables(store.spark, "clean") as keep:
        clean = keep(cleaning.clean_orders(history, city_country, countries))
        return store.write(cleaning.publish_orders(cleaning.deduped_stored_orders(clean)), ORDERS)


def merge_batch(
    store: TableStore, feeds: dict[str, DataFrame], city_country: DataFrame, batch_id: str
) -> tuple[DataFrame, DataFrame]:
    """Merge a feed batch into stored orders.

    Returns the new orders and the affected order ids. Only the affected ids
    are cleaned again.
    """
    ensure_checkpoint_dir(store.spark)
    history, batch, countries = store_batch(store, feeds, batch_id)
    keys = affected_orders(history, batch).checkpoint(eager=True)
    # All rows of the batch itself are affected, so only earlier ones are looked up.
    earlier = _null_safe_keys(history.where(F.col(BATCH) != batch_id), ORDER, keys, "left_semi")
    with working_tables(store.spark, "clean") as keep:
        clean = keep(cleaning.clean_orders(batch.unionByName(earlier), city_country, countries))
        refreshed = cleaning.publish_orders(cleaning.deduped_stored_orders(clean))
        return replace_rows(store, ORDERS, refreshed.select(*ORDERS_COLUMNS), keys, ORDER), keys


def refresh_customers(
    store: TableStore, old_orders: DataFrame, new_orders: DataFrame, keys: DataFrame, as_of
) -> DataFrame:
    """Recompute customer rows only for customers whose lines changed.

    ``old_orders`` is the version from before the merge.
    """
    before = _null_safe_keys(old_orders, ORDER, keys, "left_semi").select(USER)
    after = _null_safe_keys(new_orders, ORDER, keys, "left_semi").select(USER)
    touched = before.unionByName(after).where(F.col(USER).isNotNull()).distinct().select(
        F.col(USER).alias("_tu")
    ).checkpoint(eager=True)
    lines = new_orders.join(touched, F.col(USER) == F.col("_tu"), "left_semi")
    recomputed = customers.master_customer(lines, as_of)
    return replace_rows(store, MASTER_CUSTOMER, recomputed, touched.select(F.col("_tu").alias(f"_{USER}")), USER)


def orders_incremental_upsert(
    spark: SparkSession, store: TableStore, historical: DataFrame, recent: DataFrame, city_country: DataFrame
) -> DataFrame:
    """Build orders from the historical feed alone, then merge the recent feed."""
    initial_load(store, {HISTORICAL: historical}, city_country, "historical")
    orders, _ = merge_batch(store, {RECENT: recent}, city_country, "recent")
    return orders


def master_customer_incremental(
    spark: SparkSession, store: TableStore, historical: DataFrame, recent: DataFrame, city_country: DataFrame, as_of
) -> DataFrame:
    """Customer model from historical orders, then refreshed for the customers
    the recent feed touches."""
    ensure_checkpoint_dir(spark)
    first = initial_load(store, {HISTORICAL: historical}, city_country, "historical")
    store.write(customers.master_customer(first, as_of), MASTER_CUSTOMER)
    orders, keys = merge_batch(store, {RECENT: recent}, city_country, "recent")
    return refresh_customers(store, first, orders, keys, as_of)
