"""Refresh jobs that publish tables: every staging layer, the customer model,
the revenue views and the descriptions, then the scorecard.

Each layer is written as its own table and the next layer reads the stored
table back, which cuts the lineage at every step: a failed stage restarts
from the last written layer rather than from the raw feeds, and any layer
can be rebuilt alone from the stored one before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators import catalog, cleaning, customers, quality
from voucherflow.plans import erasure
from voucherflow.plans.inputs import Inputs
from voucherflow.plans.views import monthly_view_sql, trailing_view_sql
from voucherflow.schema import MASTER_CUSTOMER_COLUMNS, ORDERS_COLUMNS
from voucherflow.sources import TableStore, register_view, resolve_work_dir

RAW_UNION = "staging.orders_raw_union"
TYPED = "staging.orders_typed"
STANDARDISED = "staging.orders_standardised"
CLEAN = "staging.orders_clean"
DEDUPED = "staging.orders_deduped"
ORDERS = "analytics.orders"
QUALITY_LOG = "analytics.orders_quality_log"
MASTER_CUSTOMER = "analytics.master_customer"
MONTHLY_VIEW = "v_monthly_revenue_mix"
TRAILING_VIEW = "v_trailing_revenue_mix"

STAGING_LAYERS = [RAW_UNION, TYPED, STANDARDISED, CLEAN, DEDUPED, ORDERS]

# Published tables and their columns, as described in the data dictionary.
PUBLISHED = {"orders": ORDERS, "master_customer": MASTER_CUSTOMER}
PUBLISHED_COLUMNS = {"orders": ORDERS_COLUMNS, "master_customer": MASTER_CUSTOMER_COLUMNS}


def default_store(spark: SparkSession, run: str | None = None) -> TableStore:
    """Tables under ``<warehouse>/voucherflow``."""
    return TableStore(spark, f"{resolve_work_dir(spark)}/voucherflow", run)


@dataclass
class Descriptions:
    """Current notes for one published table."""

    table: str | None
    columns: dict[str, str]

    @classmethod
    def from_notes(cls, notes: DataFrame, table_name: str) -> "Descriptions":
        # The current notes are at most one row per column of a table, so
        # bringing them to the driver is bounded by the table's width.
        rows = catalog.current_notes(notes.where(F.col("table_name") == table_name)).collect()
        table = next((r["description"] for r in rows if r["column_name"] is None), None)
        return cls(table, {r["column_name"]: r["description"] for r in rows if r["column_name"] is not None})


def _publish(store: TableStore, df: DataFrame, name: str, notes: Descriptions | None) -> DataFrame:
    if notes is not None:
        df = catalog.with_column_comments(df, notes.columns)
    stored = store.write(df, name)
    if notes is not None:
        catalog.apply_table_descriptions(store.spark, name, notes.table, notes.columns)
    return stored


def build_layer(store: TableStore, layer: str, city_country: DataFrame, inputs: Inputs | None = None,
                notes: Descriptions | None = None) -> DataFrame:
    """Rebuild one staging layer from the stored layer before it."""
    if layer == RAW_UNION:
        if inputs is None:
            raise ValueError("the raw union is built from the feeds")
        return store.write(erasure.without_erased(store, inputs.raw()), RAW_UNION)
    if layer == TYPED:
        return store.write(cleaning.typed_orders(store.read(RAW_UNION)), TYPED)
    if layer == STANDARDISED:
        return store.write(cleaning.standardised_orders(store.read(TYPED)), STANDARDISED)
    if layer == CLEAN:
        return store.write(cleaning.clean_orders(store.read(STANDARDISED), city_country), CLEAN)
    if layer == DEDUPED:
        return store.write(cleaning.deduped_stored_orders(store.read(CLEAN)), DEDUPED)
    if layer == ORDERS:
        deduped = store.read(DEDUPED)
        store.write(cleaning.quality_log(deduped), QUALITY_LOG)
        return _publish(store, cleaning.publish_orders(deduped), ORDERS, notes)
    raise ValueError(f"unknown layer {layer!r}")


def staging_refresh(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    notes: DataFrame | None = None,
    start_at: str = RAW_UNION,
) -> DataFrame:
    """Write every staging layer from ``start_at`` on and return stored orders.

    ``start_at`` restarts a stopped run from the first layer not yet
    written; earlier layers are read back from the store.
    """
    orders_notes = Descriptions.from_notes(notes, "orders") if notes is not None else None
    city = inputs.city_country()
    for layer in STAGING_LAYERS[STAGING_LAYERS.index(start_at):]:
        build_layer(store, layer, city, inputs, orders_notes)
    return store.read(ORDERS)


def first_missing_layer(store: TableStore) -> str | None:
    """The first staging layer that the store's run hasn't written, or None."""
    for layer in STAGING_LAYERS:
        if not store.finished(layer):
            return layer
    return None


def master_customer_refresh(
    store: TableStore, orders: DataFrame, as_of, notes: DataFrame | None = None
) -> DataFrame:
    """Replace ``master_customer`` from orders and attach current descriptions."""
    desc = Descriptions.from_notes(notes, "master_customer") if notes is not None else None
    return _publish(store, customers.master_customer(orders, as_of), MASTER_CUSTOMER, desc)


def register_revenue_views(spark: SparkSession, orders_table: str = ORDERS) -> None:
    """(Re)create both revenue-mix views as SQL over the orders table."""
    register_view(spark, MONTHLY_VIEW, monthly_view_sql(orders_table))
    register_view(spark, TRAILING_VIEW, trailing_view_sql(orders_table))


def revenue_views(spark: SparkSession) -> DataFrame:
    """Rows of both views: monthly ones, then trailing ones with NULL month."""
    monthly = spark.table(MONTHLY_VIEW).select(F.lit("monthly").alias("period"), "*")
    trailing = spark.table(TRAILING_VIEW).select(
        F.lit("trailing").alias("period"), F.lit(None).cast("date").alias("order_month"), "*"
    )
    return monthly.unionByName(trailing)


def publish_descriptions(spark: SparkSession, notes: DataFrame) -> DataFrame:
    """Reapply current descriptions to both published tables and list them back."""
    listed = None
    for label, table in PUBLISHED.items():
        desc = Descriptions.from_notes(notes, label)
        catalog.apply_table_descriptions(spark, table, desc.table, desc.columns)
        part = catalog.read_descriptions(spark, table, label)
        listed = part if listed is None else listed.unionByName(part)
    return listed


def layer_scorecard(store: TableStore) -> DataFrame:
    """The 19-check scorecard over the stored layers."""
    return quality.scorecard(
        store.read(RAW_UNION),
        store.read(TYPED),
        store.read(STANDARDISED),
        store.read(CLEAN),
        store.read(DEDUPED),
        store.read(ORDERS),
        store.read(MASTER_CUSTOMER),
    )


def full_refresh(spark: SparkSession, inputs: Inputs, store: TableStore, as_of, resume: bool = False) -> DataFrame:
    """Feeds to orders, customer model, views, descriptions and scorecard.

    With ``resume``, staging continues at the first layer that the store's run
    hasn't written; a new delivery belongs to a new run. Returns the scorecard computed from the tables just written.
    """
    notes = inputs.column_notes()
    start = first_missing_layer(store) if resume else RAW_UNION
    if start is not None:
        staging_refresh(spark, inputs, store, notes, start_at=start)
    orders = store.read(ORDERS)
    master_customer_refresh(store, orders, as_of, notes)
    register_revenue_views(spark)
    publish_descriptions(spark, notes)
    return layer_scorecard(store)
