"""Structured Streaming over feed files as they arrive.

Each job reads a feed folder (or glob) as a file stream with the fixed
15-column text schema and keeps its progress in a checkpoint, so a restart
resumes after the last committed micro-batch. Results are written per
micro-batch into tables keyed by the batch id: a batch replayed after a
failure overwrites its own output instead of adding to it, which keeps
every count exact across restarts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.functions import month_start, to_usd, trim_ws
from voucherflow.operators import anomalies, cleaning
from voucherflow.plans import incremental
from voucherflow.schema import AMOUNT_COLUMNS, COUNTRY, DATE, FEED_SCHEMA, GROSS, ORDER, RECENT, SOURCE, USER
from voucherflow.sources import TableStore, ensure_checkpoint_dir, folders

BATCH = "batch_id"


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder or glob as a stream of appended files, all columns text.

    A micro-batch takes all files that have arrived unless ``files_per_trigger``
    bounds it.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source)


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's output so far; no rows if it has had no input yet."""
    return spark.read.schema(schema).parquet(path) if folders(spark, path) else spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replay."""
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _run(writer, checkpoint: str, once: bool) -> None:
    trigger = {"availableNow": True} if once else {"processingTime": "10 seconds"}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if once:
        query.awaitTermination()


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoints and per-batch outputs."""

    root: str

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)

    def output(self, name: str) -> str:
        return os.path.join(self.root, "output", name)


def _typed_monthly_rows(stream: DataFrame) -> DataFrame:
    typed = cleaning.typed_orders(stream.withColumn(SOURCE, F.lit(RECENT)))
    return typed.select(
        month_start(F.col(DATE)).alias("order_month"),
        trim_ws(F.col(ORDER)).alias(ORDER),
        to_usd(GROSS).alias("_usd"),
    )


def start_monthly_bookings(spark: SparkSession, source: str, paths: StreamPaths, once: bool = True) -> None:
    """Keep monthly line counts, dollar gross and distinct order ids of a feed.

    Two queries share the source: one adds per-batch totals per month; the
    other drops (month, order id) pairs already seen -- Spark keeps the seen
    pairs in the checkpointed state store -- and adds the new pairs per
    month. Late rows update their own month whenever they arrive.
    """
    rows = _typed_monthly_rows(read_feed_stream(spark, source))

    def totals(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"), F.sum("_usd").alias("gross"))
        _write_batch(agg, paths.output("monthly_totals"), batch_id)

    def new_orders(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("order_month").agg(F.count(F.lit(1)).alias("new_orders"))
        _write_batch(agg, paths.output("monthly_new_orders"), batch_id)

    _run(rows.writeStream.foreachBatch(totals), paths.checkpoint("monthly_totals"), once)
    pairs = rows.where(F.col(ORDER).isNotNull()).select("order_month", ORDER).dropDuplicates(["order_month", ORDER])
    _run(pairs.writeStream.foreachBatch(new_orders), paths.checkpoint("monthly_new_orders"), once)


def monthly_bookings_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current monthly result from the per-batch outputs written so far."""
    totals = _read_output(spark, paths.output("monthly_totals"), "order_month date, rows long, gross double")
    totals = totals.groupBy("order_month").agg(F.sum("rows").alias("rows"), F.sum("gross").alias("gross_bookings_usd"))
    pairs = _read_output(spark, paths.output("monthly_new_orders"), "order_month date, new_orders long")
    pairs = pairs.groupBy(F.col("order_month").alias("_m")).agg(F.sum("new_orders").alias("_n"))
    joined = totals.join(pairs, totals["order_month"].eqNullSafe(pairs["_m"]), "left")
    return joined.select(
        "order_month",
        "rows",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("distinct_orders"),
        "gross_bookings_usd",
    )


def _quality_counts(stream: DataFrame, source_tag: str) -> DataFrame:
    tagged = stream.withColumn(SOURCE, F.lit(source_tag))
    std = cleaning.standardised_orders(cleaning.typed_orders(tagged))
    any_null = F.lit(False)
    for c in AMOUNT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    return std.select(
        SOURCE,
        F.col(DATE).isNull().alias("_bad_date"),
        any_null.alias("_null_amount"),
        F.col("platform_unknown").alias("_unknown_platform"),
        (F.col(USER).isNull() | (F.col(USER) == "")).alias("_null_user"),
        F.col(COUNTRY).isNull().alias("_null_country"),
    )


def start_feed_quality(spark: SparkSession, sources: dict[str, str], paths: StreamPaths, once: bool = True) -> None:
    """Running data-quality counts per feed, as a streaming aggregation.

    The per-feed counts live in Spark's checkpointed state; every trigger
    rewrites the complete result, so a restart neither loses nor doubles
    rows.
    """
    streams = [_quality_counts(read_feed_stream(spark, src), tag) for tag, src in sources.items()]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    counts = rows.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_bad_date").alias("bad_date"),
        F.count_if("_null_amount").alias("null_amount"),
        F.count_if("_unknown_platform").alias("unknown_platform"),
        F.count_if("_null_user").alias("null_user"),
        F.count_if("_null_country").alias("null_country"),
    )
    out = paths.output("feed_quality")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), paths.checkpoint("feed_quality"), once)


def feed_quality_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    counts = ["rows", "bad_date", "null_amount", "unknown_platform", "null_user", "null_country"]
    return _read_output(spark, paths.output("feed_quality"), ", ".join([f"{SOURCE} string", *(f"{c} long" for c in counts)]))


def start_refund_counts(spark: SparkSession, source: str, paths: StreamPaths, once: bool = True) -> None:
    """Count lines and refunds per country and day of a feed.

    Each micro-batch stores its own counts, so the stream keeps no state, and a row
    counts on its day however late it arrives.
    """
    rows = read_feed_stream(spark, source).withColumn(SOURCE, F.lit(RECENT))
    rows = cleaning.standardised_orders(cleaning.typed_orders(rows))

    def count(batch: DataFrame, batch_id: int) -> None:
        _write_batch(anomalies.daily_refunds(batch), paths.output("daily_refunds"), batch_id)

    _run(rows.writeStream.foreachBatch(count), paths.checkpoint("daily_refunds"), once)


def refund_alerts_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Alerts by all counts stored so far, one per country and week."""
    counts = f"{COUNTRY} string, {DATE} date, lines long, refunds long"
    return anomalies.refund_alerts(_read_output(spark, paths.output("daily_refunds"), counts))


def start_orders_ingest(
    spark: SparkSession,
    source: str,
    store: TableStore,
    historical: DataFrame,
    city_country: DataFrame,
    paths: StreamPaths,
    once: bool = True,
) -> None:
    """Merge each micro-batch of the recent feed into the published orders.

    The historical feed is loaded once when the store is new; every batch is
    then merged by order id exactly as a full rebuild would place it, late
    rows of any date included. Replaying a batch after a restart overwrites
    that batch's stored rows, so nothing is doubled.
    """
    ensure_checkpoint_dir(spark)
    if not store.exists(incremental.ORDERS):
        incremental.initial_load(store, {"historical": historical}, city_country, "historical")

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_batch(store, {RECENT: batch}, city_country, f"recent-{batch_id}")

    _run(read_feed_stream(spark, source).writeStream.foreachBatch(merge), paths.checkpoint("orders_ingest"), once)
