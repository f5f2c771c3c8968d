"""Streaming jobs resume after a stop without losing or doubling rows."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from compare import diff_multisets, rows_of_spark

from voucherflow.plans import incremental
from voucherflow.plans.inputs import Inputs
from voucherflow.sources import TableStore
from voucherflow.streaming import feeds as streams

SCALE = "sf0.001"


def _split_feed(data_root, table, target):
    """Copy a feed into two files so the stream sees them arrive one by one."""
    rows = pq.read_table(os.path.join(data_root, SCALE, f"{table}.parquet"))
    half = rows.num_rows // 2
    os.makedirs(target, exist_ok=True)
    return rows.slice(0, half), rows.slice(half)


def test_monthly_bookings_resume_without_double_counting(spark, data_root, workdir):
    source = os.path.join(workdir, "incoming")
    first, second = _split_feed(data_root, "feed_recent", source)
    paths = streams.StreamPaths(os.path.join(workdir, "state"))
    pq.write_table(first, os.path.join(source, "part-1.parquet"))
    streams.start_monthly_bookings(spark, source, paths)
    pq.write_table(second, os.path.join(source, "part-2.parquet"))
    streams.start_monthly_bookings(spark, source, paths)
    streams.start_monthly_bookings(spark, source, paths)
    got = streams.monthly_bookings_result(spark, paths)

    inputs = Inputs(spark, os.path.join(data_root, SCALE))
    recent = inputs.typed().where("source_file = '2024_2025'")
    expected = recent.selectExpr(
        "trunc(operational_view_date, 'month') AS order_month",
        "regexp_replace(order_uuid, r'(?U)^\\s+|\\s+$', '') AS o",
        "gross_bookings_operational * fx_rate_loc_to_usd_fxn AS g",
    ).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("o").alias("distinct_orders"),
        F.sum("g").alias("gross_bookings_usd"),
    )
    assert diff_multisets(rows_of_spark(got), rows_of_spark(expected)) == []


def test_orders_ingest_matches_full_rebuild_after_restart(spark, data_root, workdir):
    source = os.path.join(workdir, "incoming")
    first, second = _split_feed(data_root, "feed_recent", source)
    inputs = Inputs(spark, os.path.join(data_root, SCALE))
    store = TableStore(spark, os.path.join(workdir, "tables"))
    paths = streams.StreamPaths(os.path.join(workdir, "state"))
    pq.write_table(first, os.path.join(source, "part-1.parquet"))
    streams.start_orders_ingest(spark, source, store, inputs.historical(), inputs.city_country(), paths)
    pq.write_table(second, os.path.join(source, "part-2.parquet"))
    streams.start_orders_ingest(spark, source, store, inputs.historical(), inputs.city_country(), paths)
    got = store.read(incremental.ORDERS)
    assert diff_multisets(rows_of_spark(got), rows_of_spark(inputs.orders())) == []
