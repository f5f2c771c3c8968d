"""Descriptions survive a table replacement; sketches stay within their error."""

import os

from pyspark.sql import functions as F

from voucherflow.operators import reports
from voucherflow.plans import jobs, refresh
from voucherflow.plans.inputs import Inputs
from voucherflow.sources import TableStore

SCALE = "sf0.01"


def test_descriptions_attached_and_reapplied(spark, data_root, workdir):
    inputs = Inputs(spark, os.path.join(data_root, SCALE))
    store = TableStore(spark, workdir)
    notes = inputs.column_notes()
    orders = refresh.staging_refresh(spark, inputs, store, notes)
    refresh.master_customer_refresh(store, orders, "2025-03-01", notes)
    listed = {(r["table_name"], r["column_name"]): r["description"] for r in refresh.publish_descriptions(spark, notes).collect()}
    assert listed[("orders", None)].startswith("Published order lines")
    assert listed[("master_customer", "refund_rate")] == "Refunded order lines divided by all order lines, 4 decimals."
    assert listed[("master_customer", "is_active_last_12m")] is None
    assert ("orders", "legacy_channel_code") not in listed
    assert len(listed) == 16 + 22 + 2
    # Replacing the data keeps the column comments, which live in the schema.
    refresh.staging_refresh(spark, inputs, store, notes, start_at=refresh.ORDERS)
    field = spark.table(refresh.ORDERS).schema["platform"]
    assert field.metadata.get("comment") == "Channel of purchase after standardisation: app, web or touch."


def test_approximate_customers_within_five_percent(spark, data_root):
    orders = Inputs(spark, os.path.join(data_root, SCALE)).orders()
    approx = {r["order_month"]: (r["rows"], r["customers_estimate"]) for r in reports.approx_monthly_customers(orders).collect()}
    exact = {
        r["m"]: (r["n"], r["c"])
        for r in orders.where(F.col("operational_view_date").isNotNull())
        .groupBy(F.trunc("operational_view_date", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_uuid").alias("c"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for m, (n, c) in exact.items():
        assert approx[m][0] == n
        assert abs(approx[m][1] - c) <= 0.05 * c


def test_quantiles_within_one_percent_rank(spark, data_root):
    orders = Inputs(spark, os.path.join(data_root, SCALE)).orders()
    got = {r["platform"]: r for r in reports.approx_order_value_quantiles(orders).collect()}
    usd = orders.where("last_status IS NOT NULL AND last_status <> 'refunded'").select(
        "platform", (F.col("gross_bookings_operational") * F.col("fx_rate_loc_to_usd_fxn")).alias("v")
    ).where(F.col("v").isNotNull())
    for platform, row in got.items():
        values = sorted(
            r["v"] for r in usd.where(F.col("platform").eqNullSafe(F.lit(platform))).collect()
        )
        n = len(values)
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_customer_trace_agrees_across_layers(spark, data_root):
    rows = {r["layer"]: r for r in jobs.customer_trace(spark, os.path.join(data_root, SCALE)).collect()}
    assert rows["deduped"]["rows"] == rows["orders"]["rows"] == rows["master_customer"]["distinct_orders"]
    assert abs(rows["orders"]["gross_bookings_usd"] - rows["master_customer"]["gross_bookings_usd"]) < 0.01
