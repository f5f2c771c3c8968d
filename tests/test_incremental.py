"""Incremental merges equal a full rebuild and are idempotent."""

import os

from compare import diff_multisets, rows_of_spark

from voucherflow.operators import customers
from voucherflow.plans import incremental
from voucherflow.plans.inputs import Inputs
from voucherflow.schema import RECENT
from voucherflow.sources import TableStore

SCALE = "sf0.001"


def test_upsert_twice_equals_full_rebuild(spark, data_root, workdir):
    inputs = Inputs(spark, os.path.join(data_root, SCALE))
    store = TableStore(spark, workdir)
    merged = incremental.orders_incremental_upsert(
        spark, store, inputs.historical(), inputs.recent(), inputs.city_country()
    )
    first = rows_of_spark(merged)
    again, _ = incremental.merge_batch(store, {RECENT: inputs.recent()}, inputs.city_country(), "recent")
    full = rows_of_spark(inputs.orders())
    assert diff_multisets(first, full) == []
    assert diff_multisets(rows_of_spark(again), full) == []


def test_customer_refresh_equals_full_rebuild(spark, data_root, workdir):
    inputs = Inputs(spark, os.path.join(data_root, SCALE))
    store = TableStore(spark, workdir)
    got = incremental.master_customer_incremental(
        spark, store, inputs.historical(), inputs.recent(), inputs.city_country(), "2025-03-01"
    )
    full = customers.master_customer(inputs.orders(), "2025-03-01")
    assert diff_multisets(rows_of_spark(got), rows_of_spark(full)) == []
