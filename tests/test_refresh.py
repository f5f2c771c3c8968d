"""Publishing every layer: reruns and single-layer rebuilds give the same rows."""

import os

from compare import diff_multisets, rows_of_spark

from voucherflow.plans import refresh
from voucherflow.plans.inputs import Inputs
from voucherflow.sources import TableStore

SCALE = "sf0.001"


def test_layers_rebuild_alone_and_full_refresh_is_repeatable(spark, data_root, workdir):
    inputs = Inputs(spark, os.path.join(data_root, SCALE))
    store = TableStore(spark, workdir)
    orders = refresh.staging_refresh(spark, inputs, store, inputs.column_notes())
    assert diff_multisets(rows_of_spark(orders), rows_of_spark(inputs.orders())) == []
    for layer in refresh.STAGING_LAYERS:
        assert store.exists(layer)
    clean_before = rows_of_spark(store.read(refresh.CLEAN))
    refresh.build_layer(store, refresh.CLEAN, inputs.city_country())
    assert diff_multisets(rows_of_spark(store.read(refresh.CLEAN)), clean_before) == []

    first = rows_of_spark(refresh.full_refresh(spark, inputs, store, "2025-03-01"))
    second = rows_of_spark(refresh.full_refresh(spark, inputs, store, "2025-03-01", resume=True))
    assert len(first) == 19 and first == second
    views = refresh.revenue_views(spark)
    assert {r["period"] for r in views.select("period").distinct().collect()} == {"monthly", "trailing"}


def test_resuming_keeps_to_its_run_and_a_new_delivery_starts_over(spark, data_root, workdir):
    small = Inputs(spark, os.path.join(data_root, SCALE))
    first = TableStore(spark, workdir, run="first")
    first.write(small.raw().limit(5), refresh.RAW_UNION)
    assert refresh.first_missing_layer(first) == refresh.TYPED
    assert refresh.first_missing_layer(TableStore(spark, workdir, run="second")) == refresh.RAW_UNION


def test_runs_side_by_side_read_their_own_tables(spark, workdir):
    one, two = TableStore(spark, workdir), TableStore(spark, workdir)
    one.write(spark.range(1), "staging.side_by_side")
    two.write(spark.range(2), "staging.side_by_side")
    assert (one.read("staging.side_by_side").count(), two.read("staging.side_by_side").count()) == (1, 2)
    assert TableStore(spark, workdir).read("staging.side_by_side").count() == 2
