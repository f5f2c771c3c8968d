"""What customer jobs and merges read or shuffle, on small made-up tables."""

import os

from feeds import city_lookup, feed, line
from pyspark.sql import functions as F

from voucherflow.operators import cleaning, forecast
from voucherflow.plans import incremental
from voucherflow.plans.inputs import Inputs
from voucherflow.schema import HISTORICAL, ORDER, RECENT, USER
from voucherflow.sources import TableStore, raw_union


def test_stored_orders_of_some_columns(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    assert inputs.stored("orders", USER).columns == [USER]
    assert inputs.stored("orders").select(F.count(F.lit(1))).first() == inputs.stored("orders", USER).select(F.count(F.lit(1))).first()


def test_the_forecast_learns_from_stored_customers(spark, monkeypatch):
    rows = [line(date=f"202{y}-0{m}-10", user=f"u{m}", order=f"{y}{m}") for m in range(1, 9) for y in (2, 3) if y == 2 or m % 2]
    orders = cleaning.orders_from_raw(raw_union(feed(spark, rows), feed(spark, [])), city_lookup(spark))
    plans, fit = [], forecast.LogisticRegression.fit

    def learned(self, past):
        plans.append(past._jdf.queryExecution().executedPlan().toString())
        return fit(self, past)

    monkeypatch.setattr(forecast.LogisticRegression, "fit", learned)
    assert forecast.return_forecast(orders, "2023-12-01").count() == 4
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_a_merge_looks_up_earlier_rows_only(spark, workdir, monkeypatch):
    old = feed(spark, [line(order="1"), line(order="2")])
    new = feed(spark, [line(order="2"), line(order="3")])
    looked_up, find = [], incremental._null_safe_keys

    def recorded(rows, key, other, how):
        if how == "left_semi":
            looked_up.extend(r[0] for r in rows.select(ORDER).collect())
        return find(rows, key, other, how)

    monkeypatch.setattr(incremental, "_null_safe_keys", recorded)
    store = TableStore(spark, workdir, catalog=False)
    incremental.initial_load(store, {HISTORICAL: old}, city_lookup(spark), "first")
    orders, _ = incremental.merge_batch(store, {RECENT: new}, city_lookup(spark), "second")
    assert sorted(looked_up) == ["1", "2"]
    assert sorted((r[ORDER], r["source_file"]) for r in orders.collect()) == [("1", HISTORICAL), ("2", HISTORICAL), ("3", RECENT)]
