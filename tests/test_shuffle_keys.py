"""Ids of order lines are not what customer reports shuffle by; made-up order lines."""

import re

import pyarrow.parquet as pq
import pytest
from feeds import city_lookup, feed, line
from pyspark.sql import functions as F

from voucherflow.operators import change_drivers, cleaning, customers, quality, revenue
from voucherflow.plans import incremental
from voucherflow.plans.views import monthly_view_sql, trailing_view_sql
from voucherflow.schema import HISTORICAL, ORDER, PARENT, USER
from voucherflow.sources import TableStore, materialize, raw_union


@pytest.fixture(scope="module")
def orders(spark):
    dates = ["2021-01-05", "2021-01-05", "2021-01-05", "2022-03-01", "2022-03-01", "2022-03-09", None, None]
    rows = [line(date=d, user=u, order=f"{u}{i}", gross=g) for u in ("a", "b", None) for i, (d, g) in enumerate(zip(dates, ["1.5", None, "3", "4", "5.25", "6", "7", None]))]
    rows += [line(date="2022-03-01", user="c", order="c1", gross=None), line(date="2022-03-01", user="c", order="c2", gross="2")]
    return materialize(spark, cleaning.orders_from_raw(raw_union(feed(spark, rows), feed(spark, [])), city_lookup(spark)), "test")


def shuffle_keys(df):
    return " ".join(re.findall(r"hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString()))


def test_customers_and_checkouts(spark, orders):
    lines = orders.withColumn(PARENT, F.when(F.col(ORDER) != "a7", F.substring(ORDER, 1, 1)))
    model = customers.master_customer(lines, "2023-01-01")
    assert PARENT not in shuffle_keys(model)
    got = {r[USER]: (r["total_orders"], r["total_sessions"], r["total_reactivations"]) for r in model.collect()}
    assert got == {"a": (8, 1, 1), "b": (8, 1, 1), "c": (2, 1, 0)}


def test_repeated_orders_are_counted_by_digests(spark, orders):
    twice = orders.unionByName(orders.limit(3)).withColumns({"country_was_null": F.lit(False), "platform_unknown": F.lit(False)})
    card = quality.scorecard(twice, twice, twice, twice, twice, orders, customers.master_customer(orders, "2023-01-01"))
    assert f"hashpartitioning({ORDER}" not in card._jdf.queryExecution().executedPlan().toString()
    assert {r["check_name"][:2]: r["violations"] for r in card.collect()}["S5"] == 3


def test_views_join_no_lines_and_agree_with_the_reports(spark, orders):
    orders.createOrReplaceTempView("lines_of_views")
    for sql, report in ((monthly_view_sql, revenue.monthly_revenue_mix), (trailing_view_sql, revenue.trailing_revenue_mix)):
        view, expected = spark.sql(sql("lines_of_views")), report(orders)
        assert "Join" not in view._jdf.queryExecution().executedPlan().toString()
        assert view.dtypes == expected.dtypes
        assert sorted(map(repr, view.collect())) == sorted(map(repr, expected.collect()))


def test_cells_of_revenue_keep_lines_together(spark, orders):
    cells = change_drivers.revenue_cells(orders.withColumn("gross_bookings_usd", F.lit(1.0)), ("2021-01-01", "2021-12-31"), ("2022-01-01", "2022-12-31"))
    assert f" {ORDER}" not in f" {shuffle_keys(cells)}"
    got = {r["order_type"]: (r["order_lines"], r["before_usd"], r["after_usd"]) for r in cells.groupBy("order_type").sum().toDF("order_type", "order_lines", "before_usd", "after_usd").collect()}
    assert got == {"activation": (3, 2.0, 1.0), "reactivation": (2, 0.0, 2.0), "retained": (9, 4.0, 5.0), None: (6, 3.0, 3.0)}


def test_stored_batches_are_compact(spark, workdir):
    store = TableStore(spark, workdir, catalog=False)
    history, _, _ = incremental.store_batch(store, {HISTORICAL: feed(spark, [line(order="1")])}, "first", first=True)
    assert all(".zstd." in path for path in history.inputFiles())


def test_stored_ids_are_encoded_compactly(spark, workdir):
    ids = spark.range(1000).selectExpr("sha2(string(id), 256) AS id").coalesce(1)
    stored = TableStore(spark, workdir, catalog=False).write(ids, "ids")
    footer = pq.ParquetFile(stored.inputFiles()[0].removeprefix("file://")).metadata
    assert "DELTA_BYTE_ARRAY" in footer.row_group(0).column(0).encodings
    assert sorted(stored.collect()) == sorted(ids.collect())
