"""Identity, location, activity, forecasts and erasure of customers. All rows are
made up for the tests, unless they come from the data folder."""

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from compare import diff_multisets, rows_of_spark
from feeds import city_lookup, feed, line
from pyspark.sql import functions as F

from voucherflow.operators import activity, cleaning, customers, forecast, locations, revaluation
from voucherflow.plans.inputs import Inputs
from voucherflow.schema import USER
from voucherflow.sources import TableStore, raw_union

SCALE = "sf0.001"


def orders_of(spark, rows):
    return cleaning.orders_from_raw(raw_union(feed(spark, rows), feed(spark, [])), city_lookup(spark))


def test_misspelt_cities(spark):
    lookup = [("Barcelona", "ES"), ("Barcelone", "FR"), ("Manchester", "GB"), ("Paris", "FR"), ("Rome", "IT"), ("Saint-Évrelle", "FR"), ("Twin", "A"), ("Twin", "B")]
    typed = {
        "Manchestr": ("Manchester", "GB"), "Mamchestre": (None, None), "Manhcester": ("Manchester", "GB"),
        # As near to Barcelona as to Barcelone, then nearer to one of them.
        "Barcelonx": (None, None), "Barcelona": ("Barcelona", "ES"),
        "Pariss": ("Paris", "FR"), "Pxriss": (None, None), "Rom": (None, None), "Rome": ("Rome", "IT"),
        "Saint-Evrelle": ("Saint-Évrelle", "FR"), "Twin": ("Twin", None), "x" * 400: (None, None),
    }
    rows = [(c, None if k else "GB") for c in typed for k in range(3)] + [(None, None), ("", None)]
    orders = spark.createDataFrame(rows, "customer_city string, customer_country string")
    got = locations.city_spelling_repair(orders, cleaning.country_from_city(city_lookup(spark, lookup)))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {c: (city, country, 3, 2 if country else 0) for c, (city, country) in typed.items()}


def test_edits_are_found_by_shortened_forms(spark):
    """Against all pairs, for random names of a small alphabet."""
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 11)))
    known, asked = {name() for _ in range(25)}, {name() for _ in range(150)}
    lookup = spark.createDataFrame([(c, "X", False) for c in known], "city string, country string, is_ambiguous boolean")
    got = {r[0]: r[1] for r in locations.nearest_cities(spark.createDataFrame([(c,) for c in asked], "customer_city string"), lookup).collect()}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    expected = {}
    for city in asked:
        near = sorted((edits(city, k), k) for k in known)
        allowed = 2 if len(city) >= 9 else 1 if len(city) >= 5 else 0
        if near[0][0] <= allowed and near[0][0] != near[1][0]:
            expected[city] = near[0][1]
    assert got == expected


def test_location_periods(spark):
    at = lambda day, order, city="Rome", country="IT", user="u": line(date=day, user=user, order=order, city=city, country=country)
    rows = [
        at("2024-01-01", "a", None), at("2024-01-02", "b"), at("2024-01-02", "c", "Paris", "FR"), at("2024-01-05", "d", None, "FR"),
        at("2024-01-09", "e", "Paris", "FR"), at("2024-02-01", "f"), at("2024-02-01", None, "Lyon", "FR"), at("2024-03-01", "g", user="v", city=None),
    ]
    got = locations.location_history(orders_of(spark, rows))
    day = dt.date.fromisoformat
    assert {tuple(r) for r in got.collect()} == {
        ("u", day("2024-01-02"), day("2024-01-31"), "Paris", "FR", 4),
        ("u", day("2024-02-01"), None, "Rome", "IT", 2),
    }


@pytest.mark.parametrize("days", [1, 28])
def test_rolling_customers_are_near_the_exact_count(spark, data_root, days):
    orders = Inputs(spark, os.path.join(data_root, SCALE)).stored("orders")
    got = {r[:2]: r[2:] for r in map(tuple, activity.rolling_customers(activity.daily_customers(orders), days).collect())}
    lines = orders.where("user_uuid IS NOT NULL AND operational_view_date IS NOT NULL").select("customer_country", "operational_view_date", USER).collect()
    last, users, count = max(r[1] for r in lines), {}, {}
    for country, day, user in lines:
        for k in range(days):
            key = (country, day + dt.timedelta(k))
            if key[1] <= last:
                users.setdefault(key, set()).add(user)
                count[key] = count.get(key, 0) + 1
    assert {k: v[0] for k, v in got.items()} == count
    assert all(abs(got[k][1] - len(users[k])) <= max(1, 0.05 * len(users[k])) for k in users)


def test_rates_far_from_the_weeks_around(spark):
    day = lambda i: str(dt.date(2024, 1, 1) + dt.timedelta(i))
    # The real rate moves from 1.1 to 1.5 in the middle; one line a week later is wrong.
    rows = [line(date=day(i), order=f"o{i}", country="DE", fx=str(1.1 + 0.001 * (i % 3) if i < 40 else 1.5 + 0.001 * (i % 3))) for i in range(80)]
    rows += [line(date=day(60), order="wrong", country="DE", fx="1.9"), line(date=day(60), order="near", country="DE", fx="1.51")]
    rows += [line(date=day(i), order=f"few{i}", country="FR", fx="1" if i else "5") for i in range(9)]
    got = revaluation.fx_rate_outliers(orders_of(spark, rows)).collect()
    assert {r["order_uuid"] for r in got if r["operational_view_date"] > dt.date(2024, 2, 25)} == {"wrong"}
    assert not any(r["customer_country"] == "FR" for r in got)


def test_a_past_forecast_does_not_see_later_rows(spark, data_root):
    orders = Inputs(spark, os.path.join(data_root, "sf0.01")).stored("orders")
    scores = forecast.return_forecast(orders, "2024-03-01")
    alone = forecast.return_forecast(orders.where("operational_view_date < '2024-03-01'"), "2024-03-01")
    assert diff_multisets(rows_of_spark(scores), rows_of_spark(alone), tol=1e-6) == []
    errors = forecast.forecast_errors(spark, orders, scores, "2024-03-01").first()
    assert errors["customers"] >= 1000
    assert errors["squared_error"] < errors["squared_error_of_share"]
    assert errors["ranked_right"] >= errors["ranked_right_by_recency"] - 0.01


def test_forecast_without_history(spark):
    orders = orders_of(spark, [line(date="2024-02-20", user="a", order="1"), line(date="2020-01-01", user="b", order="2")])
    scores = forecast.return_forecast(orders, "2024-03-01")
    assert [tuple(r) for r in scores.collect()] == [(dt.date(2024, 3, 1), "a", 0.5)]
    assert forecast.forecast_errors(spark, orders, scores, "2024-03-01").first()["customers"] == 1


AS_OF = "2025-03-01"


def stored_texts(root):
    """All text values in all Parquet files under a folder."""
    out = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        for column in pq.read_table(path).columns:
            if str(column.type) == "string":
                out.update(v.strip() for v in column.to_pylist() if v)
    return out


def test_versions_of_other_runs_are_named_not_removed(spark, workdir):
    first, second = (TableStore(spark, workdir, catalog=False) for _ in range(2))
    rows = spark.range(3)
    first.write(rows, "a.b")
    second.write(rows, "a.b")
    second.write(rows.limit(1), "a.b")
    left = second.drop_replaced("a.b")
    assert left == first.written["a.b"] and os.path.exists(left[0])
    assert len(os.listdir(f"{workdir}/a/b")) == 2 and second.read("a.b").count() == 1
