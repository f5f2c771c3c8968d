"""Customer base movement, official-rate amounts and reconciliation of the
customer model. All rows are made up for the tests."""

import calendar
import datetime as dt
import random

from feeds import line
from test_boundaries import _orders

from voucherflow.operators import audits, movement, revaluation


def _active(days, day):
    return any(dt.timedelta(0) <= day - d <= dt.timedelta(365) for d in days)


def _movement(per_user):
    """Month by month from the definition, looking at every customer each time."""
    first, last = min(d for days in per_user.values() for d in days), max(d for days in per_user.values() for d in days)
    out, year, month = [], first.year, first.month
    while (year, month) <= (last.year, last.month):
        begin = dt.date(year, month, 1)
        before, end = begin - dt.timedelta(1), dt.date(year, month, calendar.monthrange(year, month)[1])
        counts = [0] * 5
        for days in per_user.values():
            was, now, new = _active(days, before), _active(days, end), begin <= min(days) <= end
            returned = min(days) < begin and not was and now
            for i, hit in enumerate((was, new, returned, was and not now, now)):
                counts[i] += hit
        out.append((begin, *counts))
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    return out


def test_customer_base_movement_matches_its_definition(spark):
    rng = random.Random(3)
    start = dt.date(2019, 11, 3)
    per_user = {f"u{i}": [start + dt.timedelta(rng.randrange(1600)) for _ in range(rng.randint(1, 4))] for i in range(25)}
    # Exactly 365 and 366 days before a month's end, around a leap day too.
    per_user |= {"edge": [dt.date(2021, 1, 31), dt.date(2022, 1, 31)], "leap": [dt.date(2020, 2, 29)], "late": [dt.date(2022, 1, 30), dt.date(2023, 3, 1)]}
    rows = [line(date=str(d), user=u, order=f"{u}-{i}") for u, days in per_user.items() for i, d in enumerate(days)]
    rows += [line(date="2010-01-01", user=None, order="x1"), line(date="no date", user="u1", order="x2")]
    got = [tuple(r) for r in movement.customer_base_movement(_orders(spark, rows)).orderBy("order_month").collect()]
    assert got == _movement(per_user)


def test_customer_base_movement_fills_months_without_orders(spark):
    rows = [line(date="2020-01-15", user="a", order="1"), line(date="2022-03-15", user="a", order="2")]
    got = {str(r[0]): tuple(r)[1:] for r in movement.customer_base_movement(_orders(spark, rows)).collect()}
    assert len(got) == 27
    assert got["2020-01-01"] == (0, 1, 0, 0, 1)
    assert got["2021-01-01"] == (1, 0, 0, 1, 0)
    assert got["2022-03-01"] == (0, 0, 1, 0, 1)
    assert movement.customer_base_movement(_orders(spark, [])).collect() == []


def test_orders_take_the_latest_official_rate(spark):
    orders = _orders(
        spark,
        [
            line(date="2024-01-05", country="GB", order="weekend", fx="9", gross="10", margin="x"),
            line(date="2024-01-03", country="GB", order="corrected", fx="x", gross="10"),
            line(date="2023-12-31", country="GB", order="too early", fx="3"),
            line(date="bad", country="GB", order="undated", fx="2"),
            line(date="2024-01-05", country="XX", order="unlisted", fx="x"),
            line(date="2024-01-05", country=None, user=None, order="no country", fx="4"),
        ],
    )
    currencies = spark.createDataFrame([("GB", "GBP"), ("US", "USD")], "country string, currency string")
    day, noon = dt.date, dt.datetime(2024, 1, 9, 12)
    rates = [
        ("GBP", day(2024, 1, 3), 1.0, noon),
        ("GBP", day(2024, 1, 3), 1.25, noon + dt.timedelta(hours=1)),
        ("GBP", day(2024, 1, 3), 1.25, noon + dt.timedelta(hours=1)),
        ("GBP", day(2024, 1, 4), 1.5, noon),
        ("GBP", day(2024, 1, 6), 7.0, noon),
    ]
    rates = spark.createDataFrame(rates, "currency string, rate_date date, usd_per_unit double, published_at timestamp")
    got = {r[0]: tuple(r)[1:] for r in revaluation.fx_revaluation(orders, currencies, rates).collect()}
    assert got == {
        "weekend": ("GBP", day(2024, 1, 4), 1.5, 15.0, None, 1.5),
        "corrected": ("GBP", day(2024, 1, 3), 1.25, 12.5, 2.5, 1.25),
        "too early": ("GBP", None, 3.0, 30.0, 6.0, 3.0),
        "undated": ("GBP", None, 2.0, 20.0, 4.0, 2.0),
        "unlisted": (None, None, None, None, None, None),
        "no country": (None, None, 4.0, 40.0, 8.0, 4.0),
    }


def test_reconciliation_names_each_kind_of_difference(spark):
    users = ("equal", "cent", "two cents", "count", "no total", "only orders")
    orders = _orders(spark, [line(user=u, order=u, gross="1.01") for u in users])
    model = [("equal", 1, 1.01), ("cent", 1, 1.0), ("two cents", 1, 0.99), ("count", 2, 5.0), ("no total", 1, None), ("only model", 1, 1.0)]
    model = spark.createDataFrame(model, "user_uuid string, total_orders long, gross_bookings_usd double")
    got = {r[0]: r[1] for r in audits.reconcile_customers(orders, model).collect()}
    assert got == {
        "two cents": "total_mismatch",
        "count": "count_mismatch",
        "no total": "total_mismatch",
        "only orders": "missing_in_customers",
        "only model": "missing_in_orders",
    }
