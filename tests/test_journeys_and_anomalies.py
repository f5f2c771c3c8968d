"""Segment history, shared journeys, anomalies, restated months and refund alerts.
All rows are made up for the tests, unless they come from the data folder."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import product
from statistics import median

import pyarrow.parquet as pq
import pytest
from feeds import city_lookup, feed, line

from voucherflow.operators import anomalies, cleaning, customers, journeys
from voucherflow.plans import jobs
from voucherflow.schema import FEED_COLUMNS
from voucherflow.sources import raw_union
from voucherflow.streaming import feeds as streams

SCALE = "sf0.001"
DAY = dt.timedelta(days=1)


def orders_of(spark, rows):
    return cleaning.orders_from_raw(raw_union(feed(spark, rows), feed(spark, [])), city_lookup(spark))


def test_segment_history_at_its_turning_points(spark):
    days = {
        "one": ["2022-01-01"],
        # The second order comes on the last day that isn't an idle one too many.
        "regular": ["2022-01-01", "2023-01-01"],
        "back": ["2022-01-01", "2023-01-02", "2023-01-02"],
        "today": ["2025-02-28"],
        "later": ["2025-03-01"],
    }
    rows = [line(user=u, date=d, order=f"{u}{i}") for u, dates in days.items() for i, d in enumerate(dates)]
    rows += [line(user="undated", date="n/a", order="x"), line(user=None, order="y")]
    found = customers.segment_history(orders_of(spark, rows), "2025-03-01").collect()
    runs = {u: [(str(r[1]), str(r[2]), r[3]) for r in sorted(found) if r[0] == u] for u in {r[0] for r in found}}
    assert runs == {
        "one": [("2022-01-02", "2022-04-01", "new"), ("2022-04-02", "2023-01-01", "regular"), ("2023-01-02", "2025-03-01", "churned")],
        "regular": [("2022-01-02", "2022-04-01", "new"), ("2022-04-02", "2024-01-01", "regular"), ("2024-01-02", "2025-03-01", "churned")],
        "back": [
            ("2022-01-02", "2022-04-01", "new"), ("2022-04-02", "2023-01-01", "regular"), ("2023-01-02", "2023-01-02", "churned"),
            ("2023-01-03", "2024-01-02", "reactivated"), ("2024-01-03", "2025-03-01", "churned"),
        ],
        "today": [("2025-03-01", "2025-03-01", "new")],
    }


@pytest.mark.parametrize("day", ["2022-07-15", "2024-03-01", "2025-03-01"])
def test_segment_history_repeats_the_segments_of_any_day(spark, data_root, day):
    orders = jobs.deduped_orders(spark, os.path.join(data_root, SCALE))
    history = customers.segment_history(orders, "2025-03-01")
    then = history.where(f"DATE '{day}' BETWEEN valid_from AND valid_to").select("user_uuid", "customer_segment")
    known = customers.customer_segments(orders.where(f"operational_view_date < '{day}'"), day).select("user_uuid", "customer_segment")
    assert sorted(then.collect()) == sorted(known.collect()) != []


def follows(days, sequence):
    """Whether the events occur in order on ever later days."""
    rest = iter(sorted(days))
    return all(any(event in days[d] for d in rest) for event in sequence)


@pytest.mark.parametrize("seed", range(2))
def test_purchase_sequences_equal_a_plain_search(spark, seed):
    rng, journeys_of, rows = random.Random(seed), {}, []
    for u in range(40):
        for i in range(rng.choice([1, 2, 3, 6, 30])):
            day = dt.date(2023, 6, 1) + rng.randint(0, 400) * DAY
            platform, promo, status = rng.choice(["app", "web", "touch", None]), rng.choice([None, None, "SAVE"]), rng.choice(["redeemed", "refunded", None])
            rows.append(line(user=f"u{u}", date=str(day), order=f"{u}-{i}", platform=platform, promo=promo, status=status))
            events = {platform, promo and "promo", "refunded" if status == "refunded" else None} - {None}
            journeys_of.setdefault(u, {}).setdefault(day, set()).update(events)
    # Without any event, but among all customers.
    rows += [line(user=f"none{k}", order=f"none{k}", platform="kiosk") for k in range(5)]
    as_of = dt.date(2025, 1, 1)
    expected = {}
    for length in (2, 3, 4):
        for sequence in product(["app", "web", "touch", "promo", "refunded"], repeat=length):
            who = [u for u, days in journeys_of.items() if follows(days, sequence)]
            if len(who) * 5 >= 45:
                expected[sequence] = (len(who), sum((as_of - max(journeys_of[u])).days > 365 for u in who))
    events = journeys.customer_events(orders_of(spark, rows))
    found = journeys.purchase_sequences(events, str(as_of), percent=20).collect()
    assert {tuple(r[0]): (r[1], r[2]) for r in found} == expected != {}
    assert len(found) == len(expected)


def test_anomalies_equal_plain_medians(spark):
    rng, rows, start = random.Random(5), [], dt.date(2024, 1, 1)
    for k in range(130):
        # A planted rush on one day, and days without any order.
        lines = 60 if k == 100 else 0 if k % 9 == 0 and k else rng.randint(2, 6)
        rows += [line(date=str(start + k * DAY), user=rng.choice(["a", "b", "c", "d", None]), order=f"{k}-{i}", gross=str(rng.randint(1, 40))) for i in range(lines)]
    # A country with one order, a line without a country, and one without a date.
    rows += [line(date=str(start + 70 * DAY), country="DE", order="de"), line(country="", order="e"), line(date="", order="f")]
    by_day = {}
    for r in rows:
        if r[0] and r[3] == "US":
            by_day.setdefault(r[0], []).append(r)
    figures = {
        "orders": lambda rs: float(len(rs)),
        "customers": lambda rs: float(len({r[1] for r in rs} - {None})),
        "gross_bookings_usd": lambda rs: float(sum(int(r[10]) for r in rs)),
    }
    expected = set()
    for metric, figure in figures.items():
        values = [figure(by_day.get(str(start + k * DAY), [])) for k in range(130)]
        for k in range(56, 130):
            usual = median(values[k - 56:k])
            spread = median(abs(v - usual) for v in values[k - 56:k])
            if usual > 0 and spread > 0 and abs(values[k] - usual) > 8 * spread:
                expected.add(("US", start + k * DAY, metric, values[k], usual, spread))
    found = [tuple(r) for r in anomalies.metric_anomalies(anomalies.daily_metrics(orders_of(spark, rows))).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("US", start + 100 * DAY, "orders") in {r[:3] for r in found}


def test_no_orders_give_no_rows(spark):
    orders = orders_of(spark, [])
    assert anomalies.metric_anomalies(anomalies.daily_metrics(orders)).collect() == []
    assert journeys.purchase_sequences(journeys.customer_events(orders)).collect() == []
    assert customers.segment_history(orders, "2025-03-01").collect() == []
    assert anomalies.refund_alerts(anomalies.daily_refunds(orders)).collect() == []


def write_feeds(spark, folder, historical, recent):
    for name, rows in (("feed_historical", historical), ("feed_recent", recent)):
        feed(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    city_lookup(spark).write.mode("overwrite").parquet(os.path.join(folder, "city_country.parquet"))


def test_restatement_keeps_the_figures_once_reported(spark, workdir):
    old = [
        line(date="2023-05-03", order="a", gross="10"), line(date="2023-05-04", order="b", gross="7", user="v", country=None),
        line(date="2023-05-05", order=None, gross="1"), line(date="2023-07-02", order="after"),
    ]
    new = [
        # A replay, a late line, a line that reveals a customer's country, and a second line without an id.
        line(date="2023-05-09", order="a", gross="99"), line(date="2023-05-20", order="late", gross="5"),
        line(date="2023-08-01", order="c", user="v", country="FR"), line(date="2023-05-06", order=None, gross="3"),
    ]
    state = os.path.join(workdir, "state")
    month = dt.date(2023, 5, 1)
    expected = {
        (month, "US", 2, 3, 1, 0, 11.0, 16.0),
        (month, None, 1, 0, 0, -1, 7.0, 0.0),
        (month, "FR", 0, 1, 0, 1, 0.0, 7.0),
    }
    write_feeds(spark, workdir, old, new)
    assert {tuple(r) for r in jobs.bookings_restatement(spark, workdir, state_dir=state).collect()} == expected
    # A later delivery changes an old amount. What was reported stays.
    write_feeds(spark, workdir, [line(date="2023-05-03", order="a", gross="12"), *old[1:]], new)
    again = {r["customer_country"]: r for r in jobs.bookings_restatement(spark, workdir, state_dir=state).collect()}
    assert (again["US"]["reported_gross_usd"], again["US"]["restated_gross_usd"]) == (11.0, 18.0)


def test_moved_orders_cancel_out_in_each_month(spark, data_root):
    moved = Counter()
    for r in jobs.bookings_restatement(spark, os.path.join(data_root, SCALE)).collect():
        moved[r["order_month"]] += r["moved_orders"]
    assert moved and set(moved.values()) == {0}


def test_refund_alerts_do_not_depend_on_when_rows_arrive(spark, workdir):
    start = dt.date(2024, 1, 1)
    rows = [line(date=str(start + k * DAY), country=" us", order=f"{k}-{i}") for k in range(60) for i in range(5)]
    rows += [line(date=str(start + 30 * DAY), order=f"r{i}", status=" Refunded") for i in range(15)]
    rows += [line(date="?", order="x", status="refunded"), line(country=None, order="y", status="refunded")]
    random.Random(1).shuffle(rows)
    source, paths = os.path.join(workdir, "incoming"), streams.StreamPaths(os.path.join(workdir, "state"))
    os.makedirs(source)
    for part, some in enumerate((rows[:100], rows[100:])):
        table = feed(spark, some).toArrow().select(FEED_COLUMNS)
        pq.write_table(table, os.path.join(source, f"part-{part}.parquet"))
        streams.start_refund_counts(spark, source, paths)
    # Started again without new files, nothing counts twice.
    streams.start_refund_counts(spark, source, paths)
    found = sorted(tuple(r) for r in streams.refund_alerts_result(spark, paths).collect())
    assert found == [("US", start + (30 + k) * DAY, 50, 15, 50 * 15 / 315) for k in range(7)]
    at_once = cleaning.standardised_orders(cleaning.typed_orders(raw_union(feed(spark, []), feed(spark, rows))))
    assert found == sorted(tuple(r) for r in anomalies.refund_alerts(anomalies.daily_refunds(at_once)).collect())
