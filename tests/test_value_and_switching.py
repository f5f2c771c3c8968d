"""Lifetime value by cohort and platform switching, checked against plain
Python over the same cleaned lines."""

import datetime as dt
from collections import Counter, defaultdict

from compare import diff_multisets
from feeds import line
from test_boundaries import _orders

from voucherflow.operators import reports


def _lines():
    return [
        # u1: cohort 2023-01, second line the same month, a refund with negative margin later.
        line(date="2023-01-05", user="u1", order="a1", platform="web", margin="2", fx="1.5"),
        line(date="2023-01-20", user="u1", order="a2", platform="web", margin="3"),
        line(date="2023-03-02", user="u1", order="a3", platform="app", margin="-4", gross="-10", status="refunded"),
        line(date="2024-06-01", user="u1", order="a4", platform="app", margin="1"),
        line(date="2024-07-01", user="u1", order="a5", platform="app", margin="1"),
        # u2: same cohort, NULL FX makes its dollar amounts NULL; a malformed date is dropped from months.
        line(date="2023-01-09", user="u2", order="b1", platform="app", fx="x"),
        line(date="not a date", user="u2", order="b2", platform="web"),
        line(date="2023-02-09", user="u2", order="b3", platform=None),
        # u3: tie between NULL and touch before the earlier run date goes to NULL; later touch wins.
        line(date="2023-05-01", user="u3", order="c1", platform=None),
        line(date="2023-06-01", user="u3", order="c2", platform="touch"),
        line(date="2024-04-01", user="u3", order="c3", platform="touch"),
        # u4: first seen after the earlier run date, so it has no earlier platform.
        line(date="2024-05-01", user="u4", order="d1", platform="web"),
        # u5: a line after the later run date does not count.
        line(date="2023-08-01", user="u5", order="e1", platform="web"),
        line(date="2025-04-01", user="u5", order="e2", platform="app"),
        line(date="2025-05-01", user="u5", order="e3", platform="app"),
        # No customer id.
        line(date="2023-01-01", user=None, order="f1", platform="app"),
    ]


def _recent_lines():
    # A replay of a1 in the recent feed with another date; the historical copy wins.
    return [line(date="2023-09-09", user="u1", order="a1", platform="touch", margin="50")]


def _cleaned(spark):
    return _orders(spark, _lines(), _recent_lines())


def _usd(r, col):
    a, fx = r[col], r["fx_rate_loc_to_usd_fxn"]
    return None if a is None or fx is None else a * fx


def _sum(values):
    kept = [v for v in values if v is not None]
    return sum(kept) if kept else None


def _round(v):
    return None if v is None else round(v, 2)


def test_lifetime_value_matches_brute_force(spark):
    orders = _cleaned(spark)
    rows = [r for r in orders.collect() if r["user_uuid"] is not None and r["operational_view_date"] is not None]
    month = lambda d: dt.date(d.year, d.month, 1)
    cohort = {}
    for r in rows:
        m = month(r["operational_view_date"])
        cohort[r["user_uuid"]] = min(cohort.get(r["user_uuid"], m), m)
    offsets = defaultdict(lambda: (set(), []))
    for r in rows:
        c = cohort[r["user_uuid"]]
        m = month(r["operational_view_date"])
        k = (m.year - c.year) * 12 + m.month - c.month
        offsets[(c, k)][0].add(r["user_uuid"])
        offsets[(c, k)][1].append(_usd(r, "margin_1_operational"))
    expected = []
    for (c, k), (users, margins) in offsets.items():
        size = len(offsets[(c, 0)][0])
        cumulative = _sum([_sum(offsets[(c, j)][1]) for j in range(k + 1) if (c, j) in offsets])
        expected.append((
            c, k, size, len(users), _round(_sum(margins)), _round(cumulative),
            _round(None if cumulative is None else cumulative / size),
        ))
    got = [tuple(r) for r in reports.customer_lifetime_value(orders).collect()]
    assert diff_multisets(got, expected) == []
    by_key = {(r[0], r[1]): r for r in got}
    # a1 keeps its historical copy: 2 * 1.5 + 3 in January (u2's line has no
    # rate), u2's 2 in February and the refund's -4 in March.
    assert by_key[(dt.date(2023, 1, 1), 0)][2:] == (2, 2, 6.0, 6.0, 3.0)
    assert by_key[(dt.date(2023, 1, 1), 1)][2:] == (2, 1, 2.0, 8.0, 4.0)
    assert by_key[(dt.date(2023, 1, 1), 2)][2:] == (2, 1, -4.0, 4.0, 2.0)


def _preferred(counts):
    """Most lines first, then NULL, then the alphabetically smallest platform."""
    return min(counts, key=lambda p: (-counts[p], p is not None, p or ""))


def test_platform_switching_matches_brute_force(spark):
    earlier, later = dt.date(2024, 3, 1), dt.date(2025, 3, 1)
    orders = _cleaned(spark)
    rows = [r for r in orders.collect() if r["user_uuid"] is not None and r["operational_view_date"] is not None]
    per_user = defaultdict(list)
    for r in rows:
        if r["operational_view_date"] < later:
            per_user[r["user_uuid"]].append(r)
    groups = defaultdict(lambda: [0, [], []])
    for user, lines in per_user.items():
        before = [r for r in lines if r["operational_view_date"] < earlier]
        if not before:
            continue
        p_from = _preferred(Counter(r["platform"] for r in before))
        p_to = _preferred(Counter(r["platform"] for r in lines))
        if p_from == p_to:
            continue
        g = groups[(p_from, p_to)]
        g[0] += 1
        g[1] += [_usd(r, "gross_bookings_operational") for r in before]
        g[2] += [_usd(r, "gross_bookings_operational") for r in lines if r["operational_view_date"] >= earlier]
    expected = [(f, t, n, _round(_sum(b)), _round(_sum(a))) for (f, t), (n, b, a) in groups.items()]
    got = [tuple(r) for r in reports.platform_switching(orders, "2024-03-01", "2025-03-01").collect()]
    assert diff_multisets(got, expected) == []
    # u1 moves web to app; u3 NULL to touch; u2, u4 and u5 do not switch.
    assert sorted(got, key=lambda r: r[0] or "") == [
        (None, "touch", 1, 20.0, 10.0),
        ("web", "app", 1, 15.0, 20.0),
    ]


def test_platform_switching_keeps_a_heavy_account_whole(spark):
    # One made-up account holding most lines, split across many partitions.
    heavy = [line(date="2023-02-01", user="big", order=f"h{i}", platform="web") for i in range(300)]
    heavy += [line(date="2024-05-01", user="big", order=f"k{i}", platform="app") for i in range(400)]
    orders = _orders(spark, heavy).repartition(7)
    got = [tuple(r) for r in reports.platform_switching(orders, "2024-03-01", "2025-03-01").collect()]
    assert got == [("web", "app", 1, 3000.0, 4000.0)]


def test_lifetime_value_by_first_platform(spark):
    orders = _orders(
        spark,
        [
            line(date="2023-01-05", user="u1", order="a1", platform="web", margin="2"),
            line(date="2023-03-05", user="u1", order="a2", platform="app", margin="-1", gross="-10", status="refunded"),
            line(date="2023-01-06", user="u2", order="b1", platform="web", margin="4"),
            line(date="2023-01-07", user="u3", order="c1", platform=None, margin="5", fx="x"),
            line(date="2023-02-07", user="u3", order="c2", platform="app", margin="6"),
        ],
    )
    got = {tuple(r)[1:] for r in reports.channel_lifetime_value(orders).collect()}
    assert got == {
        ("web", 0, 2, 6.0, 6.0, 3.0),
        ("web", 2, 2, -1.0, 5.0, 2.5),
        (None, 0, 1, None, None, None),
        (None, 1, 1, 6.0, 6.0, 6.0),
    }
