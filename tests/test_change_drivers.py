"""Segments behind a change in revenue, against a search in plain Python."""

import os
import random
from itertools import combinations

import pytest

from voucherflow.operators.change_drivers import DIMENSIONS, change_drivers
from voucherflow.plans import jobs

SCHEMA = "customer_country string, platform string, order_type string, order_lines long, before_usd double, after_usd double"


def expected(cells, most=5):
    found, cells = [], list(cells)
    value = lambda x: (x is not None, x or "")
    while cells and len(found) < most:
        segments = []
        for n in (1, 2, 3):
            for columns in combinations(range(3), n):
                for values in {tuple(c[k] for k in columns) for c in cells}:
                    own = [c for c in cells if tuple(c[k] for k in columns) == values]
                    sums = [sum(c[k] for c in own) for k in (3, 4, 5)]
                    segments.append((abs(sums[2] - sums[1]), (sums[0], n, columns, [value(v) for v in values]), columns, values, sums))
        largest = max(s[0] for s in segments)
        _, _, columns, values, sums = min((s for s in segments if s[0] >= 0.8 * largest), key=lambda s: s[1])
        fixed = dict(zip(columns, values))
        found.append((len(found) + 1, [DIMENSIONS[k] for k in columns], *[fixed.get(k) for k in range(3)], *sums))
        cells = [c for c in cells if tuple(c[k] for k in columns) != values]
    return [*found, (0, [], None, None, None, *[sum(c[k] for c in cells) for k in (3, 4, 5)])]


@pytest.mark.parametrize("seed", range(3))
def test_drivers_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    # Whole dollars, so that sums don't depend on their order.
    cells = [
        (c, p, t, rng.randint(1, 40), float(rng.randint(0, 500)), float(rng.randint(0, 500)))
        for c in ("DE", "FR", None, "")
        for p in ("app", None)
        for t in ("retained", "activation", None)
        if rng.random() < 0.8
    ]
    # A planted drop in one combination.
    cells[3] = (*cells[3][:4], 9000.0, 100.0)
    got = [tuple(r) for r in change_drivers(spark, spark.createDataFrame(cells, SCHEMA)).collect()]
    assert got == expected(cells)
    assert cells[3][:3] == got[0][2:5] or got[0][5] < sum(c[3] for c in cells)


def test_few_or_no_rows(spark):
    one = [("DE", "app", None, 3, 10.0, 4.0)]
    assert [tuple(r) for r in change_drivers(spark, spark.createDataFrame(one, SCHEMA)).collect()] == expected(one)
    assert [tuple(r)[5:] for r in change_drivers(spark, spark.createDataFrame([], SCHEMA)).collect()] == [(0, 0.0, 0.0)]


def test_drivers_add_up_to_all_orders(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = jobs.revenue_change_drivers(spark, data_dir).collect()
    orders = jobs.deduped_orders(spark, data_dir).where("operational_view_date BETWEEN '2023-03-01' AND '2025-02-28'")
    assert len(found) == 6 and sum(r["order_lines"] for r in found) == orders.count()
