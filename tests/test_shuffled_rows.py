"""Stored rows are shuffled whole only where their order id may come again."""

import pytest
from feeds import city_lookup, feed, line

from voucherflow.operators import cleaning
from voucherflow.operators.joins import mark_candidates
from voucherflow.schema import HISTORICAL, ORDER, RECENT
from voucherflow.sources import materialize, union_sources


@pytest.fixture(scope="module")
def clean(spark):
    ids = [f"o{i}" for i in range(500)]
    feeds = {
        HISTORICAL: feed(spark, [line(order=i) for i in [*ids, None, None]]),
        RECENT: feed(spark, [line(order=i, date="2023-01-01") for i in [*ids[:5], "new", None]]),
    }
    standardised = cleaning.standardised_orders(cleaning.typed_orders(union_sources(feeds)))
    return materialize(spark, cleaning.clean_orders(standardised, city_lookup(spark)), "test")


def test_only_repeated_orders_are_deduplicated(clean, monkeypatch):
    whole, given = cleaning.deduped_orders, []
    expected = sorted(map(repr, whole(clean).collect()))
    monkeypatch.setattr(cleaning, "deduped_orders", lambda rows: given.append(rows.count()) or whole(rows))
    assert sorted(map(repr, cleaning.deduped_stored_orders(clean).collect())) == expected
    assert len(expected) == 502
    assert given == [13]


def test_candidates_hold_every_wanted_key(clean):
    wanted = clean.where(f"{ORDER} IN ('o1', 'o2') OR {ORDER} IS NULL")
    found, apart = mark_candidates(clean, clean[ORDER], wanted.selectExpr(f"xxhash64({ORDER}) AS _digest"))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))
    assert found.count() + apart.count() == clean.count()
