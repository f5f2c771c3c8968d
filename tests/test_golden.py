"""The hand-worked golden feed through cleaning, the customer model, the
revenue mix and the scorecard."""

import datetime as dt

import pytest
from feeds import city_lookup, golden_feeds

from voucherflow.operators import cleaning, customers, quality, revenue
from voucherflow.sources import raw_union

AS_OF = "2025-03-01"


@pytest.fixture(scope="module")
def layers(spark):
    hist, rec = golden_feeds(spark)
    raw = raw_union(hist, rec)
    typed = cleaning.typed_orders(raw)
    std = cleaning.standardised_orders(typed)
    clean = cleaning.clean_orders(std, city_lookup(spark))
    deduped = cleaning.deduped_orders(clean)
    orders = cleaning.publish_orders(deduped)
    model = customers.master_customer(orders, AS_OF)
    return dict(raw=raw, typed=typed, std=std, clean=clean, deduped=deduped, orders=orders, model=model)


def test_cleaning_counts(layers):
    assert layers["clean"].count() == 13
    assert layers["deduped"].count() == 11
    report = {r["country_resolution"]: r["row_count"] for r in quality.imputation_report(layers["clean"]).collect()}
    assert report == {"a · original value": 7, "b · backfilled": 4, "c · still null": 2}


def test_dedup_prefers_historical_then_earliest(layers):
    kept = {r["order_uuid"]: r for r in layers["deduped"].collect()}
    assert kept["o03"]["source_file"] == "historical"
    assert kept["o03"]["list_price_operational"] == 40
    assert kept["o10"]["operational_view_date"] == dt.date(2022, 5, 5)


def test_master_customer(layers):
    rows = {r["user_uuid"]: r.asDict() for r in layers["model"].collect()}
    assert set(rows) == {"u1", "u2", "u3", "u4"}
    u1, u2, u3, u4 = rows["u1"], rows["u2"], rows["u3"], rows["u4"]
    assert (u1["customer_city"], u1["customer_country"], u1["primary_platform"]) == ("New York", "US", "app")
    assert u1["cohort_month"] == dt.date(2021, 1, 1) and u1["days_since_last_order"] == 90
    assert (u1["total_orders"], u1["total_sessions"], u1["first_platform"], u1["is_multi_platform"]) == (4, 4, "app", True)
    assert (u1["gross_bookings_usd"], u1["margin_1_usd"], u1["vfm_usd"]) == (220, 48, 24)
    assert (u1["avg_order_value_usd"], u1["promo_usage_rate"], u1["total_reactivations"]) == (55, 0.25, 2)
    assert u1["customer_segment"] == "reactivated"
    assert (u2["customer_country"], u2["primary_platform"], u2["gross_bookings_usd"]) == ("GB", "touch", 100)
    assert (u2["avg_order_value_usd"], u2["promo_usage_rate"], u2["refund_rate"]) == (75, 0.5, 0.3333)
    assert (u2["days_since_last_order"], u2["customer_segment"]) == (181, "regular")
    assert u3["customer_country"] is None and u3["primary_platform"] is None and u3["first_platform"] is None
    assert (u3["total_sessions"], u3["is_multi_platform"], u3["customer_segment"]) == (1, False, "new")
    assert (u4["gross_bookings_usd"], u4["margin_1_usd"], u4["vfm_usd"]) == (-18, -9, -4.5)
    assert u4["avg_order_value_usd"] is None and u4["promo_usage_rate"] is None
    assert (u4["refund_rate"], u4["is_active_last_12m"], u4["customer_segment"]) == (1, False, "churned")


def test_monthly_revenue_mix(layers):
    got = {
        (r["order_month"].strftime("%Y-%m"), r["order_type"]): (r["customers"], r["orders"], r["gross_bookings_usd"], r["share_pct"])
        for r in revenue.monthly_revenue_mix(layers["orders"]).collect()
    }
    assert got == {
        ("2021-01", "activation"): (1, 1, 80, 100),
        ("2022-01", "retained"): (1, 1, 50, 100),
        ("2023-01", "reactivation"): (1, 1, 40, 100),
        ("2023-06", "activation"): (1, 1, 50, 100),
        ("2024-09", "reactivation"): (1, 1, 100, 100),
        ("2024-10", "activation"): (0, 1, 10, 100),
        ("2024-12", "reactivation"): (1, 1, 50, 100),
        ("2025-02", "activation"): (1, 1, 30, 60),
        ("2025-02", "retained"): (1, 1, 20, 40),
    }


def test_trailing_revenue_mix(layers):
    got = {
        r["order_type"]: (r["customers"], r["orders"], r["gross_bookings_usd"], r["share_pct"])
        for r in revenue.trailing_revenue_mix(layers["orders"]).collect()
    }
    assert got == {
        "activation": (1, 2, 40, 19.05),
        "reactivation": (2, 2, 150, 71.43),
        "retained": (1, 1, 20, 9.52),
    }


def test_scorecard(layers):
    card = quality.scorecard(
        layers["raw"], layers["typed"], layers["std"], layers["clean"], layers["deduped"], layers["orders"], layers["model"]
    ).collect()
    assert len(card) == 19
    failing = {r["check_name"][:2] + r["check_name"][2:4]: r["violations"] for r in card if r["violations"]}
    assert failing == {"S2 ·": 1, "S3 ·": 1, "S4 ·": 2, "S6 ·": 2, "F02 ": 1}
    assert all(r["status"] == ("✓ PASS" if r["violations"] == 0 else "✗ FAIL") for r in card)
    assert [r["check_name"] for r in card] == sorted(r["check_name"] for r in card)
