"""Edge cases of each cleaning, lifecycle and rule operator."""

import datetime as dt

from feeds import city_lookup, feed, line
from pyspark.sql import functions as F

from voucherflow.operators import cleaning, customers, quality, revenue, rules
from voucherflow.sources import raw_union


def _orders(spark, hist_rows, rec_rows=(), cities=None):
    raw = raw_union(feed(spark, list(hist_rows)), feed(spark, list(rec_rows)))
    clean = cleaning.clean_orders(
        cleaning.standardised_orders(cleaning.typed_orders(raw)), cities or city_lookup(spark)
    )
    return cleaning.publish_orders(cleaning.deduped_orders(clean))


def test_safe_casts_reject_malformed_values(spark):
    dates = ["2024-02-30", "2024-03", "2024-03-05 junk", "2024/03/05", "n/a", "", " 2024-03-05\t", "2024-03-05T00:00:00"]
    nums = ["1,5", "1.5d", "NaN", "inf", "abc", "", " 12.50 ", "1e3", "-.5", "5.", "+2E-2"]
    rows = [line(date=d, order=f"d{i}") for i, d in enumerate(dates)]
    rows += [line(fx=n, order=f"n{i}") for i, n in enumerate(nums)]
    typed = {r["order_uuid"]: r for r in cleaning.typed_orders(raw_union(feed(spark, rows), feed(spark, []))).collect()}
    assert [typed[f"d{i}"]["operational_view_date"] for i in range(len(dates))] == [
        None, None, None, None, None, None, dt.date(2024, 3, 5), None,
    ]
    assert [typed[f"n{i}"]["fx_rate_loc_to_usd_fxn"] for i in range(len(nums))] == [
        None, None, None, None, None, None, 12.5, 1000.0, -0.5, 5.0, 0.02,
    ]


def test_text_standardisation(spark):
    rows = [
        line(order="a", user="\tu1 ", city="STOKE-on-trent", country=" gb ", platform=" Mobile App ", promo="  ", status=" Refunded "),
        line(order="b", city="saint-évrelle (north)/x.y", country="", platform=None, promo=" flash20 "),
        line(order="c", platform="", status=None),
        line(order="d", platform="kiosk"),
    ]
    std = {r["order_uuid"]: r for r in cleaning.standardised_orders(cleaning.typed_orders(raw_union(feed(spark, rows), feed(spark, [])))).collect()}
    a, b, c, d = std["a"], std["b"], std["c"], std["d"]
    assert (a["user_uuid"], a["customer_city"], a["customer_country"]) == ("u1", "Stoke-On-Trent", "GB")
    assert (a["platform"], a["platform_unknown"], a["platform_raw"]) == ("app", False, "Mobile App")
    assert (a["incentive_promo_code"], a["last_status"]) == (None, "refunded")
    assert (b["customer_city"], b["customer_country"], b["incentive_promo_code"]) == ("Saint-Évrelle (North)/X.Y", "", "flash20")
    assert (b["platform"], b["platform_unknown"]) == (None, False)
    assert (c["platform"], c["platform_unknown"], c["platform_raw"]) == (None, True, "")
    assert (d["platform"], d["platform_unknown"]) == (None, True)


def test_backfill_uses_latest_country_over_whole_history(spark):
    rows = [
        line(date="2021-01-01", user="u", order="o1", country="US"),
        line(date="2022-01-01", user="u", order="o2", country=None),
        line(date="2023-01-01", user="u", order="o3", country="GB"),
        line(date="2023-01-01", user=None, order="o4", country=None, city="paris"),
        line(date="2023-01-01", user="v", order="o5", country=""),
    ]
    orders = {r["order_uuid"]: r["customer_country"] for r in _orders(spark, rows).collect()}
    assert orders == {"o1": "US", "o2": "GB", "o3": "GB", "o4": "FR", "o5": ""}


def test_ambiguous_city_fills_nothing(spark):
    cities = city_lookup(spark, [("Port Helm", "GB"), ("Port Helm", "AU"), ("Kelmsworth", "GB"), ("Kelmsworth", "GB")])
    rows = [line(order="a", country=None, city="port helm"), line(order="b", country=None, city="KELMSWORTH")]
    got = {r["order_uuid"]: r["customer_country"] for r in _orders(spark, rows, cities=cities).collect()}
    assert got == {"a": None, "b": "GB"}
    resolved = {r["city"]: (r["country"], r["is_ambiguous"]) for r in cleaning.country_from_city(cities).collect()}
    assert resolved == {"Port Helm": (None, True), "Kelmsworth": ("GB", False)}


def test_null_order_keys_collapse_and_dedup_is_idempotent(spark):
    rows = [line(order=None, date="2024-01-02"), line(order=None, date="2024-01-01"), line(order="x"), line(order="x")]
    raw = raw_union(feed(spark, rows), feed(spark, []))
    clean = cleaning.clean_orders(cleaning.standardised_orders(cleaning.typed_orders(raw)), city_lookup(spark))
    once = cleaning.deduped_orders(clean)
    assert once.count() == 2
    assert once.where(F.col("order_uuid").isNull()).first()["operational_view_date"] == dt.date(2024, 1, 1)
    twice = cleaning.deduped_orders(once)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    report = {r["stage"]: r["duplicates_removed"] for r in quality.dedup_report(clean, once).collect()}
    assert report == {"before dedup": 3, "after dedup": 1}


def test_segment_boundaries(spark):
    as_of = "2025-03-01"
    rows = [
        line(user="idle365", order="a", date="2024-03-01"),
        line(user="idle366", order="b", date="2024-02-29"),
        line(user="new90", order="c", date="2024-12-01"),
        line(user="new91", order="d", date="2024-11-30"),
        line(user="nullstatus", order="e", date="2024-11-01", status=None),
    ]
    model = {r["user_uuid"]: r for r in customers.master_customer(_orders(spark, rows), as_of).collect()}
    assert (model["idle365"]["is_active_last_12m"], model["idle365"]["customer_segment"]) == (True, "regular")
    assert (model["idle366"]["is_active_last_12m"], model["idle366"]["customer_segment"]) == (False, "churned")
    assert model["new90"]["customer_segment"] == "new"
    assert model["new91"]["customer_segment"] == "regular"
    ns = model["nullstatus"]
    assert (ns["total_orders"], ns["gross_bookings_usd"], ns["avg_order_value_usd"], ns["promo_usage_rate"]) == (1, 10, None, None)


def test_zero_month_share_and_refund_anchor(spark):
    rows = [
        line(user="a", order="o1", date="2024-01-05", gross="10"),
        line(user="b", order="o2", date="2024-01-06", gross="-10"),
        line(user="a", order="o3", date="2024-08-31", gross="5"),
        line(user="c", order="o4", date="2025-02-28", gross="-5", status="refunded"),
    ]
    orders = _orders(spark, rows)
    monthly = {(r["order_month"], r["order_type"]): r["share_pct"] for r in revenue.monthly_revenue_mix(orders).collect()}
    assert monthly[(dt.date(2024, 1, 1), "activation")] is None
    trailing = revenue.trailing_revenue_mix(orders).collect()
    assert [(r["order_type"], r["orders"]) for r in trailing] == [("retained", 1)]


def test_rule_edges(spark):
    rows = [
        line(order="fx0", fx="0"), line(order="fx10000", fx="10000"), line(order="fx10001", fx="10001"),
        line(order="g1", list_price="100", gross="99"), line(order="g15", list_price="100", gross="98.5"),
        line(order="s1", list_price="1", gross="0.9375"), line(order="s2", list_price="1", gross="0.875"),
        line(order="r0", status="refunded", gross="0", margin="0", vfm="0"),
    ]
    orders = _orders(spark, rows)

    def hits(code):
        return {r["order_uuid"] for r in rules.violations(orders, rules.rule_by_code(code)).collect()}

    assert hits("F01") == {"fx0", "fx10001"}
    assert hits("F06") == {"g15", "s2"}
    assert hits("F07") == {"r0"}
    assert hits("F09") == set()


def test_fx_inconsistency_ignores_tiny_differences(spark):
    rows = [
        line(order="a", date="2024-01-01", country="US", fx="1.00000001"),
        line(order="b", date="2024-01-01", country="US", fx="1.00000002"),
        line(order="c", date="2024-01-02", country="US", fx="1.00001"),
        line(order="d", date="2024-01-02", country="US", fx="1.00002"),
    ]
    got = rules.fx_inconsistent(_orders(spark, rows)).collect()
    assert [(r["operational_view_date"], r["distinct_rates"]) for r in got] == [(dt.date(2024, 1, 2), 2)]


def test_empty_layers_pass_every_check(spark):
    empty = _orders(spark, [])
    raw = raw_union(feed(spark, []), feed(spark, []))
    typed = cleaning.typed_orders(raw)
    std = cleaning.standardised_orders(typed)
    clean = cleaning.clean_orders(std, city_lookup(spark))
    card = quality.scorecard(raw, typed, std, clean, cleaning.deduped_orders(clean), empty, customers.master_customer(empty, "2025-03-01")).collect()
    assert len(card) == 19 and all(r["violations"] == 0 and r["status"] == "✓ PASS" for r in card)


def test_safe_casts_trim_unicode_space_around_values(spark):
    # Padding made up for the test: no-break, em and ideographic spaces, next
    # line and a trailing paragraph separator, which ends a line for regular
    # expressions.
    nums = ["7", " 7.5　", "7 5", " 7", " ", "1e3 "]
    dates = ["2024-03-05", "　2024-03-05\u0085", "2024-03-05 x"]
    rows = [line(fx=n, order=f"n{i}") for i, n in enumerate(nums)]
    rows += [line(date=d, order=f"d{i}") for i, d in enumerate(dates)]
    typed = {r["order_uuid"]: r for r in cleaning.typed_orders(raw_union(feed(spark, rows), feed(spark, []))).collect()}
    assert [typed[f"n{i}"]["fx_rate_loc_to_usd_fxn"] for i in range(len(nums))] == [7.0, 7.5, None, 7.0, None, 1000.0]
    assert [typed[f"d{i}"]["operational_view_date"] for i in range(len(dates))] == [
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), None,
    ]


def test_missing_amount_names_the_first_missing_column(spark):
    rows = [
        line(order="whole"),
        line(order="one", vfm=None),
        line(order="two", gross="abc", margin=None),
        line(order="rate", fx="", vfm=""),
    ]
    found = rules.violations(_orders(spark, rows), rules.rule_by_code("F02")).collect()
    assert {(r["order_uuid"], r["failing_column"]) for r in found} == {
        ("one", "vfm_operational"),
        ("two", "gross_bookings_operational"),
        ("rate", "fx_rate_loc_to_usd_fxn"),
    }
