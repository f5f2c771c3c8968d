"""Physical-plan properties that matter at scale."""

import os

from voucherflow.plans import jobs

SCALE = "sf0.001"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report(spark, data_root):
    d = os.path.join(data_root, SCALE)
    for job in (jobs.master_customer, jobs.monthly_revenue_mix, jobs.quality_scorecard, jobs.financial_rule_audit):
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_is_an_aggregate_not_a_window(spark, data_root):
    plan = _plan(jobs.deduped_orders(spark, os.path.join(data_root, SCALE)))
    assert "Window" not in plan
    assert "SortAggregate" in plan or "HashAggregate" in plan


def test_feed_scan_is_pruned(spark, data_root):
    plan = jobs.order_gaps(spark, os.path.join(data_root, SCALE))._jdf.queryExecution().executedPlan().toString()
    assert "gross_bookings_operational" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_scorecard_counts_the_lines_of_each_rule(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    card = {r["check_name"]: r["violations"] for r in jobs.quality_scorecard(spark, data_dir).collect()}
    audit = jobs.financial_rule_audit(spark, data_dir).groupBy("check_name").count()
    broken = {r["check_name"][:3]: r["count"] for r in audit.collect()}
    financial = {name: n for name, n in card.items() if name.startswith("F")}
    assert len(card) == 19 and len(financial) == 11 and sum(financial.values()) > 0
    assert financial == {name: broken.get(name[:3], 0) for name in financial}
