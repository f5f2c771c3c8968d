"""Journeys that many customers share: what they do first, and what later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.functions import is_refunded
from voucherflow.operators.customers import CHURN_DAYS, as_of_column
from voucherflow.schema import DATE, PLATFORM, PROMO, USER


def customer_events(orders: DataFrame) -> DataFrame:
    """One row per customer, with the days of each kind of event and the last
    ordering day.

    Events are the platform used, ``promo`` and ``refunded``. Both groupings keep
    distinct days only and combine them before the shuffle, so an account with a
    large share of all lines still has at most one entry per event and day.
    """
    kinds = F.array(PLATFORM, F.when(F.col(PROMO).isNotNull(), "promo"), F.when(is_refunded(), "refunded"))
    dated = orders.where(F.col(USER).isNotNull() & F.col(DATE).isNotNull())
    # A line without any event still makes its customer one of those counted.
    lines = dated.select(USER, DATE, F.explode_outer(F.array_compact(kinds)).alias("event"))
    per_event = lines.groupBy(USER, "event").agg(F.sort_array(F.collect_set(DATE)).alias("days"))
    known = F.when(F.col("event").isNotNull(), F.struct("event", "days"))
    return per_event.groupBy(USER).agg(F.collect_list(known).alias("events"), F.max(F.element_at("days", -1)).alias("last_day"))


def _longer(paths: str) -> Column:
    """Each path followed by each event that still occurs on a later day. A path
    carries the earliest day on which it can be complete, which leaves most room
    for what follows."""
    return F.expr(
        f"""filter(flatten(transform({paths}, p -> transform(events, e -> struct(
            concat(p.sequence, array(e.event)) AS sequence,
            get(filter(e.days, d -> d > p.done), 0) AS done)))), p -> p.done IS NOT NULL)"""
    )


def purchase_sequences(events: DataFrame, as_of=None, percent: int = 5, longest: int = 4) -> DataFrame:
    """Sequences of two to ``longest`` events, each on a later day than the one
    before, that at least ``percent`` of all customers follow, and how many of
    those are churned at the run date.

    Takes the rows of :func:`customer_events`, stored, as they are read twice. With
    five kinds of events a customer follows at most 775 sequences of up to four.
    """
    paths = events.select(
        (F.datediff(as_of_column(as_of), "last_day") > CHURN_DAYS).alias("churned"),
        "events",
        F.expr("transform(events, e -> struct(array(e.event) AS sequence, e.days[0] AS done))").alias("paths1"),
    )
    for length in range(2, longest + 1):
        paths = paths.withColumn(f"paths{length}", _longer(f"paths{length - 1}"))
    followed = F.concat(*[F.col(f"paths{length}.sequence") for length in range(2, longest + 1)])
    counts = paths.select("churned", F.explode(followed).alias("sequence")).groupBy("sequence")
    counts = counts.agg(F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned_customers"))
    return counts.where(F.col("customers") * 100 >= percent * events.count())
