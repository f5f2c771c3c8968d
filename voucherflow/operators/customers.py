"""The one-row-per-customer model and its parts.

Each part is a list of aggregate expressions over a customer's order lines,
so a part can run alone or together with the others in a single
``groupBy(user_uuid)``. Platforms and ordering days are few for any customer, so
the same aggregate counts and collects them. Checkouts are not, so they are
counted apart, by short digests, and join back on the unique customer key.
All groupings are partial aggregates, so an account holding a large share of
the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import is_non_refunded, is_refunded, month_start, round_to, short_digest, to_usd
from voucherflow.operators.lifecycle import REACTIVATION_GAP_DAYS
from voucherflow.schema import (
    CITY,
    COUNTRY,
    DATE,
    GROSS,
    MARGIN,
    MASTER_CUSTOMER_COLUMNS,
    ORDER,
    PARENT,
    PLATFORM,
    PROMO,
    USER,
    VFM,
)

# Idle days after which a customer is churned, and the age in days below
# which a customer is new.
CHURN_DAYS = 365
NEW_CUSTOMER_DAYS = 90


def as_of_column(as_of) -> Column:
    """The run date as a date literal; the current date when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def known_customers(orders: DataFrame) -> DataFrame:
    """Order lines of known customers, with dollar amounts added."""
    return orders.where(F.col(USER).isNotNull()).withColumns(
        {
            "gross_bookings_usd": to_usd(GROSS),
            "margin_1_usd": to_usd(MARGIN),
            "vfm_usd": to_usd(VFM),
        }
    )


def _latest_non_null(col: str) -> Column:
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(DATE, ORDER)))


def latest_location_aggs() -> list[Column]:
    """Latest non-NULL city and country, each chosen independently."""
    return [_latest_non_null(CITY).alias(CITY), _latest_non_null(COUNTRY).alias(COUNTRY)]


def first_platform_aggs() -> list[Column]:
    """Platform of the first line by date then order id, NULLs first, even if NULL."""
    return [F.min_by(F.col(PLATFORM), F.struct(DATE, ORDER)).alias("first_platform")]


def financial_aggs() -> list[Column]:
    """Dollar sums (refunds included) and, over non-refunded lines only, the
    average order value and the share of lines with a promo code. Unrounded."""
    non_refunded = is_non_refunded()
    return [
        F.sum("gross_bookings_usd").alias("gross_bookings_usd"),
        F.sum("margin_1_usd").alias("margin_1_usd"),
        F.sum("vfm_usd").alias("vfm_usd"),
        F.avg(F.when(non_refunded, F.col("gross_bookings_usd"))).alias("avg_order_value_usd"),
        F.try_divide(
            F.count_if(non_refunded & F.col(PROMO).isNotNull()).cast("double"),
            F.count_if(non_refunded).cast("double"),
        ).alias("promo_usage_rate"),
    ]


def activity_aggs(as_of=None) -> list[Column]:
    """First and last order, recency, line and refund counts, and whether more
    than one platform was used. Refunds are included. ``_days`` and ``_in_checkouts``
    are for :func:`with_reactivations` and :func:`with_sessions`."""
    run_date = as_of_column(as_of)
    return [
        F.min(DATE).alias("first_order_date"),
        F.max(DATE).alias("last_order_date"),
        F.datediff(run_date, F.max(DATE)).cast("long").alias("days_since_last_order"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count(PARENT).alias("_in_checkouts"),
        F.sort_array(F.collect_set(DATE)).alias("_days"),
        F.count_if(is_refunded()).alias("total_refunds"),
        # Two distinct non-NULL platforms exist exactly when min and max differ;
        # this avoids a second distinct aggregate.
        F.coalesce(F.min(PLATFORM) != F.max(PLATFORM), F.lit(False)).alias("is_multi_platform"),
    ]


def with_reactivations(customers: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Add how often a customer ordered again after more than ``gap_days`` idle days."""
    idle = lambda day, i: F.datediff(day, F.get("_days", i - 1))
    returns = F.filter("_days", lambda day, i: idle(day, i) > gap_days)
    return customers.withColumn("total_reactivations", F.size(returns).cast("long"))


def with_sessions(customers: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each customer's number of checkouts: the lines that have one, less
    those whose checkout has been counted. Only checkouts of several lines are
    brought to their customer, and digests stand for their ids."""
    checkouts = rows.where(F.col(PARENT).isNotNull()).groupBy(USER, *short_digest(PARENT)).agg(F.count(F.lit(1)).alias("_n"))
    repeats = checkouts.where("_n > 1").groupBy(USER).agg(F.sum(F.col("_n") - 1).alias("_repeats"))
    sessions = F.col("_in_checkouts") - F.coalesce("_repeats", F.lit(0))
    return customers.join(repeats, USER, "left").withColumn("total_sessions", sessions)


def platform_preference(lines: Column) -> Column:
    """Ordering key of a (customer, platform) row holding ``lines`` lines: the
    smallest key is the most used platform, ties going to NULL and then to the
    alphabetically smallest platform."""
    return F.struct(-lines, F.col(PLATFORM).isNotNull(), F.col(PLATFORM))


def primary_platform_aggs() -> list[Column]:
    """Most used platform; NULL is a candidate, ties go to NULL and then to the
    alphabetically smallest platform."""
    # The mode ignores NULL, so known platforms get a prefix and NULL is the empty text.
    most = F.mode(F.coalesce(F.concat(F.lit("="), PLATFORM), F.lit("")), True)
    return [F.when(most != "", F.substr(most, F.lit(2))).alias("primary_platform")]


def primary_platform(orders: DataFrame) -> DataFrame:
    return orders.where(F.col(USER).isNotNull()).groupBy(USER).agg(*primary_platform_aggs())


def customer_latest_location(orders: DataFrame) -> DataFrame:
    return known_customers(orders).groupBy(USER).agg(*latest_location_aggs())


def customer_first_platform(orders: DataFrame) -> DataFrame:
    return known_customers(orders).groupBy(USER).agg(*first_platform_aggs())


def customer_financials(orders: DataFrame) -> DataFrame:
    return known_customers(orders).groupBy(USER).agg(*financial_aggs())


def customer_activity(orders: DataFrame, as_of=None) -> DataFrame:
    """Activity measures plus reactivations, labelled over all lines."""
    rows = known_customers(orders)
    return with_sessions(with_reactivations(rows.groupBy(USER).agg(*activity_aggs(as_of))), rows).select(
        USER,
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
        "total_orders",
        "total_sessions",
        "total_refunds",
        "is_multi_platform",
        "total_reactivations",
    )


def segment_columns(as_of=None) -> dict[str, Column]:
    """Cohort month, activity flag and lifecycle segment from activity measures.

    The segment is the first that applies: churned (more than 365 idle days),
    new (first order within the last 90 days), reactivated (any
    reactivation), else regular. A condition on a NULL does not apply.
    """
    run_date = as_of_column(as_of)
    idle = F.col("days_since_last_order")
    return {
        "cohort_month": month_start(F.col("first_order_date")),
        "is_active_last_12m": idle <= CHURN_DAYS,
        "customer_segment": F.when(idle > CHURN_DAYS, F.lit("churned"))
        .when(
            F.col("first_order_date") >= F.date_sub(run_date, NEW_CUSTOMER_DAYS), F.lit("new")
        )
        .when(F.col("total_reactivations") > 0, F.lit("reactivated"))
        .otherwise(F.lit("regular")),
    }


def customer_segments(orders: DataFrame, as_of=None) -> DataFrame:
    activity = customer_activity(orders, as_of)
    seg = segment_columns(as_of)
    return activity.select(USER, *[c.alias(n) for n, c in seg.items()])


def segment_history(orders: DataFrame, until) -> DataFrame:
    """Every customer's lifecycle segment on each day up to ``until``, as runs of
    days with the same segment.

    A day's segment is what :func:`customer_segments` gives with that run date and
    the lines dated before it. It can only change 90 days after the first order,
    when more than 365 idle days have passed, and with the next order after those.
    So one pass over a customer's ordering days finds the times without such a
    break, and each of them gives at most three runs.
    """
    end = as_of_column(until)
    days = orders.where(F.col(USER).isNotNull() & (F.col(DATE) < end)).select(USER, F.col(DATE).alias("day")).distinct()
    own = Window.partitionBy(USER)
    in_order = own.orderBy("day")
    days = days.select(USER, "day", F.lag("day").over(in_order).alias("before"), F.max("day").over(own).alias("last_day"))
    returns = days.where(F.col("before").isNull() | (F.datediff("day", "before") > CHURN_DAYS))
    times = returns.select(
        USER,
        F.col("before").isNull().alias("is_first"),
        F.col("day").alias("first"),
        F.coalesce(F.lead("before").over(in_order), "last_day").alias("last"),
        F.coalesce(F.lead("day").over(in_order), end).alias("next"),
    )
    run = lambda segment, start, stop: F.struct(
        start.alias("valid_from"), F.least(stop, end).alias("valid_to"), F.lit(segment).alias("customer_segment")
    )
    lost = F.date_add("last", CHURN_DAYS)
    settled = F.date_add("first", NEW_CUSTOMER_DAYS)
    churned = run("churned", F.date_add(lost, 1), F.col("next"))
    newcomer = F.array(run("new", F.date_add("first", 1), settled), run("regular", F.date_add(settled, 1), lost), churned)
    returned = F.array(run("reactivated", F.date_add("first", 1), lost), churned)
    runs = times.select(USER, F.inline(F.when(F.col("is_first"), newcomer).otherwise(returned)))
    return runs.where(F.col("valid_from") <= F.col("valid_to"))


def master_customer(orders: DataFrame, as_of=None, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """One row per known customer with identity, lifecycle, activity, money
    and retention columns; money rounded to 2 places, rates to 4.

    One aggregate computes every per-customer measure but the number of
    checkouts, which joins on the unique customer key.
    """
    rows = known_customers(orders)
    main = rows.groupBy(USER).agg(
        *latest_location_aggs(), *first_platform_aggs(), *primary_platform_aggs(), *financial_aggs(), *activity_aggs(as_of)
    )
    assembled = with_sessions(with_reactivations(main, gap_days), rows)
    seg = segment_columns(as_of)
    derived = {
        **seg,
        "gross_bookings_usd": round_to(F.col("gross_bookings_usd"), 2),
        "margin_1_usd": round_to(F.col("margin_1_usd"), 2),
        "vfm_usd": round_to(F.col("vfm_usd"), 2),
        "avg_order_value_usd": round_to(F.col("avg_order_value_usd"), 2),
        "promo_usage_rate": round_to(F.col("promo_usage_rate"), 4),
        "refund_rate": round_to(
            F.try_divide(F.col("total_refunds").cast("double"), F.col("total_orders").cast("double")), 4
        ),
    }
    return assembled.select(*[derived.get(c, F.col(c)).alias(c) for c in MASTER_CUSTOMER_COLUMNS])
