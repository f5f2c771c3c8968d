"""Business reports over published orders and the customer model.

Reports that count distinct customers per group first reduce the lines to
one row per (group, customer) with a partial aggregate and then count those
rows, so no report needs Spark's multi-distinct expansion and a heavy
account is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions import is_non_refunded, is_refunded, month_start, round_to, to_usd
from voucherflow.operators import customers as customer_model
from voucherflow.operators.lifecycle import REACTIVATION_GAP_DAYS
from voucherflow.schema import (
    COUNTRY,
    DATE,
    DISCOUNT,
    FX,
    GROSS,
    MARGIN,
    PARENT,
    PLATFORM,
    PROMO,
    USER,
)

GROSS_USD = "gross_bookings_usd"


def _pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 times part over whole, rounded; NULL when whole is 0 or NULL."""
    return round_to(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), places)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", month_start(F.col(DATE)))


def platform_performance(orders: DataFrame) -> DataFrame:
    """Per platform (NULL included): customers, non-refunded lines, average
    order value, lines per customer and dollar margin per customer."""
    nr = is_non_refunded()
    usd = to_usd(GROSS)
    per_customer = orders.groupBy(PLATFORM, USER).agg(
        F.count_if(nr).alias("_nr_lines"),
        F.sum(F.when(nr, usd)).alias("_nr_gross"),
        F.count(F.when(nr, usd)).alias("_nr_gross_n"),
        F.sum(to_usd(MARGIN)).alias("_margin"),
    )
    known = F.col(USER).isNotNull()
    by_platform = per_customer.groupBy(PLATFORM).agg(
        F.count(USER).alias("customers"),
        F.sum("_nr_lines").alias("orders"),
        F.try_divide(F.sum("_nr_gross"), F.sum("_nr_gross_n").cast("double")).alias("_aov"),
        F.sum(F.when(known, F.col("_nr_lines"))).alias("_known_nr_lines"),
        F.count_if(known & (F.col("_nr_lines") > 0)).alias("_nr_customers"),
        F.sum(F.when(known, F.col("_margin"))).alias("_known_margin"),
    )
    return by_platform.select(
        PLATFORM,
        "customers",
        "orders",
        round_to(F.col("_aov"), 2).alias("avg_order_value_usd"),
        round_to(
            F.try_divide(F.col("_known_nr_lines").cast("double"), F.col("_nr_customers").cast("double")), 4
        ).alias("orders_per_customer"),
        round_to(F.try_divide(F.col("_known_margin"), F.col("customers").cast("double")), 2).alias(
            "margin_per_customer_usd"
        ),
    )


def platform_share(orders: DataFrame) -> DataFrame:
    """Each platform's monthly share of non-refunded lines and dollar gross."""
    grouped = (
        _with_month(orders.where(is_non_refunded()))
        .groupBy("order_month", PLATFORM)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(to_usd(GROSS)).alias("_gross"))
    )
    month = Window.partitionBy("order_month")
    return grouped.select(
        "order_month",
        PLATFORM,
        "orders",
        round_to(F.col("_gross"), 2).alias(GROSS_USD),
        _pct(F.col("orders"), F.sum("orders").over(month)).alias("order_share_pct"),
        _pct(F.col("_gross"), F.sum("_gross").over(month)).alias("bookings_share_pct"),
    )


def _customer_months(orders: DataFrame) -> DataFrame:
    """One row per (customer, month) of dated lines, with the customer's
    cohort month. The cohort window sees at most one row per month."""
    rows = orders.where(F.col(USER).isNotNull() & F.col(DATE).isNotNull())
    per_month = _with_month(rows).groupBy(USER, "order_month").agg(
        F.sum(to_usd(GROSS)).alias("_gross"), F.sum(to_usd(MARGIN)).alias("_margin")
    )
    return per_month.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy(USER)))


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("long")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers of each first-order month in each later month.

    Every customer is active in their cohort month, so the cohort's size is
    the active count at month 0; a window over the small aggregated result
    reads it without a second pass over the lines.
    """
    cm = _customer_months(orders).withColumn(
        "months_since_first", _months_between(F.col("order_month"), F.col("cohort_month"))
    )
    active = cm.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since_first",
        "active_customers",
        "cohort_size",
        _pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Dollar gross of each cohort per month and accumulated since its start."""
    by_month = (
        _customer_months(orders)
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_gross").alias("_gross"))
    )
    running = Window.partitionBy("cohort_month").orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return by_month.select(
        "cohort_month",
        "order_month",
        "customers",
        round_to(F.col("_gross"), 2).alias(GROSS_USD),
        round_to(F.sum("_gross").over(running), 2).alias("cumulative_gross_usd"),
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Dollar margin a cohort earns per customer, accumulated by months since
    its first order.

    Margin includes refunded lines, as in the customer model's totals. The
    value at an offset is the cohort's margin from month 0 up to that offset
    divided by the cohort's size, so cohorts of different sizes and channels
    compare directly. One row per cohort and offset in which any customer of
    the cohort had a line. Both windows run over the aggregated rows only
    (cohorts times offsets).
    """
    cm = _customer_months(orders).withColumn(
        "months_since_first", _months_between(F.col("order_month"), F.col("cohort_month"))
    )
    by_offset = cm.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_margin").alias("_margin")
    )
    cohort = Window.partitionBy("cohort_month")
    running = cohort.orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(cohort)
    with_totals = by_offset.withColumn("cohort_size", size).withColumn("_cumulative", F.sum("_margin").over(running))
    return with_totals.select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        "active_customers",
        round_to(F.col("_margin"), 2).alias("margin_usd"),
        round_to(F.col("_cumulative"), 2).alias("cumulative_margin_usd"),
        round_to(F.try_divide(F.col("_cumulative"), F.col("cohort_size").cast("double")), 2).alias(
            "lifetime_value_usd"
        ),
    )


def channel_lifetime_value(orders: DataFrame) -> DataFrame:
    """Dollar margin per customer of each cohort and first platform, accumulated
    by months since the first order, to compare acquisition channels.

    A missing first platform is a channel of its own. Customers of a cohort all
    have lines in month 0, so the cohort's size is its number of customers then.
    """
    months = _customer_months(orders).join(customer_model.customer_first_platform(orders), USER)
    months = months.withColumn("months_since_first", _months_between(F.col("order_month"), F.col("cohort_month")))
    by_offset = months.groupBy("cohort_month", "first_platform", "months_since_first").agg(
        F.count(F.lit(1)).alias("_active"), F.sum("_margin").alias("_margin")
    )
    cohort = Window.partitionBy("cohort_month", "first_platform")
    running = cohort.orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("_active"))).over(cohort)
    total = F.sum("_margin").over(running)
    return by_offset.select(
        "cohort_month",
        "first_platform",
        "months_since_first",
        size.alias("cohort_size"),
        round_to(F.col("_margin"), 2).alias("margin_1_usd"),
        round_to(total, 2).alias("cumulative_margin_usd"),
        round_to(F.try_divide(total, size.cast("double")), 2).alias("lifetime_value_usd"),
    )


def metric_trend(orders: DataFrame) -> DataFrame:
    """Monthly non-refunded lines, customers and gross, against the calendar
    month before (NULL when that month has no lines)."""
    rows = _with_month(orders.where(is_non_refunded() & F.col(DATE).isNotNull()))
    per_customer = rows.groupBy("order_month", USER).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(to_usd(GROSS)).alias("_g")
    )
    monthly = per_customer.groupBy("order_month").agg(
        F.sum("_n").alias("orders"), F.count(USER).alias("customers"), F.sum("_g").alias("_gross")
    )
    # The ordering window runs over one row per month. A month only has a
    # previous value when the row before it is the calendar month before.
    by_month = Window.orderBy("order_month")
    adjacent = F.lag("order_month").over(by_month) == F.add_months(F.col("order_month"), -1)

    def prev(col: str) -> Column:
        return F.when(adjacent, F.lag(col).over(by_month))

    joined = monthly.select(
        "*",
        prev("orders").alias("prev_orders"),
        prev("customers").alias("prev_customers"),
        prev("_gross").alias("_prev_gross"),
    )
    return joined.select(
        "order_month",
        "orders",
        "customers",
        round_to(F.col("_gross"), 2).alias(GROSS_USD),
        "prev_orders",
        "prev_customers",
        round_to(F.col("_prev_gross"), 2).alias("prev_gross_bookings_usd"),
        _pct(F.col("_gross") - F.col("_prev_gross"), F.col("_prev_gross")).alias("gross_change_pct"),
    )


def country_monthly_bookings(orders: DataFrame) -> DataFrame:
    """Lines, refunds, dollar gross and margin per country and month."""
    return (
        _with_month(orders)
        .groupBy("order_month", COUNTRY)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_refunded()).alias("refunds"),
            round_to(F.sum(to_usd(GROSS)), 2).alias(GROSS_USD),
            round_to(F.sum(to_usd(MARGIN)), 2).alias("margin_1_usd"),
        )
    )


def checkout_summary(orders: DataFrame) -> DataFrame:
    """Per checkout: lines, customers, date span, dollar gross, refunded lines."""
    return (
        orders.where(F.col(PARENT).isNotNull())
        .groupBy(PARENT)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(USER).alias("customers"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            round_to(F.sum(to_usd(GROSS)), 2).alias(GROSS_USD),
            F.count_if(is_refunded()).alias("refunded_lines"),
        )
    )


def refund_monthly(orders: DataFrame) -> DataFrame:
    """Refunded lines, refund rate and refunded dollars per month and platform."""
    refunded = is_refunded()
    grouped = (
        _with_month(orders)
        .groupBy("order_month", PLATFORM)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(refunded).alias("refunds"),
            F.sum(F.when(refunded, to_usd(GROSS))).alias("_refunded_gross"),
        )
    )
    return grouped.select(
        "order_month",
        PLATFORM,
        "orders",
        "refunds",
        round_to(F.try_divide(F.col("refunds").cast("double"), F.col("orders").cast("double")), 4).alias(
            "refund_rate"
        ),
        round_to(F.col("_refunded_gross"), 2).alias("refunded_gross_usd"),
    )


def promo_code_performance(orders: DataFrame) -> DataFrame:
    """Per promo code (case kept): non-refunded lines, customers, dollar gross
    and dollar discount."""
    rows = orders.where(is_non_refunded() & F.col(PROMO).isNotNull())
    per_customer = rows.groupBy(PROMO, USER).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(to_usd(GROSS)).alias("_g"),
        F.sum(F.col(DISCOUNT) * F.col(FX)).alias("_d"),
    )
    return per_customer.groupBy(PROMO).agg(
        F.sum("_n").alias("lines"),
        F.count(USER).alias("customers"),
        round_to(F.sum("_g"), 2).alias(GROSS_USD),
        round_to(F.sum("_d"), 2).alias("discount_usd"),
    )


def order_gap_histogram(
    orders: DataFrame, bucket_days: int = 30, gap_days: int = REACTIVATION_GAP_DAYS
) -> DataFrame:
    """Idle days between a customer's consecutive lines, in buckets.

    Works on (customer, day) groups: the first line of a day carries the gap
    from the previous ordering day and every other line of that day a gap
    of 0, so individual lines never need to be revisited.
    """
    days = (
        orders.where(F.col(USER).isNotNull())
        .groupBy(USER, DATE)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_user = Window.partitionBy(USER).orderBy(F.col(DATE).asc_nulls_first())
    gap = F.datediff(F.col(DATE), F.lag(DATE).over(by_user))
    per_day = days.where(F.col(DATE).isNotNull()).select(gap.alias("_gap"), "_n")
    pieces = per_day.select(
        F.inline(
            F.array(
                F.struct(F.col("_gap").alias("gap"), F.lit(1).cast("long").alias("n")),
                F.struct(F.lit(0).alias("gap"), (F.col("_n") - 1).alias("n")),
            )
        )
    ).where(F.col("gap").isNotNull() & (F.col("n") > 0))
    bucket = (F.floor(F.col("gap") / bucket_days) * bucket_days).cast("long")
    return pieces.groupBy(bucket.alias("bucket_start")).agg(
        F.sum("n").alias("gaps"), F.sum(F.when(F.col("gap") > gap_days, F.col("n")).otherwise(0)).alias(
            "reactivations"
        )
    )


def segment_monthly_bookings(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly dollar gross split by the customers' current segment.

    Lines are first reduced to one row per (customer, month), which bounds
    the rows any one customer brings to the join with the customer model.
    """
    per_customer = (
        _with_month(orders.where(F.col(USER).isNotNull()))
        .groupBy(USER, "order_month")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(to_usd(GROSS)).alias("_g"))
    )
    segments = customers.select(USER, "customer_segment")
    return (
        per_customer.join(segments, USER)
        .groupBy("order_month", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_n").alias("orders"),
            round_to(F.sum("_g"), 2).alias(GROSS_USD),
        )
    )


def platform_migration(customers: DataFrame) -> DataFrame:
    """Customers by first platform and most used platform."""
    return customers.groupBy("first_platform", "primary_platform").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_multi_platform")).alias("multi_platform_customers"),
    )


def top_customers(customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest dollar gross, ranked 1 to n."""
    ordering = [F.col(GROSS_USD).desc(), F.col(USER).asc()]
    top = customers.where(F.col(GROSS_USD).isNotNull()).orderBy(*ordering).limit(n)
    # The ranking window runs over the n rows kept by the top-n sort only.
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("long").alias("rank"),
        USER,
        GROSS_USD,
        "total_orders",
        "customer_segment",
    )


def segment_migration(orders: DataFrame, earlier_as_of: str, later_as_of: str) -> DataFrame:
    """Customers moving between segments from one run date to a later one.

    The earlier snapshot sees only lines dated before its run date.
    """
    earlier = customer_model.customer_segments(
        orders.where(F.col(DATE) < F.lit(earlier_as_of).cast("date")), earlier_as_of
    ).select(USER, F.col("customer_segment").alias("segment_from"))
    later = customer_model.customer_segments(orders, later_as_of).select(
        USER, F.col("customer_segment").alias("segment_to")
    )
    return (
        later.join(earlier, USER, "left")
        .groupBy("segment_from", "segment_to")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def platform_switching(orders: DataFrame, earlier_as_of: str, later_as_of: str) -> DataFrame:
    """Customers whose most used platform changed from one run date to a later
    one, by (platform_from, platform_to), with their dollar gross before the
    earlier run date and between the two.

    Each snapshot sees the lines dated before its run date and picks the most
    used platform as the customer model does (NULL is a candidate). Customers
    without a line before the earlier run date have no earlier platform and are
    left out. Lines are reduced to one row per (customer, platform) carrying
    the counts and sums of both periods, so one map-side combined aggregate
    serves both snapshots and a heavy account brings only a few rows to the
    per-customer shuffle.
    """
    start = F.lit(earlier_as_of).cast("date")
    end = F.lit(later_as_of).cast("date")
    before = F.col(DATE) < start
    between = (F.col(DATE) >= start) & (F.col(DATE) < end)
    per_platform = (
        orders.where(F.col(USER).isNotNull() & (F.col(DATE) < end))
        .groupBy(USER, PLATFORM)
        .agg(
            F.count_if(before).alias("_n_before"),
            F.count(F.lit(1)).alias("_n_later"),
            F.sum(F.when(before, to_usd(GROSS))).alias("_g_before"),
            F.sum(F.when(between, to_usd(GROSS))).alias("_g_between"),
        )
    )
    earlier_rank = F.when(F.col("_n_before") > 0, customer_model.platform_preference(F.col("_n_before")))
    per_customer = per_platform.groupBy(USER).agg(
        (F.sum("_n_before") > 0).alias("_seen_before"),
        F.min_by(F.col(PLATFORM), earlier_rank).alias("platform_from"),
        F.min_by(F.col(PLATFORM), customer_model.platform_preference(F.col("_n_later"))).alias("platform_to"),
        F.sum("_g_before").alias("_g_before"),
        F.sum("_g_between").alias("_g_between"),
    )
    switched = per_customer.where(F.col("_seen_before") & ~F.col("platform_from").eqNullSafe(F.col("platform_to")))
    return switched.groupBy("platform_from", "platform_to").agg(
        F.count(F.lit(1)).alias("customers"),
        round_to(F.sum("_g_before"), 2).alias("gross_before_usd"),
        round_to(F.sum("_g_between"), 2).alias("gross_after_usd"),
    )


def fx_rate_table(orders: DataFrame, places: int = 6) -> DataFrame:
    """One rate per country and day: the rounded rate carried by the most
    lines, ties to the smallest, with the number of distinct rates."""
    rows = orders.where(F.col(COUNTRY).isNotNull() & F.col(DATE).isNotNull() & F.col(FX).isNotNull())
    per_rate = rows.groupBy(COUNTRY, DATE, F.round(F.col(FX), places).alias("_rate")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_rate.groupBy(COUNTRY, DATE).agg(
        F.min_by("_rate", F.struct(-F.col("_n"), F.col("_rate"))).alias("rate"),
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_rates"),
    )


def approx_monthly_customers(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog estimates of distinct customers per
    month; the sketch keeps memory per month fixed whatever the volume."""
    return (
        _with_month(orders.where(F.col(DATE).isNotNull()))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(USER, relative_sd).alias("customers_estimate"),
        )
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of dollar order value per platform,
    from mergeable quantile sketches (rank error about n / accuracy)."""
    usd = to_usd(GROSS)
    rows = orders.where(is_non_refunded() & usd.isNotNull()).withColumn("_usd", usd)
    q = F.percentile_approx("_usd", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(PLATFORM).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        PLATFORM,
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers per segment and their percentage, largest first."""
    grouped = customers.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))
    # The global window runs over at most one row per segment.
    return grouped.select(
        "customer_segment",
        "customers",
        _pct(F.col("customers"), F.sum("customers").over(Window.partitionBy())).alias("pct"),
    ).orderBy(F.col("customers").desc(), "customer_segment")


def customer_ranges(customers: DataFrame) -> DataFrame:
    """Range and mean of lines per customer and range of customer gross."""
    return customers.agg(
        F.min("total_orders").alias("min_orders"),
        F.max("total_orders").alias("max_orders"),
        round_to(F.avg("total_orders"), 2).alias("avg_orders"),
        F.min(GROSS_USD).alias("min_bookings_usd"),
        F.max(GROSS_USD).alias("max_bookings_usd"),
    )


def customer_profile(customers: DataFrame) -> DataFrame:
    """Row and distinct-id counts, missing values and first-order range."""
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct(USER).alias("distinct_uuids"),
        F.count_if(F.col(GROSS_USD).isNull()).alias("null_bookings"),
        F.count_if(F.col("first_order_date").isNull()).alias("null_first_date"),
        F.count_if(F.col("customer_segment").isNull()).alias("null_segment"),
        F.min("first_order_date").alias("earliest_customer"),
        F.max("first_order_date").alias("latest_customer"),
    )
