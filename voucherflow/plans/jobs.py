"""One job per report or layer, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw feeds and lookups as ``<table>.parquet``. Jobs
that only read build their result lazily from the raw feeds in one plan, so
Catalyst sees the whole chain; jobs that publish tables live in
:mod:`voucherflow.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators import (
    activity,
    anomalies,
    audits,
    catalog,
    change_drivers,
    cleaning,
    customers,
    forecast,
    identity,
    journeys,
    lifecycle,
    locations,
    movement,
    quality,
    reports,
    restatement,
    revaluation,
    revenue,
    rules,
)
from voucherflow.plans import erasure, incremental, refresh
from voucherflow.plans.inputs import Inputs
from voucherflow.streaming import feeds as streams
from voucherflow.schema import COUNTRY, DATE, FEED_COLUMNS, FX, GROSS, HISTORICAL, MARGIN, ORDER, PLATFORM, PROMO, RECENT, STATUS, USER, VFM
from voucherflow.sources import TableStore, materialize, new_run_dir, union_sources

# Run date of the customer model for the delivered feeds, which end in
# February 2025.
DEFAULT_AS_OF = "2025-03-01"


def raw_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds unchanged, tagged with the feed they came from."""
    return Inputs(spark, data_dir).raw()


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the date and amounts cast; malformed values NULL."""
    return Inputs(spark, data_dir).typed()


def standardised_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with normalised text and the unknown-platform flag."""
    return Inputs(spark, data_dir).standardised()


def country_backfill_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest known country over both feeds."""
    return cleaning.country_backfill_by_user(Inputs(spark, data_dir).standardised())


def country_from_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city lookup resolved to one country per city, ambiguous ones flagged."""
    return cleaning.country_from_city(Inputs(spark, data_dir).city_country())


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised rows with missing countries filled."""
    return Inputs(spark, data_dir).clean()


def deduped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line, historical feed first, then earliest date."""
    return Inputs(spark, data_dir).deduped()


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit flags of every published order line as a table of their own."""
    log = cleaning.quality_log(Inputs(spark, data_dir).deduped())
    return refresh.default_store(spark).write(log, refresh.QUALITY_LOG)


def usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar gross, margin and VFM per order line."""
    return lifecycle.usd_amounts(Inputs(spark, data_dir).orders())


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous order date and idle days per order line."""
    return lifecycle.order_gaps(Inputs(spark, data_dir).stored("orders", USER, ORDER, DATE))


def order_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation, reactivation or retained per order line."""
    return lifecycle.order_classification(Inputs(spark, data_dir).stored("orders", USER, ORDER, DATE))


def customer_latest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_latest_location(Inputs(spark, data_dir).orders())


def customer_primary_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.primary_platform(Inputs(spark, data_dir).orders())


def customer_first_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_first_platform(Inputs(spark, data_dir).orders())


def customer_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_financials(Inputs(spark, data_dir).orders())


def customer_activity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_activity(Inputs(spark, data_dir).stored("orders"), as_of)


def customer_segments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_segments(Inputs(spark, data_dir).stored("orders"), as_of)


def master_customer(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customer model computed from the feeds, without publishing it."""
    return customers.master_customer(Inputs(spark, data_dir).stored("orders"), as_of)


def monthly_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_mix(Inputs(spark, data_dir).stored("orders"))


def trailing_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.trailing_revenue_mix(Inputs(spark, data_dir).stored("orders"))


def monthly_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_share_totals(monthly_revenue_mix(spark, data_dir))


def trailing_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.trailing_share_totals(trailing_revenue_mix(spark, data_dir))


# ---------------------------------------------------------------- reports


def platform_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_performance(Inputs(spark, data_dir).orders())


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_share(Inputs(spark, data_dir).orders())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(Inputs(spark, data_dir).orders())


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_revenue(Inputs(spark, data_dir).orders())


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(Inputs(spark, data_dir).orders())


def channel_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value by cohort and first platform."""
    return reports.channel_lifetime_value(Inputs(spark, data_dir).stored("orders"))


def customer_base_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers joining, returning and lapsing per month."""
    return movement.customer_base_movement(Inputs(spark, data_dir).orders())


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar amounts per order line at official daily rates."""
    inputs = Inputs(spark, data_dir)
    return revaluation.fx_revaluation(inputs.stored("orders"), inputs.table("country_currency"), inputs.table("fx_reference"))


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_trend(Inputs(spark, data_dir).orders())


def country_monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_monthly_bookings(Inputs(spark, data_dir).orders())


def checkout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.checkout_summary(Inputs(spark, data_dir).orders())


def refund_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.refund_monthly(Inputs(spark, data_dir).orders())


def promo_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_code_performance(Inputs(spark, data_dir).orders())


def order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_gap_histogram(Inputs(spark, data_dir).orders())


def fx_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fx_rate_table(Inputs(spark, data_dir).orders())


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_monthly_customers(Inputs(spark, data_dir).orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_order_value_quantiles(Inputs(spark, data_dir).orders())


def segment_monthly_bookings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    orders = Inputs(spark, data_dir).stored("orders")
    return reports.segment_monthly_bookings(orders, customers.master_customer(orders, as_of))


def platform_migration(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.platform_migration(master_customer(spark, data_dir, as_of))


def platform_switching(
    spark: SparkSession, data_dir: str, earlier_as_of: str = "2024-03-01", later_as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Most-used-platform changes between a snapshot a year before the run date and the run date."""
    return reports.platform_switching(Inputs(spark, data_dir).orders(), earlier_as_of, later_as_of)


def top_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.top_customers(master_customer(spark, data_dir, as_of))


def segment_distribution(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.segment_distribution(master_customer(spark, data_dir, as_of))


def customer_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_ranges(master_customer(spark, data_dir, as_of))


def customer_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_profile(master_customer(spark, data_dir, as_of))


def segment_migration(
    spark: SparkSession, data_dir: str, earlier_as_of: str = "2024-03-01", later_as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Segment moves between a snapshot a year before the run date and the run date."""
    return reports.segment_migration(Inputs(spark, data_dir).stored("orders"), earlier_as_of, later_as_of)


# ---------------------------------------------------------------- customers over time


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ordering customer id to a person, store the map, and store how far
    merging ids corrects the customer count."""
    inputs, store = Inputs(spark, data_dir), refresh.default_store(spark)
    orders = erasure.without_erased(store, inputs.stored("orders", USER))
    persons = store.write(identity.persons(spark, orders, inputs.table("customer_contacts")), erasure.PERSONS)
    store.write(identity.count_correction(persons), "analytics.customer_count_correction")
    return persons


def customer_return_forecast(spark: SparkSession, data_dir: str, past: str = "2024-03-01", now: str = DEFAULT_AS_OF) -> DataFrame:
    """Chance of another order within a year, at a past date and now. The errors of
    the past forecast are stored beside it."""
    orders, store = Inputs(spark, data_dir).stored("orders", USER, DATE, STATUS, PROMO), refresh.default_store(spark)
    scores = [forecast.return_forecast(orders, as_of) for as_of in (past, now)]
    scores = store.write(erasure.without_erased(store, scores[0].unionByName(scores[1])), erasure.RETURN_FORECAST)
    errors = forecast.forecast_errors(spark, orders, scores.where(F.col("as_of") == past), past)
    store.write(errors, "analytics.customer_return_forecast_errors")
    return scores


def customer_erasure(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Build all tables in a store of this job's own, then erase the customers who
    asked for it from every one of them. Returns the orders that stay."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, state_dir or new_run_dir(spark, "customer_erasure"), catalog=False)
    refresh.master_customer_refresh(store, refresh.staging_refresh(spark, inputs, store), as_of)
    erasure.erase_customers(store, inputs.table("erasure_requests"), as_of)
    return store.read(refresh.ORDERS)


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt cities of the orders with the lookup city they probably mean."""
    inputs = Inputs(spark, data_dir)
    return locations.city_spelling_repair(inputs.orders(), cleaning.country_from_city(inputs.city_country()))


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each customer lived and when, stored as a table of its own."""
    history, store = locations.location_history(Inputs(spark, data_dir).stored("orders")), refresh.default_store(spark)
    return store.write(erasure.without_erased(store, history), erasure.LOCATION_HISTORY)


def rolling_active_customers(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Customers active within ``days``, from daily summaries that are stored and
    serve windows of other lengths too."""
    daily = activity.daily_customers(Inputs(spark, data_dir).orders())
    return activity.rolling_customers(refresh.default_store(spark).write(daily, "analytics.daily_customers"), days)


def revenue_change_drivers(
    spark: SparkSession,
    data_dir: str,
    before: tuple[str, str] = ("2023-03-01", "2024-02-29"),
    after: tuple[str, str] = ("2024-03-01", "2025-02-28"),
) -> DataFrame:
    """Segments that explain why dollar bookings changed from one year to the next."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.stored("orders", USER, ORDER, DATE, COUNTRY, PLATFORM, FX, GROSS, MARGIN, VFM)
    valued = revaluation.fx_revaluation(orders, inputs.table("country_currency"), inputs.table("fx_reference"), USER, DATE, COUNTRY, PLATFORM)
    cells = materialize(spark, change_drivers.revenue_cells(valued, before, after), "revenue_change_drivers")
    return change_drivers.change_drivers(spark, cells)


def fx_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose rate is far from their country's rates in the weeks around."""
    return revaluation.fx_rate_outliers(Inputs(spark, data_dir).stored("orders"))


def customer_segment_history(spark: SparkSession, data_dir: str, until: str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's lifecycle segment on every day, stored as a table of its own."""
    history, store = customers.segment_history(Inputs(spark, data_dir).orders(), until), refresh.default_store(spark)
    return store.write(erasure.without_erased(store, history), erasure.SEGMENT_HISTORY)


def purchase_sequences(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sequences of channels, promotions and refunds that many customers share."""
    events = materialize(spark, journeys.customer_events(Inputs(spark, data_dir).orders()), "customer_events")
    return journeys.purchase_sequences(events, as_of)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a country's orders, customers or bookings leave their usual range."""
    return anomalies.metric_anomalies(materialize(spark, anomalies.daily_metrics(Inputs(spark, data_dir).orders()), "daily_metrics"))


def bookings_restatement(
    spark: SparkSession, data_dir: str, reported_before: str = "2023-07-01", state_dir: str | None = None
) -> DataFrame:
    """How the recent feed changes the months reported from the historical feed.

    The reported lines are stored once. Later calls with the same ``state_dir``
    compare with those, whatever has become of the feeds since.
    """
    inputs, reported = Inputs(spark, data_dir), "reported_lines"
    store = TableStore(spark, state_dir or new_run_dir(spark, "bookings_restatement"), catalog=False)
    if not store.exists(reported):
        orders = cleaning.orders_from_raw(union_sources({HISTORICAL: inputs.historical()}), inputs.city_country())
        store.write(restatement.reported_lines(orders, reported_before), reported)
    restated = restatement.reported_lines(inputs.orders(), reported_before)
    return restatement.bookings_restatement(store.read(reported), restated)


# ---------------------------------------------------------------- profiles and audits


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_profile(Inputs(spark, data_dir).raw())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(Inputs(spark, data_dir).typed())


def platform_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_counts(Inputs(spark, data_dir).standardised(), ["platform", "platform_unknown"])


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_counts(Inputs(spark, data_dir).standardised(), ["last_status"])


def platform_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.platform_canonical(Inputs(spark, data_dir).raw())


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.imputation_report(Inputs(spark, data_dir).clean())


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    clean = inputs.stored("clean")
    return quality.dedup_report(clean, cleaning.deduped_orders(clean))


def orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orders_profile(Inputs(spark, data_dir).orders())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return quality.late_arrivals(inputs.recent(), inputs.historical())


def cross_feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_feed_replays(Inputs(spark, data_dir).standardised())


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    clean = inputs.stored("clean")
    return quality.duplicate_order_conflicts(clean, cleaning.deduped_orders(clean), FEED_COLUMNS)


def customer_count_audit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    orders = inputs.stored("orders")
    return audits.customer_count_audit(
        inputs.raw(), inputs.standardised(), orders, customers.master_customer(orders, as_of)
    )


def customer_trace(spark: SparkSession, data_dir: str, user: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trace one customer through every layer; by default the one with most raw rows."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.raw()
    deduped = inputs.stored("deduped")
    orders = cleaning.publish_orders(deduped)
    return audits.customer_trace(
        raw, deduped, orders, customers.master_customer(orders, as_of), user
    )


def reconcile_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    orders = Inputs(spark, data_dir).stored("orders")
    return audits.reconcile_customers(orders, customers.master_customer(orders, as_of))


# ---------------------------------------------------------------- financial rules


def _rule(code: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return rules.violations(Inputs(spark, data_dir).orders(), rules.rule_by_code(code))

    return job


rule_fx_out_of_range = _rule("F01")
rule_null_amount = _rule("F02")
rule_negative_list_price = _rule("F03")
rule_negative_discount = _rule("F04")
rule_discount_over_list = _rule("F05")
rule_gross_formula = _rule("F06")
rule_refund_nonnegative_gross = _rule("F07")
rule_nonrefund_negative_gross = _rule("F08")
rule_refund_positive_margin = _rule("F09")
rule_margin_over_gross = _rule("F10")
rule_vfm_over_margin = _rule("F11")


def rule_fx_inconsistent(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.fx_inconsistent(Inputs(spark, data_dir).orders())


def financial_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.financial_rule_audit(Inputs(spark, data_dir).stored("orders"))


def quality_scorecard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 19-check scorecard over every layer.

    The cleaned and de-duplicated layers are written once, as each feeds several
    checks; the cleaned one stands in for the layers before it.
    """
    clean = Inputs(spark, data_dir).stored("clean")
    deduped = materialize(spark, cleaning.deduped_orders(clean), "deduped")
    orders = cleaning.publish_orders(deduped)
    return quality.scorecard(clean, clean, clean, clean, deduped, orders, customers.master_customer(orders, as_of))


# ---------------------------------------------------------------- descriptions


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.description_coverage(
        spark, Inputs(spark, data_dir).column_notes(), refresh.PUBLISHED_COLUMNS
    )


# ---------------------------------------------------------------- jobs that write


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every staging layer and the published orders; return the orders."""
    inputs = Inputs(spark, data_dir)
    return refresh.staging_refresh(spark, inputs, refresh.default_store(spark), inputs.column_notes())


def master_customer_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the customer model (with descriptions) and return it."""
    inputs = Inputs(spark, data_dir)
    return refresh.master_customer_refresh(
        refresh.default_store(spark), inputs.stored("orders"), as_of, inputs.column_notes()
    )


def revenue_mix_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, register both revenue views over it, and read them."""
    staging_refresh(spark, data_dir)
    refresh.register_revenue_views(spark)
    return refresh.revenue_views(spark)


def data_dictionary_publish(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish both tables with their current descriptions and list them."""
    inputs = Inputs(spark, data_dir)
    store = refresh.default_store(spark)
    notes = inputs.column_notes()
    orders = refresh.staging_refresh(spark, inputs, store, notes)
    refresh.master_customer_refresh(store, orders, as_of, notes)
    return refresh.publish_descriptions(spark, notes)


def full_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run: str | None = None) -> DataFrame:
    """Run the whole chain and return the scorecard of the written tables.

    A stopped run continues where it stopped when called again with the same
    ``run`` name; give each delivery a name of its own.
    """
    store = refresh.default_store(spark, run)
    return refresh.full_refresh(spark, Inputs(spark, data_dir), store, as_of, resume=run is not None)


# ---------------------------------------------------------------- incremental merges


def _incremental_store(spark: SparkSession, state_dir: str | None) -> TableStore:
    """The caller's store, or one of its own for a single run."""
    return TableStore(spark, state_dir or new_run_dir(spark, "incremental"), catalog=False)


def orders_incremental_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Orders from the historical feed, then the recent feed merged in by order id."""
    inputs = Inputs(spark, data_dir)
    return incremental.orders_incremental_upsert(
        spark, _incremental_store(spark, state_dir), inputs.historical(), inputs.recent(), inputs.city_country()
    )


def master_customer_incremental(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """Customer model from historical orders, refreshed for customers the recent feed touches."""
    inputs = Inputs(spark, data_dir)
    return incremental.master_customer_incremental(
        spark, _incremental_store(spark, state_dir), inputs.historical(), inputs.recent(), inputs.city_country(), as_of
    )


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, purpose: str, state_dir: str | None) -> streams.StreamPaths:
    """State of a stream: the caller's folder, from which a stopped stream goes
    on, or a new one for a single run."""
    return streams.StreamPaths(state_dir or new_run_dir(spark, purpose))


def _feed_files(inputs: Inputs, table: str) -> str:
    """A pattern that matches the feed alone. File streams take folders or
    patterns; a feed stored as one file is neither, hence the bracket."""
    return f"{inputs.data_dir.rstrip('/')}/{table}.parque[t]"


def stream_monthly_bookings(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the recent feed until drained; return running monthly totals."""
    inputs = Inputs(spark, data_dir)
    paths = _stream_paths(spark, "stream_monthly_bookings", state_dir)
    streams.start_monthly_bookings(spark, _feed_files(inputs, "feed_recent"), paths)
    return streams.monthly_bookings_result(spark, paths)


def stream_feed_quality(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream both feeds until drained; return running quality counts per feed."""
    inputs = Inputs(spark, data_dir)
    paths = _stream_paths(spark, "stream_feed_quality", state_dir)
    sources = {HISTORICAL: _feed_files(inputs, "feed_historical"), RECENT: _feed_files(inputs, "feed_recent")}
    streams.start_feed_quality(spark, sources, paths)
    return streams.feed_quality_result(spark, paths)


def stream_refund_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the recent feed until drained; return weeks with far too many refunds."""
    paths = _stream_paths(spark, "stream_refund_alerts", state_dir)
    streams.start_refund_counts(spark, _feed_files(Inputs(spark, data_dir), "feed_recent"), paths)
    return streams.refund_alerts_result(spark, paths)


def feed_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the recent feed into orders built from the historical feed."""
    inputs = Inputs(spark, data_dir)
    paths = _stream_paths(spark, "feed_stream_ingest", state_dir)
    store = TableStore(spark, f"{paths.root}/tables", catalog=False)
    streams.start_orders_ingest(
        spark, _feed_files(inputs, "feed_recent"), store, inputs.historical(), inputs.city_country(), paths
    )
    return store.read(incremental.ORDERS)
