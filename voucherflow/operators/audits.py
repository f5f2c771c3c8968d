"""Cross-layer audits: where customer counts inflate, one customer's trace
through every layer, and orders reconciled against the customer model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.functions import safe_double, trim_ws
from voucherflow.schema import FX, GROSS, ORDER, USER


def _user_counts(df: DataFrame, layer: str, user: Column) -> DataFrame:
    missing = user.isNull() | (user == "")
    return df.agg(
        F.count_distinct(F.when(~missing, user)).alias("distinct_users"),
        F.count_if(missing).alias("null_user_rows"),
    ).select(F.lit(layer).alias("layer"), "distinct_users", "null_user_rows")


def customer_count_audit(raw: DataFrame, standardised: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customers per layer: raw ids as stored, trimmed, published,
    and rows of the customer model."""
    model = customers.agg(F.count(F.lit(1)).alias("distinct_users")).select(
        F.lit("master_customer").alias("layer"), "distinct_users", F.lit(0).cast("long").alias("null_user_rows")
    )
    return (
        _user_counts(raw, "raw", F.col(USER))
        .unionByName(_user_counts(standardised, "standardised", F.col(USER)))
        .unionByName(_user_counts(orders, "orders", F.col(USER)))
        .unionByName(model)
    )


def busiest_customer(raw: DataFrame) -> Column:
    """Scalar subquery: the trimmed customer id with the most raw rows
    (ties to the smallest id)."""
    ids = raw.select(trim_ws(F.col(USER)).alias("_u")).where(F.col("_u").isNotNull() & (F.col("_u") != ""))
    top = ids.groupBy("_u").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col("_n").desc(), "_u").limit(1)
    return top.select("_u").scalar()


def customer_trace(
    raw: DataFrame, deduped: DataFrame, orders: DataFrame, customers: DataFrame, user: str | None = None
) -> DataFrame:
    """Rows, distinct order ids and dollar gross of one customer per layer."""
    target = F.lit(user) if user is not None else busiest_customer(raw)

    def layer(df: DataFrame, name: str, gross: Column, fx: Column) -> DataFrame:
        return df.where(trim_ws(F.col(USER)) == target).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(ORDER).alias("distinct_orders"),
            F.sum(gross * fx).alias("gross_bookings_usd"),
        ).select(F.lit(name).alias("layer"), "rows", "distinct_orders", "gross_bookings_usd")

    raw_part = layer(raw, "raw", safe_double(GROSS), safe_double(FX))
    dedup_part = layer(deduped, "deduped", F.col(GROSS), F.col(FX))
    orders_part = layer(orders, "orders", F.col(GROSS), F.col(FX))
    model_part = customers.where(F.col(USER) == target).select(
        F.lit("master_customer").alias("layer"),
        F.lit(1).cast("long").alias("rows"),
        F.col("total_orders").alias("distinct_orders"),
        "gross_bookings_usd",
    )
    return raw_part.unionByName(dedup_part).unionByName(orders_part).unionByName(model_part)


def reconcile_customers(orders: DataFrame, customers: DataFrame, cents: int = 1) -> DataFrame:
    """Customers whose line count differs between orders and the customer model,
    whose dollar gross differs by more than ``cents``, or who exist on one side only."""
    from_orders = (
        orders.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            F.count(F.lit(1)).alias("orders_rows"),
            F.round(F.sum(F.col(GROSS) * F.col(FX)), 2).alias("orders_gross_usd"),
            F.lit(True).alias("_in_orders"),
        )
    )
    from_model = customers.select(
        USER,
        F.col("total_orders").alias("customer_total_orders"),
        F.col("gross_bookings_usd").alias("customer_gross_usd"),
        F.lit(True).alias("_in_model"),
    )
    both = from_orders.join(from_model, USER, "full_outer")
    og, cg = F.col("orders_gross_usd"), F.col("customer_gross_usd")
    issue = (
        F.when(F.col("_in_model").isNull(), F.lit("missing_in_customers"))
        .when(F.col("_in_orders").isNull(), F.lit("missing_in_orders"))
        .when(F.col("orders_rows") != F.col("customer_total_orders"), F.lit("count_mismatch"))
        .when(
            (og.isNull() != cg.isNull()) | F.coalesce(F.round(F.abs(og - cg) * 100) > cents, F.lit(False)),
            F.lit("total_mismatch"),
        )
    )
    return both.select(
        USER,
        issue.alias("issue"),
        "orders_rows",
        "orders_gross_usd",
        "customer_total_orders",
        "customer_gross_usd",
    ).where(F.col("issue").isNotNull())
