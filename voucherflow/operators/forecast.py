"""The chance that an active customer orders again within a year.

A logistic regression learns from the year before: how customers stood a year
before the run date, and who of them ordered since. So a forecast uses nothing
dated on or after its run date, and one for a past date can be judged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.schema import DATE, PROMO, STATUS, USER
from voucherflow.sources import working_tables

YEAR = 365
FEATURES = ["idle", "log_idle", "days", "tenure", "pace", "recent", "refunds", "promos"]


def standing(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """How each customer active in the year before ``as_of`` stood that day."""
    dated = orders.where(F.col(USER).isNotNull() & (F.col(DATE) < F.lit(as_of)))
    ago = F.datediff(F.lit(as_of), F.col(DATE))
    # A day's lines count as one order; counts of days can't be pushed up by one large checkout.
    days = dated.groupBy(USER, DATE).agg(
        F.max((F.col(STATUS) == "refunded").cast("int")).alias("refunded"), F.max(F.col(PROMO).isNotNull().cast("int")).alias("promo")
    )
    known = days.groupBy(USER).agg(
        F.min(ago).alias("idle"),
        F.max(ago).alias("tenure"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(ago <= YEAR).alias("n_recent"),
        F.coalesce(F.avg("refunded"), F.lit(0.0)).alias("refunds"),
        F.avg("promo").alias("promos"),
    )
    active = known.where(F.col("idle") <= YEAR)
    return active.select(
        USER,
        (F.col("idle") / YEAR).alias("idle"),
        F.log1p("idle").alias("log_idle"),
        F.log("n").alias("days"),
        F.log1p("tenure").alias("tenure"),
        # Idle time against the customer's usual time between orders.
        F.log1p(F.col("idle") * F.col("n") / (F.col("tenure") + 30)).alias("pace"),
        F.log1p("n_recent").alias("recent"),
        "refunds",
        "promos",
    )


def returned(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers with an order within the year that starts with ``as_of``."""
    year = (F.col(DATE) >= F.lit(as_of)) & (F.col(DATE) < F.lit(as_of + dt.timedelta(YEAR)))
    return orders.where(year & F.col(USER).isNotNull()).select(F.col(USER).alias("_back")).distinct()


def with_outcome(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``returned``, 1 or 0."""
    back = returned(orders, as_of)
    return customers.join(back, F.col(USER) == F.col("_back"), "left").withColumn("returned", F.col("_back").isNotNull().cast("double")).drop("_back")


def return_forecast(orders: DataFrame, as_of: str) -> DataFrame:
    """(as_of, user_uuid, return_probability) for each active customer.

    Without a year of history to learn from, or if then all or none returned, the
    share who returned counts for everyone, with one more of each outcome.
    """
    day = dt.date.fromisoformat(as_of)
    earlier = day - dt.timedelta(YEAR)
    now = standing(orders, day)
    vectors, model = VectorAssembler(inputCols=FEATURES, outputCol="features"), None
    # Learning reads its customers several times, so they are stored.
    with working_tables(orders.sparkSession, "return_forecast") as store:
        past = store(with_outcome(standing(orders, earlier), orders, earlier))
        seen, back = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
        if 0 < back < seen:
            model = LogisticRegression(labelCol="returned", regParam=1e-3, maxIter=50).fit(vectors.transform(past))
    if model:
        scored = model.transform(vectors.transform(now)).withColumn("return_probability", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("return_probability", F.lit((back + 1) / (seen + 2)))
    return scored.select(F.lit(day).alias("as_of"), USER, "return_probability")


def forecast_errors(spark: SparkSession, orders: DataFrame, scores: DataFrame, as_of: str) -> DataFrame:
    """How a past forecast did, in one row: its mean squared error beside that of
    forecasting the true share for everyone, and how often a customer who returned
    scores above one who didn't, beside the same for ranking by idle days."""
    day = dt.date.fromisoformat(as_of)
    idle = standing(orders, day).select(F.col(USER).alias("_u"), (-F.col("idle")).alias("recency"))
    with working_tables(spark, "return_forecast") as store:
        judged = with_outcome(scores.join(idle, F.col(USER) == F.col("_u")), orders, day)
        judged = store(judged.select("return_probability", "recency", "returned"))
        n, share, error = judged.agg(F.count(F.lit(1)), F.avg("returned"), F.avg(F.pow(F.col("returned") - F.col("return_probability"), 2))).first()
        ranked = lambda column: BinaryClassificationEvaluator(labelCol="returned", rawPredictionCol=column, numBins=0).evaluate(judged) if n and 0 < share < 1 else None
        row = (day, n, error, share * (1 - share) if n else None, ranked("return_probability"), ranked("recency"))
    return spark.createDataFrame([row], "as_of date, customers long, squared_error double, squared_error_of_share double, ranked_right double, ranked_right_by_recency double")
