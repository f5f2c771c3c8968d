"""Connected components of links, for ids of any type that can be ordered.

Links are rewritten until every node points at the smallest node it can
reach. A large-star round hangs each node's larger neighbours on its smallest
one, a small-star round does so with the others; both keep components intact
and the number of rounds grows with the logarithm of the longest chain. No
node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.sources import materialize, working_tables


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def small_star(links: DataFrame) -> DataFrame:
    """Each link leads from the larger to the smaller node."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(least.select("a", F.col("least").alias("b")))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """From links (a, b): (a, b) with b the smallest id that a is connected to, for
    every a that isn't the smallest itself. NULL ids link nothing."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    with working_tables(spark, "components") as store:
        pairs, state = store(pairs), None
        while True:
            now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == state or not now[0]:
                return materialize(spark, pairs, "components")
            state = now
            pairs = store(small_star(large_star(pairs).distinct()).distinct())
