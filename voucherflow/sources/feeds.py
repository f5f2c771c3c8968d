"""Reading raw order feeds with a fixed text schema and tagging their lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherflow.schema import FEED_COLUMNS, FEED_SCHEMA, HISTORICAL, RECENT, SOURCE


class FeedSchemaError(ValueError):
    """A feed's columns differ from the fixed 15-column text layout."""


def _check_columns(schema: T.StructType, path: str) -> None:
    names = [f.name for f in schema.fields]
    if names != FEED_COLUMNS:
        raise FeedSchemaError(f"feed {path!r} has columns {names}, expected {FEED_COLUMNS}")
    not_text = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if not_text:
        raise FeedSchemaError(f"feed {path!r} has non-text columns {not_text}")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw feed as 15 nullable text columns, without type inference.

    ``fmt`` is ``parquet``, ``csv`` (with a header row) or ``table`` (a catalog
    table name). A feed whose column names or order differ is refused.
    """
    if fmt == "csv":
        # enforceSchema=False makes Spark check the header against the schema.
        return (
            spark.read.schema(FEED_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    if fmt == "parquet":
        _check_columns(spark.read.parquet(path).schema, path)
        return spark.read.schema(FEED_SCHEMA).parquet(path)
    if fmt == "table":
        df = spark.table(path)
        _check_columns(df.schema, path)
        return df
    raise ValueError(f"unknown feed format {fmt!r}")


def union_sources(feeds: dict[str, DataFrame]) -> DataFrame:
    """Concatenate feeds unchanged, keeping repeats, and tag each row's source."""
    tagged = [df.select(*FEED_COLUMNS, F.lit(tag).alias(SOURCE)) for tag, df in feeds.items()]
    return reduce(DataFrame.unionByName, tagged)


def raw_union(historical: DataFrame, recent: DataFrame) -> DataFrame:
    """Union the historical and recent feeds with their lineage tags."""
    return union_sources({HISTORICAL: historical, RECENT: recent})
