"""Readers for the small reference tables: city lookup and column notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CITY_COUNTRY_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), True), T.StructField("country", T.StringType(), True)]
)

COLUMN_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)


def read_city_country(spark: SparkSession, path: str) -> DataFrame:
    """City-name to country-code lookup, as stored (it may repeat or be ambiguous)."""
    return spark.read.schema(CITY_COUNTRY_SCHEMA).parquet(path)


def read_column_notes(spark: SparkSession, path: str) -> DataFrame:
    """Table and column descriptions with their update times."""
    return spark.read.parquet(path).select(*[f.name for f in COLUMN_NOTES_SCHEMA.fields])
