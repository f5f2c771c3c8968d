"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(docs["text"], F.lit(""))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body
    uses it. The optimiser would otherwise be free to repeat the expression
    inside a lambda for every element."""
    return F.transform(F.array(value), body)[0]


def uniform(*key: Column) -> Column:
    """A repeatable uniform number in [0, 1) for a key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") / F.lit(float(1 << 53))


def most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the greatest ``column``, at most ``limit`` of them.

    Rows are first counted by the size of their count, a few hundred groups at
    most, so that no task sorts or sends more than what is kept. Rows of the
    least size are kept all or not at all.
    """
    size = F.floor(4 * F.log2(column))
    kept, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        kept += row["count"]
        if kept > limit:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)
