"""Join helpers that keep what is sent to every task bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000

# Size of the filter that every task gets in `mark_candidates`, about 35 MB when full.
FILTER_BITS = 1 << 26


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join when it holds at most ``max_rows`` rows.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows), so
    it stays cheap even when the side turns out to be large. Beyond the limit
    the join falls back to a shuffle, where adaptive execution can still
    choose a broadcast at run time or split skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def mark_candidates(rows: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be among some keys, and those whose
    key certainly isn't. ``wanted`` has the 64-bit hashes of these keys as ``_digest``.

    The hashes are marked in a filter of fixed size, so rows are told apart where
    they are, and only the candidates need a shuffle for an exact join. The more
    keys there are, the more other rows are candidates by chance.
    """
    place = f"pmod(_digest, {FILTER_BITS}L)"
    bit = f"cast({place} % 64 AS int)"
    marks = wanted.groupBy(F.expr(f"{place} div 64").alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    marked = rows.withColumn("_digest", F.xxhash64(key)).join(F.broadcast(marks), F.expr(f"{place} div 64 = _word"), "left")
    candidate = F.expr(f"coalesce(getbit(_bits, {bit}), 0) = 1")
    return marked.where(candidate).select(*rows.columns), marked.where(~candidate).select(*rows.columns)
