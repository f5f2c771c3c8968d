"""Exact de-duplication that keeps very frequent texts out of the shuffle.

A Misra-Gries sketch finds the digests that many rows share. Their winning
rows are determined by a partial aggregate and broadcast, so the copies are
labelled where they are read. All other digests are grouped by an ordinary
shuffle, in which no group is large.

Texts are equal when they are identical without ASCII white space. Of equal
texts the longest original stays, then the smallest ``doc_id``. A NULL text
counts as empty. A row without ``doc_id`` loses against one that has it, and
of rows that repeat in every column one stays. An empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherflow.llm.text import SPACE, read_documents, text_of
from voucherflow.sources import materialize, working_tables

# The sketch is split by digest into SKETCHES parts, each of which reports at
# most FREQUENT digests, so SKETCHES * FREQUENT bounds the rows broadcast.
SKETCHES = 64
FREQUENT = 32
TRACKED = 1024
# Groups of up to this many rows are left to the shuffle.
LIGHT_GROUP = 32


def digests(docs: DataFrame, row: F.Column) -> DataFrame:
    """One slim row per document: its digest and what decides who stays."""
    text = text_of(docs)
    return docs.select(
        row.alias("row"),
        docs["doc_id"].alias("doc_id"),
        F.sha2(F.regexp_replace(text, SPACE + "+", ""), 256).alias("digest"),
        F.struct(
            (-F.length(text)).alias("shortness"),
            docs["doc_id"].isNull().alias("no_id"),
            docs["doc_id"].alias("doc_id"),
            row.alias("row"),
        ).alias("rank"),
    )


def frequent_digests(rows: DataFrame) -> DataFrame:
    """Hashes of digests that may have many rows; at most SKETCHES * FREQUENT."""
    key = F.xxhash64("digest")
    return (
        rows.select(key.alias("key"))
        .groupBy(F.pmod("key", F.lit(SKETCHES)).alias("part"))
        .agg(F.expr(f"approx_top_k(key, {FREQUENT}, {TRACKED})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where(F.col("top.count") > LIGHT_GROUP)
        .select(F.col("top.item").alias("key"))
    )


def copy_groups(rows: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to the rows of :func:`digests`.

    ``rows`` is read several times, so it should be a stored table.
    """
    frequent = F.broadcast(frequent_digests(rows))
    winners = (
        rows.join(frequent, F.xxhash64(rows["digest"]) == frequent["key"], "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    marked = rows.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    light = (
        marked.where("group_size IS NULL")
        .withColumn("best", F.min("rank").over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return (
        marked.where("group_size IS NOT NULL")
        .unionByName(light)
        .select(
            "row",
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("best.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def with_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``__row``, which names each row by its place in the table's files. A table
    that doesn't come from files is stored first.

    Where a join or a generator has repeated rows since ``docs`` was read, store it
    before, as the repeats would share a place.
    """
    try:
        file = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(spark, docs, "exact_dedup")
        file = docs.metadataColumn("_metadata")
    path, seed = file["file_path"], F.lit(1)
    return docs.withColumn("__row", F.struct(F.xxhash64(path).alias("file"), F.xxhash64(seed, path).alias("file2"), file["row_index"].alias("index")))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    placed = with_places(spark, docs)
    with working_tables(spark, "exact_dedup") as store:
        rows = store(digests(placed, placed["__row"]))
        copies = copy_groups(rows).where(~F.col("kept")).select(F.col("row").alias("__row"))
        copies = materialize(spark, copies, "exact_dedup")
    return placed.join(copies.hint("merge"), "__row", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    docs = read_documents(spark, data_dir)
    rows = materialize(spark, digests(docs, F.monotonically_increasing_id()), "exact_dedup")
    return copy_groups(rows).drop("row")
