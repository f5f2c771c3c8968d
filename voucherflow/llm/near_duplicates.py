"""Near-duplicate documents by an exact join on the Jaccard similarity of
their word shingles.

Candidates come from MinHash signatures: the smallest shingles of a set under
four random orders make one signature, and each set has 48. Two sets at the
threshold of similarity lack a common signature with a chance of one in 10^11,
more similar ones even less often, whatever their size. Only sets with a common
signature are compared, and always by their whole shingle sets.

Inside the group of a signature, sets are first compared with its smallest
document; only those that aren't similar to it, and aren't connected by other
links, are compared with the rest of the group. Documents with equal sets take
part once.

Texts are read where they are stored. What is shuffled are signatures, and the
shingle sets of documents that are compared.

Words are compared in lower case (A-Z only). A document of fewer than five
words has its whole sequence as one shingle; one without words has no
shingles and no links. A NULL text counts as empty. A row without ``doc_id``
is reported alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from voucherflow.llm.text import read_documents, text_of
from voucherflow.operators.components import components
from voucherflow.operators.joins import mark_candidates
from voucherflow.sources import materialize, working_tables

WORDS = 5
# Linked from a similarity of 80 / 100; two sets of sizes m and n then differ
# in at most (m + n) / 9 shingles.
SIMILAR = 80
# Sets at the threshold share a signature with a chance of 0.8 ** ORDERS, so all
# of them differ with one of (1 - 0.8 ** ORDERS) ** SIGNATURES.
ORDERS, SIGNATURES = 4, 48
SKETCH_WORDS = 8

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# Multiplying shingles by an odd number puts them into another order.
FACTORS = mix(np.arange(1, ORDERS * SIGNATURES + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Distinct shingle hashes of a text."""
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(WORDS, len(hashes))
    out = np.full(len(hashes) - width + 1, np.uint64(width))
    for i in range(width):
        out = (out + hashes[i : len(hashes) - width + 1 + i]) * MULTIPLIER
    return np.unique(mix(out))


def signatures(s: np.ndarray) -> np.ndarray:
    """The MinHash signatures of an array of distinct shingle hashes."""
    if not len(s):
        return s
    blocks = [(FACTORS[:, None] * s[start : start + 1024]).min(axis=1) for start in range(0, len(s), 1024)]
    out = np.arange(SIGNATURES, dtype=np.uint64)
    for least in np.minimum.reduce(blocks).reshape(ORDERS, SIGNATURES):
        out = mix(out * MULTIPLIER + least)
    return out


def content(s: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([mix(s).sum(dtype=np.uint64), mix(s + MULTIPLIER).sum(dtype=np.uint64)]).tobytes()


def sketch(s: np.ndarray) -> np.ndarray:
    """Parities of the shingles in each of 512 cells. The parities of two sets
    differ in at most as many cells as the sets differ in shingles."""
    bits = np.bincount((s % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def arrays(values: list[np.ndarray]) -> pa.Array:
    """A list column from arrays of 64-bit numbers."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def describe(texts: DataFrame) -> DataFrame:
    """Size, content, sketch and signatures of each text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = [shingles(text) for text in part.column(1).to_pylist()]
                columns = [pa.array(map(len, sets), pa.int64()), pa.array(map(content, sets), pa.binary())]
                columns += [arrays([sketch(s) for s in sets]), arrays([signatures(s) for s in sets])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n", "content", "sketch", "signatures"])

    return texts.mapInArrow(run, "doc_id long, n long, content binary, sketch array<long>, signatures array<long>")


def shingle_sets(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = arrays([shingles(text) for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["doc_id", "shingles"])

    return texts.mapInArrow(run, "doc_id long, shingles array<long>")


def similar_pairs(spark: SparkSession, store: Callable[[DataFrame], DataFrame], pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of stored pairs (a, b), those whose sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    with working_tables(spark, "shingle_sets") as keep:
        needed, _ = mark_candidates(texts, F.col("doc_id"), ids.select(F.xxhash64("doc_id").alias("_digest")))
        sets = keep(shingle_sets(needed))
        of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
        of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
        compared = pairs.join(of_a, "a").join(of_b, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
        similar = 100 * F.col("common") >= SIMILAR * (F.size("of_a") + F.size("of_b") - F.col("common"))
        return store(compared.where(similar).select("a", "b"))


def may_be_similar(n: str, m: str, sketch: str, other: str) -> F.Column:
    """A condition that all similar pairs meet, from sizes and sketches alone."""
    differing = sum((F.bit_count(F.get(sketch, i).bitwiseXOR(F.get(other, i))) for i in range(SKETCH_WORDS)), F.lit(0))
    return 9 * differing <= F.col(n) + F.col(m)


def signature_groups(spark: SparkSession, store: Callable[[DataFrame], DataFrame], texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three stored tables: size and sketch (doc_id, n, sketch) of every text but
    for copies; copies (doc_id, first) with the smallest document that has the same
    set; and (signature, doc_id, least) for signatures of more than one of the
    texts, with the smallest of their ids.
    """
    with working_tables(spark, "signatures") as keep:
        described = keep(describe(texts))
        # Texts without words have no links, not even with each other.
        worded = described.where("n > 0 AND doc_id IS NOT NULL").select("doc_id", "content")
        groups = worded.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        copies = store(worded.join(groups, "content").where("doc_id <> first").select("doc_id", "first"))
        single = described.join(copies, "doc_id", "left_anti")
        # Smallest and largest id of each signature, combined before the shuffle and
        # joined back, so that no task holds all members of a common one.
        members = single.where("doc_id IS NOT NULL").select("doc_id", F.explode("signatures").alias("signature"))
        ends = members.groupBy("signature").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        ends = keep(ends.where("least < most").drop("most"))
        shared = store(members.join(ends, "signature").select("signature", "doc_id", "least"))
        return store(single.select("doc_id", "n", "sketch")), copies, shared


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: documents with the
    same component are connected by links, and it is the smallest of their ids."""
    with working_tables(spark, "near_duplicates") as store:
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
        facts, copies, members = signature_groups(spark, store, texts)
        of_b = facts.toDF("b", "m", "other")

        stars = members.where("doc_id <> least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
        judged = stars.join(facts.withColumnRenamed("doc_id", "a"), "a").join(of_b, "b")
        stars = store(judged.select("a", "b", may_be_similar("n", "m", "sketch", "other").alias("possible")))
        linked = similar_pairs(spark, store, stars.where("possible").select("a", "b"), texts)
        joined = components(spark, linked)

        # What isn't similar to the first of its group can be to another member.
        apart = stars.select("a", "b").join(linked, ["a", "b"], "left_anti").toDF("doc_id", "least")
        known = joined.toDF("doc_id", "component")
        unresolved = members.join(apart, ["doc_id", "least"], "left_semi").select("signature").distinct()
        placed = members.join(unresolved, "signature", "left_semi").join(facts, "doc_id").join(known, "doc_id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
        rest = placed.join(apart, ["doc_id", "least"], "left_semi").select("signature", F.col("doc_id").alias("a"), "n", "sketch", "component")
        others = placed.where("doc_id <> least").select(
            F.col("signature").alias("in"), F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("other"), F.col("component").alias("of_b")
        )
        meets = (F.col("signature") == F.col("in")) & (F.col("a") != F.col("b")) & (F.col("component") != F.col("of_b"))
        pairs = rest.join(others, meets & may_be_similar("n", "m", "sketch", "other"))
        pairs = store(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        linked = linked.unionByName(similar_pairs(spark, store, pairs, texts))
        final = components(spark, linked).toDF("first", "component")

        sizes = facts.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("first"), F.col("n").alias("n_shingles"))
        every = facts.where("doc_id IS NOT NULL").select("doc_id", F.col("doc_id").alias("first")).distinct().unionByName(copies)
        every = every.join(sizes.distinct(), "first").join(final, "first", "left")
        found = every.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
        alone = facts.where("doc_id IS NULL").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
        return materialize(spark, found.unionByName(alone), "near_duplicates")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each component; all columns stay."""
    dropped = near_duplicates(spark, docs).where("doc_id <> component_id").select(F.col("doc_id").alias("__drop"))
    return docs.join(dropped.hint("merge"), docs["doc_id"] == F.col("__drop"), "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group it is linked with."""
    return near_duplicates(spark, read_documents(spark, data_dir))
