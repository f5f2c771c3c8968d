"""How quality filters interact: what each removes in every order of filters.

A document that fails some filters survives exactly the sets of filters that
hold none of them. These sets are the bits of one 32-bit word per document, so
adding up the words bit by bit tells how many documents survive each set of
filters, and with that what every filter removes at every step of every order.
Words are added with carry-save adders: three words of one weight become a
word of that weight and a word of carries of twice the weight.

A NULL text counts as empty, a NULL source as the empty name. A document whose
id repeats is no copy of its own rows; one without id is never a copy. Of
repeated or contradicting labels, a label of 1 counts. An empty table gives an
empty report; further columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherflow.llm.text import read_documents, text_of, words
from voucherflow.sources import materialize

# A word has a bit for each set of filters.
MOST_FILTERS = 5
SETS = 1 << MOST_FILTERS
LABELS = ("any", "good", "toxic")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters that look at one text alone, each as the condition to fail it."""
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


COPY = "E"


def with_copies(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Replace ``digest`` by ``copy``: whether a smaller ``doc_id`` has the same digest.

    The first id of each digest is joined back by digest and id together, so a
    text that very many documents share is spread like any other.
    """
    rows = materialize(spark, rows, "filter_audit")
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["digest", "doc_id"], "left").withColumn("copy", copy).drop("digest", "is_first")


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word of filter sets survived."""
    sets = np.arange(SETS)
    survives = (sets[:, None] & sets) == 0
    return (survives.astype(np.uint64) << sets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def bit_counts(group: np.ndarray, words: np.ndarray, groups: int) -> np.ndarray:
    """How many words of each group have each bit set, as a groups x bits table."""
    totals, weight = np.zeros((groups, SETS), np.int64), 0
    while len(words):
        order = np.argsort(group, kind="stable")
        group, words = group[order], words[order]
        carried = []
        while (sizes := np.bincount(group, minlength=groups)).max() > 1:
            # Groups are filled up with zeros to whole triples.
            triples = -(-sizes // 3)
            shift = 3 * (np.cumsum(triples) - triples) - (np.cumsum(sizes) - sizes)
            slots = np.zeros(3 * triples.sum(), np.uint32)
            slots[np.arange(len(words)) + shift[group]] = words
            x, y, z = slots.reshape(-1, 3).T
            group = np.repeat(np.arange(groups), triples)
            words = x ^ y ^ z
            carry = (x & y) | (z & (x ^ y))
            carried.append((group[carry != 0], carry[carry != 0]))
        totals[group] += ((words[:, None] >> np.arange(SETS, dtype=np.uint32)) & 1).astype(np.int64) << weight
        group, words = map(np.concatenate, zip(*carried)) if carried else (group[:0], words[:0])
        weight += 1
    return totals


def survivors(rows: DataFrame) -> DataFrame:
    """Per part, how many documents survive each set of filters.

    ``rows`` has ``part``, ``failed`` (a bit per failed filter), ``good`` and
    ``toxic``. The array ``counts`` holds all documents' counts by filter set,
    then those of good, then those of toxic documents.
    """
    table = survival_words()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            part = parts.indices.to_numpy()
            word = table[batch.column(1).to_numpy()]
            good, toxic = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            group = np.concatenate([part * len(LABELS), part[good] * len(LABELS) + 1, part[toxic] * len(LABELS) + 2])
            counts = bit_counts(group, np.concatenate([word, word[good], word[toxic]]), len(parts.dictionary) * len(LABELS))
            width = len(LABELS) * SETS
            ends = pa.array(np.arange(len(parts.dictionary) + 1) * width, pa.int32())
            yield pa.RecordBatch.from_arrays([parts.dictionary, pa.ListArray.from_arrays(ends, counts.ravel())], names=["part", "counts"])

    counted = rows.select("part", "failed", "good", "toxic").mapInArrow(run, "part string, counts array<long>")
    sums = ", ".join(f"sum(counts[{i}])" for i in range(len(LABELS) * SETS))
    return counted.groupBy("part").agg(F.expr(f"array({sums})").alias("counts"))


def order_steps(filters: Sequence[str]) -> Column:
    """Every step of every order of the filters, as an array: the filter and the
    sets of filters applied before and after it."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": step, "bit": i, "before": before, "after": after})
            before = after
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int, after int>>")


def interactions(survivors: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of each order, from :func:`survivors`."""
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters fit a word")
    every = (1 << len(filters)) - 1
    steps = survivors.select("part", "counts", F.explode(order_steps(filters)).alias("at")).select("part", "counts", "at.*")
    left = lambda of, label="any": F.get("counts", of + LABELS.index(label) * SETS)
    own = F.expr("shiftleft(1, bit)")
    lost = lambda label="any": left(F.col("before"), label) - left(F.col("after"), label)
    removed = steps.select(
        "part",
        "filter_order",
        "step",
        "bit",
        left(F.col("after")).alias("kept"),
        lost().alias("removed"),
        (left(F.lit(0)) - left(own) - lost()).alias("redundant"),
        (left(F.lit(every) - own) - left(F.lit(every))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
    )
    # Every order has each filter once.
    return removed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Report on the text filters and the filter for copies, per source of ``docs``."""
    split = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text_of(docs).alias("text"))
    split = split.withColumn("words", words(F.col("text")))
    failures = text_failures(F.col("text"), F.col("words"))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = split.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    is_one = lambda column: F.coalesce(F.max(F.col(column) == 1), F.lit(False)).alias(column)
    known = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    marked = with_copies(spark, rows).join(known, "doc_id", "left").select(
        "part",
        (F.col("failed") + F.when(F.col("copy"), 1 << len(failures)).otherwise(0)).alias("failed"),
        F.coalesce("quality", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    return interactions(survivors(marked), [*failures, COPY])


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents, per source and order of filters."""
    return audit(spark, read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
