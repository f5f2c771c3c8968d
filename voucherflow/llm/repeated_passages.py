"""Remove passages that repeat an earlier document word for word.

A window of 50 words is repeated when its words also occur in a document with
a smaller id. Texts are cut into overlapping segments at anchors: the anchor of
a window is the smallest hash of the short word groups inside it, so equal
windows have equal anchors, and a segment is a run of windows with one anchor.
Segments whose anchor several documents have are sent to shards by anchor.
Each shard builds a compressed index over its distinct segments, streams them
through it by backward search, and reports for every window of 50 words the
smallest document that has it. A passage that many documents embed in different
surroundings gives one anchor very many segments; their windows are instead
spread by a hash of their own 50 words, under which equal windows still meet.

A NULL text has no words. A row without ``doc_id`` is reported unchanged and
repeats nothing; rows that repeat an id are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from voucherflow.llm.fm_index import FMIndex
from voucherflow.llm.near_duplicates import MULTIPLIER, mix
from voucherflow.llm.text import read_documents, text_of
from voucherflow.sources import materialize, working_tables

WINDOW = 50
ANCHOR = 8
# Words of the segments that one shard indexes, on average. An anchor with more
# than a quarter of that is crowded.
SHARD_WORDS = 500_000


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def group_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` words in a row."""
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = (out + words[i : len(words) - width + 1 + i]) * MULTIPLIER
    return mix(out)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def segments(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each segment."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding_least(group_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[first], first, np.diff(np.r_[first, len(least)])


def find_segments(texts: DataFrame) -> DataFrame:
    """Slim rows: where each segment lies, its anchor and a digest of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, of = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                words = word_hashes(text)
                anchor, first, windows = segments(words)
                # Sums of mixed hashes up to a word give the digest of any range;
                # powers of an odd number tell the order of words.
                power = np.cumprod(np.r_[np.uint64(1), np.full(len(words), MULTIPLIER)])
                sums = np.r_[np.uint64(0), np.cumsum(words * power[:-1], dtype=np.uint64)]
                last = first + windows + WINDOW - 1
                inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
                back = np.cumprod(np.r_[np.uint64(1), np.full(len(words), inverse)])
                digest = mix((sums[last] - sums[first]) * back[first] + windows.astype(np.uint64))
                found.append((anchor.view(np.int64), digest.view(np.int64), first, windows))
                of.append(np.full(len(first), i))
            columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(4)]
            ids = batch.column(0).take(pa.array(np.concatenate(of) if of else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "anchor", "digest", "first", "windows"])

    return texts.mapInArrow(run, "doc_id long, anchor long, digest long, first long, windows long")


def segment_words(texts: DataFrame) -> DataFrame:
    """Word hashes of the ``segments`` listed with each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for owner, text, listed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = word_hashes(text)
                for s in listed:
                    rows.append((s["anchor"], s["digest"], owner, words[s["first"] : s["first"] + s["windows"] + WINDOW - 1].tobytes()))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "digest", "owner", "words"])

    return texts.mapInArrow(run, "anchor long, digest long, owner long, words binary")


def whole_windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of segments in a row: its segment, its place there, and
    whether a window begins at it."""
    of = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(of)) - (np.cumsum(lengths) - lengths)[of]
    return of, place, place <= lengths[of] - WINDOW


def earliest_owners(shard: pa.Table) -> pa.Table:
    """For runs of windows in each segment of a shard, the smallest document that has them."""
    words = [np.frombuffer(w, np.uint64) for w in shard.column("words").to_pylist()]
    lengths, flat = np.array([len(w) for w in words], np.int64), np.concatenate(words)
    index = FMIndex(flat, lengths, shard.column("owner").to_numpy(), WINDOW)
    least = index.matches(flat, lengths)
    of, place, whole = whole_windows(lengths)
    of, place, least = of[whole], place[whole], least[whole]
    first = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (least[1:] != least[:-1])])
    take = pa.array(of[first])
    return pa.table(
        {
            "anchor": shard.column("anchor").take(take),
            "digest": shard.column("digest").take(take),
            "owner": least[first],
            "skip": place[first],
            "run": np.diff(np.r_[first, len(of)]),
        }
    )


def window_hashes(words: DataFrame) -> DataFrame:
    """Every window of the segments, with a hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            segment = [np.frombuffer(w, np.uint64) for w in batch.column(3).to_pylist()]
            of, place, whole = whole_windows(np.array([len(w) for w in segment], np.int64))
            begins = np.flatnonzero(whole)
            hashes = group_hashes(np.concatenate(segment), WINDOW)[begins].view(np.int64)
            owners = [batch.column(k).take(pa.array(of[begins])) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*owners, pa.array(place[begins]), pa.array(hashes)], names=["anchor", "digest", "owner", "skip", "window"])

    slim = words.select("anchor", "digest", "owner", "words")
    return slim.mapInArrow(run, "anchor long, digest long, owner long, skip long, window long")


def owners_by_window(words: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """As ``earliest_owners``, for segments of crowded anchors: no step needs
    all segments of an anchor in one place."""
    windows = store(window_hashes(words))
    shared = windows.groupBy("anchor", "window").agg(F.min("owner").alias("least"), F.count(F.lit(1)).alias("n"))
    shared = store(shared.where("n > 1").drop("n"))
    owned = windows.join(shared, ["anchor", "window"], "left").withColumn("owner", F.coalesce("least", "owner"))
    # Windows in a row with one owner have the same difference of place and rank.
    rank = F.row_number().over(Window.partitionBy("anchor", "digest", "owner").orderBy("skip"))
    runs = owned.withColumn("run_of", F.col("skip") - rank).groupBy("anchor", "digest", "owner", "run_of")
    return runs.agg(F.min("skip").alias("skip"), F.count(F.lit(1)).alias("run")).drop("run_of")


def repeated_ranges(store: Callable[[DataFrame], DataFrame], texts: DataFrame) -> DataFrame:
    """(doc_id, first word, end) of repeated passages; ranges can overlap."""
    found = store(find_segments(texts.where("doc_id IS NOT NULL")))
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("anchor")
    found = store(found.join(shared, "anchor", "left_semi"))
    # Equal segments are indexed once, for the first document that has them.
    place = F.struct("doc_id", "first", "windows")
    distinct = found.groupBy("anchor", "digest").agg(F.min(place).alias("place"))
    distinct = distinct.select("place.doc_id", F.struct("anchor", "digest", "place.first", "place.windows").alias("segment"))
    total = found.agg(F.count(F.lit(1)), F.sum(F.col("windows") + WINDOW)).first()
    shards = int((total[1] or 0) // SHARD_WORDS) + 1
    listed = distinct.groupBy("doc_id").agg(F.collect_list("segment").alias("segments"))
    words = store(segment_words(texts.join(listed.hint("merge"), "doc_id").select("doc_id", "text", "segments")))
    size = F.sum(F.length("words")) / 8
    crowded = store(words.groupBy("anchor").agg(size.alias("n")).where(F.col("n") > SHARD_WORDS // 4).select("anchor"))
    split = not crowded.isEmpty()
    indexed = words.join(crowded, "anchor", "left_anti") if split else words
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    runs = indexed.groupBy(shard).applyInArrow(earliest_owners, "anchor long, digest long, owner long, skip long, run long")
    if split:
        runs = runs.unionByName(owners_by_window(words.join(crowded, "anchor", "left_semi"), store))
    runs = store(runs)
    repeated = found.join(runs, ["anchor", "digest"]).where("owner < doc_id")
    begin = F.col("first") + F.col("skip")
    return repeated.select("doc_id", begin.alias("begin"), (begin + F.col("run") + WINDOW - 1).alias("end"))


def without_repeats(texts: DataFrame) -> DataFrame:
    """Remove the ``ranges`` of words from each text; words stay apart by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.encode("utf-8", "replace").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for r in ranges or ():
                    edges[r["begin"]] += 1
                    edges[r["end"]] -= 1
                stays = np.cumsum(edges[:-1]) == 0
                total.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if stays.all() else [w for w, s in zip(words, stays.tolist(), strict=True) if s]))
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's text without repeated passages, and its word counts."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    with working_tables(spark, "repeated_passages") as store:
        ranges = repeated_ranges(store, texts).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
        ranges = materialize(spark, ranges, "repeated_passages")
    return without_repeats(texts.join(ranges.hint("merge"), "doc_id", "left").select("doc_id", "text", "ranges"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    clean = remove_repeated_passages(spark, read_documents(spark, data_dir))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
