"""Align the tokens of two tokenizers over the same text.

Byte offsets where tokens of both tokenizers end cut a text into groups, and
the two tokens that end a group are linked. In most groups each tokenizer has
one token, and both spell the same bytes. Those links follow from the first
tokenizer's id alone by a table made once, so they are counted in a vector as
long as its vocabulary. Only links of other groups are counted as pairs by a
shuffle. The two kinds never meet in one pair, as the last tokens of any other
group differ in length.

A text has no tokens if it is NULL or empty, or if either tokenizer's tokens
don't spell it exactly, as when a character is changed. Rows that repeat are
aligned and counted each. An empty table gives an empty result; columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voucherflow.llm.chunks import ChunkTable
from voucherflow.llm.packing import APART, PATTERN, byte_ranks
from voucherflow.llm.piece_encoding import SPACE
from voucherflow.llm.text import most_frequent, read_documents, text_of
from voucherflow.sources import materialize

# Counts of at most this many pairs, the most frequent, go to every worker.
COMMON_PAIRS = 100_000
# Aligned chunks are larger than encoded ones.
KEPT_CHUNKS = 250_000
ROWS = 1000

ALIGNED = "doc_id {id}, place long, n_a long, n_b long, n_groups long, groups string, same binary, others binary"


class TokenizerPair:
    """A byte-level BPE tokenizer A and a piece tokenizer B, with their tokens' bytes."""

    def __init__(self, a: str, b: str):
        from sentencepiece import SentencePieceProcessor

        tokenizer = Tokenizer.from_file(a)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        ranks = byte_ranks({token: i for token, i in tokenizer.get_vocab().items() if token not in special})
        self.encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.size_a = max(self.bytes_a) + 1

        self.model = SentencePieceProcessor(model_file=b)
        self.size_b = self.model.get_piece_size()
        name = self.model.id_to_piece
        fallback = {i: bytes([int(name(i)[3:5], 16)]) for i in range(self.size_b) if self.model.is_byte(i)}
        pieces = {i: name(i).replace(SPACE, " ").encode() for i in range(self.size_b) if i not in fallback}
        self.bytes_b = fallback | pieces
        spelled = {token: i for i, token in self.bytes_b.items()}
        # The token of B that spells the same bytes, or -1.
        self.same = np.full(self.size_a, -1)
        for i, token in self.bytes_a.items():
            self.same[i] = spelled.get(token, -1)
        self.same_of = self.same.tolist()
        self.id_type = np.min_scalar_type(self.size_a)
        self.pair_type = np.min_scalar_type(self.size_a * self.size_b)

    def align(self, parts: list[str]) -> Iterator[tuple | None]:
        """For each part, with a space before it: numbers of tokens and groups, the
        groups as text, and its links; None if a tokenizer doesn't spell it."""
        for part, b in zip(parts, self.model.encode(parts, num_threads=1), strict=True):
            text = f" {part}"
            a, spelled = self.encode_a(text), text.encode()
            of_a, of_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
            yield self.groups(a, b, of_a, of_b) if b"".join(of_a) == spelled == b"".join(of_b) else None

    def groups(self, a: list[int], b: list[int], of_a: list[bytes], of_b: list[bytes]) -> tuple:
        groups, same, others = [], [], []
        i = j = from_a = from_b = end_a = end_b = 0
        while i < len(a):
            end_a, i = end_a + len(of_a[i]), i + 1
            while end_b < end_a:
                end_b, j = end_b + len(of_b[j]), j + 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                if self.same_of[a[i - 1]] == b[j - 1]:
                    same.append(a[i - 1])
                else:
                    others.append(a[i - 1] * self.size_b + b[j - 1])
                from_a, from_b = i, j
        return len(a), len(b), len(groups), ";".join(groups), array(self.id_type.char, same).tobytes(), array(self.pair_type.char, others).tobytes()


def split_words(text: str) -> list[str]:
    """Split at single spaces between other characters, which no token spans."""
    if not text:
        return []
    parts = text.split(" ")
    # Equal when every blank is a single space or line break inside the text.
    return parts if len(text.split()) == len(parts) + text.count("\n") else APART.split(text)


@cache
def tokenizer_pair(a: str, b: str) -> TokenizerPair:
    return TokenizerPair(a, b)


@cache
def aligned_chunks(a: str, b: str) -> ChunkTable:
    return ChunkTable(split_words, tokenizer_pair(a, b).align, KEPT_CHUNKS)


def align(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Groups and links of each text under the tokenizers stored at ``a`` and ``b``.

    ``groups`` lists the ids of both tokenizers (``a1,a2|b1;a3|b2``). ``same``
    holds A's id of each link between equal tokens, ``others`` the numbers
    (A's id times B's vocabulary size, plus B's id) of the other links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = aligned_chunks(a, b)
        place = TaskContext.get().partitionId() << 33
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch, rows = whole.slice(start, ROWS), []
                for chunks in table.batch(batch.column(1).to_pylist()):
                    found = [table.results[c] for c in chunks]
                    if not found or None in found:
                        rows.append((0, 0, 0, "", b"", b""))
                        continue
                    n_a, n_b, n_groups, groups, same, others = zip(*found)
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(same), b"".join(others)))
                places = pa.array(range(place, place + len(rows)), pa.int64())
                place += len(rows)
                types = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * 2
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), places, *columns], names=["doc_id", "place", "n_a", "n_b", "n_groups", "groups", "same", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, ALIGNED.format(id=kind))


def equal_links(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often each of A's tokens is linked to the same token of B."""
    size, kind = pair.size_a, pair.id_type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["a", "links"])

    counted = aligned.select("same").mapInArrow(run, "a long, links long").groupBy("a").agg(F.sum("links").alias("links"))
    # At most one row per token of the vocabulary.
    rows, total = counted.toArrow(), np.zeros(size, np.int64)
    total[rows["a"].to_numpy()] = rows["links"].to_numpy()
    return total


def other_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """(pair, links) for links between different tokens."""
    kind = pair.pair_type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            pairs, links = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(links.astype(np.int64))], names=["pair", "links"])

    counted = aligned.select("others").mapInArrow(run, "pair long, links long")
    return counted.groupBy("pair").agg(F.sum("links").alias("links"))


def common_pairs(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, at most COMMON_PAIRS, in order, with their counts."""
    rows = most_frequent(pairs, "links", COMMON_PAIRS).toArrow().sort_by("pair")
    return rows["pair"].to_numpy(), rows["links"].to_numpy()


def rate_links(spark: SparkSession, aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Per row of stored ``aligned``: ``count_sum``, the sum of its links' counts over
    all texts, and ``n_best``, how many links have the highest count of their B token."""
    equal = equal_links(aligned, pair)
    pairs = materialize(spark, other_links(aligned, pair), "token_alignment")
    best = np.zeros(pair.size_b, np.int64)
    linked = np.flatnonzero(equal)
    best[pair.same[linked]] = equal[linked]
    # At most one row per token of B's vocabulary.
    most = pairs.groupBy((F.col("pair") % pair.size_b).alias("b")).agg(F.max("links").alias("links")).toArrow()
    of_b = most["b"].to_numpy()
    best[of_b] = np.maximum(best[of_b], most["links"].to_numpy())
    common, counts = common_pairs(pairs)
    equal_is_best = (equal == best[pair.same]) & (pair.same >= 0)
    common_is_best = counts == best[common % pair.size_b]
    id_type, pair_type = pair.id_type, pair.pair_type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, bests, rare = [], [], []
            for same, others in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                same, others = np.frombuffer(same, id_type), np.frombuffer(others, pair_type).astype(np.int64)
                at = np.searchsorted(common, others)
                known = np.zeros(len(others), bool)
                inside = at < len(common)
                known[inside] = common[at[inside]] == others[inside]
                at = at[known]
                sums.append(int(equal[same].sum() + counts[at].sum()))
                bests.append(int(equal_is_best[same].sum() + common_is_best[at].sum()))
                rare.append(others[~known].tolist())
            columns = [batch.column(0), pa.array(sums, pa.int64()), pa.array(bests, pa.int64()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "count_sum", "n_best", "rare"])

    rated = aligned.select("place", "same", "others").mapInArrow(run, "place long, count_sum long, n_best long, rare array<long>")
    rated = materialize(spark, rated, "token_alignment")
    top = spark.createDataFrame(pa.table({"b": np.arange(pair.size_b), "most": best}))
    # What is left has no frequent pair, so no key holds many rows.
    rare = rated.select("place", F.explode("rare").alias("pair")).join(pairs, "pair")
    rare = rare.join(F.broadcast(top), F.col("pair") % pair.size_b == F.col("b"))
    rare = rare.groupBy("place").agg(F.sum("links").alias("more"), F.count_if(F.col("links") == F.col("most")).alias("more_best"))
    more = lambda column, by: (F.col(column) + F.coalesce(by, F.lit(0))).alias(column)
    return rated.join(rare, "place", "left").select("place", more("n_best", "more_best"), more("count_sum", "more"))


def aligned_documents(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    a = a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b = b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align(read_documents(spark, data_dir), a, b).withColumn("groups_sha256", digest).drop("groups")
    aligned = materialize(spark, aligned, "token_alignment")
    rated = rate_links(spark, aligned, tokenizer_pair(a, b))
    # The tokens that end a group are its only link.
    counts = aligned.select("place", "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256")
    return counts.join(rated, "place").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
