"""Pack token streams into fixed-length sequences with a steady source mix.

Documents wait in one queue per source. A deficit round-robin serves the
source that is furthest behind its share of all tokens, a piece at a time,
until a sequence is full; what a source is owed carries over to the next
sequence. Parts are packed in parallel: what each one starts with is owed
follows from the token counts of the parts before it. Documents are spread over
the parts at random, so that each part has all sources in about their shares,
in whatever order the table is stored.

Every token lies in exactly one piece, and only the last sequence of a part
is shorter than the rest. A NULL text counts as empty and consists of the end
token alone; a NULL ``source`` is a source of its own; repeated rows are
packed each. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voucherflow.llm.chunks import ChunkTable
from voucherflow.llm.text import read_documents, text_of
from voucherflow.sources import materialize

LENGTH = 1024
# A source is served this many tokens at a time, or the rest of a document.
QUANTUM = 256
# Documents are packed together in parts of about this many tokens, on average.
PART_TOKENS = 4_000_000
END = 0

# How the tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that the tokenizer's pattern counts as white space.
BLANK = r"\t-\r \x85\xa0  -     　"

PIECES = (
    "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, ids binary"
)


APART = re.compile(f"(?<=[^{BLANK}]) (?=[^{BLANK}])")


def split_words(text: str) -> list[str]:
    """Split at single spaces between other characters, which no token spans.

    The first part is marked by a space in front, as no other part can begin
    with one; the others follow a space that was taken off.
    """
    parts = text.split(" ")
    # Equal when every blank is a single space or line break inside the text.
    if len(text.split()) != len(parts) + text.count("\n"):
        parts = APART.split(text)
    parts[0] = " " + parts[0]
    return parts


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token ids by bytes. Byte-level vocabularies write printable bytes as
    themselves and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


@cache
def byte_pairs(path: str) -> ChunkTable:
    """Token ids, as little-endian 32-bit integers, of the parts of a text."""
    tokenizer = Tokenizer.from_file(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ordinary = {token: i for token, i in tokenizer.get_vocab().items() if token not in special}
    # The same merges in a library that is faster on single words.
    fast = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=byte_ranks(ordinary), special_tokens={}).encode_ordinary

    def encode(parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            spelled = part[1:] if part[:1] == " " else " " + part
            if any(token in spelled for token in special):
                yield array("I", tokenizer.encode(spelled, add_special_tokens=False).ids).tobytes()
            else:
                yield array("I", fast(spelled)).tobytes()

    return ChunkTable(split_words, encode)


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its source, token ids (with the end token) and place in the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = byte_pairs(tokenizer)
        place = TaskContext.get().partitionId() << 33
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            ids = []
            for chunks in table.batch(batch.column(2).to_pylist()):
                ids.append(np.frombuffer(b"".join(map(table.results.__getitem__, chunks)) + end, "<u4"))
            counts = pa.array([len(x) for x in ids], pa.int64())
            # Two bytes an id where the ids allow it.
            packed = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else x.tobytes() for x in ids]
            places = pa.array(range(place, place + len(ids)), pa.int64())
            place += len(ids)
            columns = [batch.column(0), batch.column(1), places, counts, pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "source", "place", "tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", F.col("source").cast("string"), text_of(docs).alias("text"))
    return slim.mapInArrow(run, f"doc_id {kind}, source string, place long, tokens long, ids binary")


def spread(tokens: DataFrame) -> DataFrame:
    """Give each document a part by a hash of its place, which no two documents share."""
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    part = F.pmod(F.xxhash64("place"), F.lit(-(-total // PART_TOKENS) or 1))
    return tokens.select("doc_id", "source", part.alias("part"), "tokens", "ids")


def part_plan(tokens: DataFrame, length: int) -> DataFrame:
    """Per part and source: the source's share of all tokens, what it is owed
    when the part begins, and the part's first sequence number.

    The rows are counts: one for each part and source.
    """
    counts = tokens.groupBy("part", "source").agg(F.sum("tokens").alias("n"))
    earlier = lambda window: window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("part_n"))
    parts = parts.select(
        "part",
        F.sum("part_n").over(Window.partitionBy()).alias("all_n"),
        F.coalesce(F.sum("part_n").over(earlier(Window.partitionBy())), F.lit(0)).alias("earlier"),
        F.coalesce(F.sum(F.ceil(F.col("part_n") / length)).over(earlier(Window.partitionBy())), F.lit(0)).alias("first_sequence"),
    )
    source = Window.partitionBy("source")
    served = F.coalesce(F.sum("n").over(earlier(source)), F.lit(0))
    return (
        counts.select("part", "source", F.sum("n").over(source).alias("source_n"), served.alias("served"))
        .join(parts, "part")
        .withColumn("share", F.col("source_n") / F.col("all_n"))
        .select(F.col("part").alias("of_part"), F.col("source").alias("queue"), "share", (F.col("share") * F.col("earlier") - F.col("served")).alias("owed"), "first_sequence")
    )


def deal(queues: list[list[int]], tokens: list[int], share: np.ndarray, owed: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one part.

    ``queues`` has the documents of each source, ``owed`` what each source is
    owed at first.
    """
    owed = owed.copy()
    place, start = [0] * len(queues), [0] * len(queues)
    waiting = sum(map(len, queues))
    sequence = offset = 0
    while waiting:
        s = int(owed.argmax())
        doc = queues[s][place[s]]
        rest = tokens[doc] - start[s]
        n = min(rest, length - offset, QUANTUM if rest > QUANTUM else rest)
        yield doc, start[s], n, sequence, offset
        owed += share * n
        owed[s] -= n
        offset += n
        if offset == length:
            sequence, offset = sequence + 1, 0
        if n < rest:
            start[s] += n
            continue
        place[s], start[s], waiting = place[s] + 1, 0, waiting - 1
        if place[s] == len(queues[s]):
            owed[s] = -np.inf


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """One row per piece; ``ids`` holds its token ids as little-endian 32-bit integers."""
    tokens = spread(materialize(spark, tokenize(docs, tokenizer), "packing"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(docs: pa.Table, plan: pa.Table) -> pa.Table:
        names = plan.column("queue").to_pylist()
        index = {name: i for i, name in enumerate(names)}
        counts, packed, sources = (docs.column(c).to_pylist() for c in ("tokens", "ids", "source"))
        ids = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in zip(packed, counts, strict=True)]
        queues: list[list[int]] = [[] for _ in names]
        for i, source in enumerate(sources):
            queues[index[source]].append(i)
        first = plan.column("first_sequence")[0].as_py() if names else 0
        pieces = list(deal(queues, counts, plan.column("share").to_numpy(), plan.column("owed").to_numpy(), length))
        of, start, n, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        cut = [ids[d][s : s + k].astype("<u4").tobytes() for d, s, k, _, _ in pieces]
        return pa.table(
            {
                "doc_id": docs.column("doc_id").take(pa.array(of)),
                "start": start,
                "length": n,
                "ids_crc32": pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                "doc_tokens": docs.column("tokens").take(pa.array(of)),
                "sequence_id": sequence + first,
                "offset": offset,
                "source": docs.column("source").take(pa.array(of)),
                "ids": pa.array(cut if with_ids else [None] * len(cut), pa.binary()),
            }
        )

    plan = part_plan(tokens, length)
    return tokens.groupBy("part").cogroup(plan.groupBy("of_part")).applyInArrow(run, PIECES.format(id=kind))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark, read_documents(spark, data_dir), tokenizer, with_ids=False).drop("ids")
