"""Encode and decode text with a SentencePiece BPE model in merge rounds.

The model splits text only inside chunks of spaces with the characters after
them, so each new chunk of a batch is one segment of a flat array of symbols.
A round finds the best-scored pair of neighbours in each segment, merges its
occurrences from the left, and compacts the array; rounds end when no pair
can be merged. Characters that the vocabulary lacks become byte tokens.

A NULL text counts as empty and gives the begin and end ids alone. Columns
other than ``text`` and ``doc_id`` are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voucherflow.llm.chunks import ChunkTable
from voucherflow.llm.text import read_documents, text_of

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
# A symbol that no merge rule has.
BORDER = (1 << 31) - 1


class PieceVocabulary:
    """Merge rules and surfaces of a BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes = np.zeros(256, np.uint32)
        self.surface: list[bytes] = [b""] * self.size
        pieces = {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.surface[i] = bytes([int(name[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[name] = i
                self.surface[i] = name.replace(SPACE, " ").encode()
        if any(SPACE in name.lstrip(SPACE) for name in pieces):
            raise ValueError("a piece spans words; chunks would not be independent")
        # Equal scores share a rank, so that the leftmost of them goes first.
        scores = np.array([model.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        # Symbols are piece ids; characters that aren't pieces follow after them.
        self.symbol = lambda char: pieces.get(char, self.size + ord(char))
        known = lambda part: pieces[part] if part in pieces else self.size + ord(part) if len(part) == 1 else None
        merges = {}
        for name, i in pieces.items():
            for cut in range(1, len(name)):
                left, right = known(name[:cut]), known(name[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = (rank[i], i)
        self.keys = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[k][0] for k in self.keys.tolist()] + [NEVER], np.int32)
        self.merged = np.array([merges[k][1] for k in self.keys.tolist()] + [0], np.int64)
        # Symbol of each character of the basic plane; others are looked up one by one.
        self.symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for name, i in pieces.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in ``ranks`` and ``merged``; the last row means none."""
        pair = left << 32 | right
        at = np.searchsorted(self.keys, pair)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == pair, at, len(self.keys))

    def encode(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of each chunk; chunks are not empty."""
        lengths = np.array([len(c) for c in chunks], np.int64)
        flat = np.frombuffer("".join(chunks).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols, segment = self.symbols[flat], np.repeat(np.arange(len(chunks)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rule = self.find(symbols, np.r_[symbols[1:], BORDER])
        rule[:-1][segment[1:] != segment[:-1]] = len(self.keys)
        while len(symbols):
            rank = self.ranks[rule]
            first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            sizes = np.diff(np.r_[first, len(symbols)])
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = least == NEVER
            if over.any():
                done.append((segment[over], symbols[over]))
                left = ~over
                symbols, segment, rule, rank, least = symbols[left], segment[left], rule[left], rank[left], least[left]
            at = self.leftmost(np.flatnonzero((rank == least) & (rank != NEVER)), symbols, segment, rule, rank)
            symbols[at] = self.merged[rule[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            # Only pairs with a merged symbol change.
            at = (np.cumsum(stay) - 1)[at]
            symbols, segment, rule = symbols[stay], segment[stay], rule[stay]
            changed = np.union1d(at, np.maximum(at - 1, 0))
            after = np.minimum(changed + 1, len(symbols) - 1)
            same = (after > changed) & (segment[after] == segment[changed])
            rule[changed] = self.find(symbols[changed], np.where(same, symbols[after], BORDER))
        segment, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(segment, kind="stable")
        return self.with_bytes(np.split(symbols[order], np.cumsum(np.bincount(segment, minlength=len(chunks)))[:-1]))

    def leftmost(self, at: np.ndarray, symbols: np.ndarray, segment: np.ndarray, rule: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Of the best pairs, those that merging one by one from the left would merge."""
        if len(at) < 2:
            return at
        # Of pairs that overlap in a row, every other one.
        begins = np.r_[True, (at[1:] != at[:-1] + 1) | (segment[at[1:]] != segment[at[:-1]])]
        run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        again = segment[at[1:]] == segment[at[:-1]]
        if not again.any():
            return at
        # A merge can make a pair that is as good or better; it then goes before
        # the merges further right, which wait for the next round.
        new = self.merged[rule[at]]
        before = np.where(at > 0, symbols[at - 1], -1)
        touching = np.r_[False, at[1:] == at[:-1] + 2]
        before[touching] = new[:-1][touching[1:]]
        before[(at == 0) | (segment[at - 1] != segment[at])] = BORDER
        after = np.minimum(at + 2, len(symbols) - 1)
        follows = np.where((at + 2 < len(symbols)) & (segment[after] == segment[at]), symbols[after], BORDER)
        better = np.minimum(self.ranks[self.find(before, new)], self.ranks[self.find(new, follows)]) <= rank[at]
        group = np.cumsum(np.r_[True, ~again]) - 1
        earlier = np.cumsum(better) - better
        start = np.flatnonzero(np.r_[True, ~again])
        return at[earlier == earlier[start][group]]

    def with_bytes(self, pieces: list[np.ndarray]) -> list[np.ndarray]:
        """Symbols that are no pieces, as their UTF-8 bytes' tokens."""
        out = []
        for ids in pieces:
            if ids.max(initial=0) >= self.size:
                spelled = [
                    [i] if i < self.size else self.bytes[list(chr(i - self.size).encode("utf-8", "replace"))].tolist() for i in ids.tolist()
                ]
                ids = np.array([i for part in spelled for i in part])
            out.append(ids.astype("<u4"))
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the space put before a text when encoding is left out."""
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@cache
def vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


APART = re.compile("(?<=[^ ]) (?=[^ ])")


def split_words(text: str) -> list[str]:
    """Split at single spaces between other characters; each part then follows
    a space, the first one the space that the model puts before a text."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    return parts if all(parts) else APART.split(text.replace(SPACE, " "))


@cache
def chunk_table(path: str) -> ChunkTable:
    """Ids and decoded bytes of the parts of a text."""
    pieces = vocabulary(path)

    def encode(parts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        for ids in pieces.encode([" " + part for part in parts]):
            yield ids.tobytes(), b"".join([pieces.surface[i] for i in ids.tolist()])

    return ChunkTable(split_words, encode)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Per document its ids, as little-endian 32-bit integers, and the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = chunk_table(model), vocabulary(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.begin, pieces.end))
        for batch in batches:
            ids, decoded = [], []
            for chunks in table.batch(batch.column(1).to_pylist()):
                found = [table.results[c] for c in chunks]
                ids.append(begin + b"".join([f[0] for f in found]) + end)
                decoded.append(b"".join([f[1] for f in found]).removeprefix(b" "))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, data_dir)

    return encode_texts(docs, model).selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long) AS n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )
