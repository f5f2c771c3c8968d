"""Likelihood of texts under a subword lattice.

A word can be spelled by many sequences of vocabulary pieces. Its lattice
probability sums over all of them by a forward recursion in log space. Piece
probabilities start from the order of the vocabulary's own scores and are
re-estimated from the word counts of the training texts. A word that the
training texts contain is also an arc of its own across the lattice, weighted
by its frequency; the share of words seen once says how much probability new
words get. As no piece spans two words, a document's probability is the
product over its words and an end token.

Texts count in lower case (A-Z only). A NULL text counts as empty and has the
end token alone; rows that repeat are scored each; an empty table gives an
empty result. Further columns are ignored.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.text import most_frequent, read_documents, text_of
from voucherflow.sources import materialize

# Scores of at most this many words, the most frequent, go to every worker.
COMMON_WORDS = 100_000
# A task passes on its word counts when it holds this many words.
HELD_WORDS = 400_000
LATTICE_WORDS = 20_000
# Longer words, as in languages without spaces, are read block by block.
LONG_WORD = 100
BLOCK = 50_000
END = b""
END_SHARE, UNKNOWN_SHARE = 0.01, 1e-4
BASE = np.uint64(1_000_003)
NONE = -np.inf


class Lattice:
    """Pieces of a vocabulary, found in words by the hash of their characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
        pieces = [i for i in range(model.get_piece_size()) if not special(i)]
        names = [model.id_to_piece(i) for i in pieces]
        keys = np.array([self.hashes(self.codes([name]))[0, -1] for name in names])
        order = np.argsort(keys)
        self.keys, self.longest = keys[order], max(map(len, names))
        # The vocabulary's scores fall with the rank of a piece.
        rank = np.argsort(np.argsort([-model.get_score(i) for i in pieces]))[order]
        self.first_weights = 1.0 / (rank + 10.0)

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """Characters of words of one length, a row each."""
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)

    @staticmethod
    def hashes(codes: np.ndarray) -> np.ndarray:
        """Hash of every prefix."""
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
        return out

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """Log probability of each piece, and last that of a character without one."""
        known = (1 - END_SHARE - UNKNOWN_SHARE) * counts / counts.sum()
        return np.log(np.r_[known, UNKNOWN_SHARE / 0x110000])

    def groups(self, spelled: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and characters of words of one length, a bounded number at a time."""
        lengths = np.array([len(w) for w in spelled])
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if spelled else []:
            step = max(1, LATTICE_WORDS * 10 // max(10, lengths[same[0]]))
            for i in range(0, len(same), step):
                yield same[i : i + step], self.codes([spelled[k] for k in same[i : i + step]])

    def arcs(self, codes: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Piece from each start to each end; -1 for a character without a piece, -2 for none."""
        prefix, out = self.hashes(codes), {}
        power = np.array([pow(int(BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        for end in range(1, codes.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                key = prefix[:, end] - prefix[:, start] * power[end - start]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                out[start, end] = np.where(self.keys[at] == key, at, -1 if end - start == 1 else -2)
        return out

    def forward(self, arcs: dict, length: int, weights: np.ndarray) -> np.ndarray:
        """Log probability of reaching each position, over all ways to get there."""
        weights = np.r_[weights[:-1], NONE, weights[-1]]
        reach = np.full((length + 1, len(arcs[0, 1])), NONE)
        reach[0] = 0
        for end in range(1, length + 1):
            starts = range(max(0, end - self.longest), end)
            reach[end] = np.logaddexp.reduce([reach[s] + weights[arcs[s, end]] for s in starts], axis=0)
        return reach

    def pieces_in(self, codes: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """All pieces in a row of characters, by where they end: end, length and weight."""
        found, hashes = [], np.zeros(len(codes) + 1, np.uint64)
        for length in range(1, min(self.longest, len(codes)) + 1):
            # The hash of each ``length`` characters follows from that of one fewer.
            hashes = hashes[:-1] * BASE + codes[length - 1 :] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            known = self.keys[at] == hashes
            ends = np.flatnonzero(known | (length == 1))
            found.append((ends + length, np.full(len(ends), length), np.where(known, weights[at], weights[-1])[ends]))
        ends, lengths, logs = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(ends, kind="stable")
        return zip(ends[order].tolist(), lengths[order].tolist(), logs[order].tolist())

    def long_word(self, word: str, weights: np.ndarray) -> float:
        """Log probability of one word of any length. Of the positions passed, only
        as many are kept as the longest piece spans."""
        reach = [0.0]
        for start in range(0, len(word), BLOCK):
            # Pieces that end in this block can begin before it.
            before = min(start, self.longest - 1)
            codes = self.codes([word[start - before : start + BLOCK]])[0]
            reach, base = reach[-before - 1 :], start - before
            for end, arcs in groupby(self.pieces_in(codes, weights), itemgetter(0)):
                if end + base <= start:
                    continue
                ways = [reach[end - length] + log for _, length, log in arcs]
                best = max(ways)
                reach.append(best + math.log(sum([math.exp(way - best) for way in ways])))
        return reach[-1]

    def log_probabilities(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        spelled = ["▁" + w.decode("utf-8", "replace") for w in words]
        out = np.full(len(words), math.log(END_SHARE))
        short = np.array([i for i, word in enumerate(spelled) if len(word) <= LONG_WORD], np.int64)
        for at, codes in self.groups([spelled[i] for i in short]):
            if codes.shape[1] > 1:  # the end token has no characters
                out[short[at]] = self.forward(self.arcs(codes), codes.shape[1], weights)[-1]
        for i, word in enumerate(spelled):
            if len(word) > LONG_WORD:
                out[i] = self.long_word(word, weights)
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all spellings by their probability.
        Long words are taken in stretches, whose ends no piece crosses here."""
        spelled = ["▁" + w.decode("utf-8", "replace") for w in words]
        counts = np.repeat(counts, [-(-len(word) // LONG_WORD) for word in spelled])
        spelled = [word[i : i + LONG_WORD] for word in spelled for i in range(0, len(word), LONG_WORD)]
        total = np.zeros(len(self.keys))
        padded = np.r_[weights[:-1], NONE, weights[-1]]
        for at, codes in self.groups(spelled):
            length = codes.shape[1]
            arcs = self.arcs(codes)
            reach = self.forward(arcs, length, weights)
            leave = np.full_like(reach, NONE)
            leave[length] = 0
            for start in range(length - 1, -1, -1):
                ends = range(start + 1, min(length, start + self.longest) + 1)
                leave[start] = np.logaddexp.reduce([leave[e] + padded[arcs[start, e]] for e in ends], axis=0)
            for (start, end), piece in arcs.items():
                used = piece >= 0
                if used.any():
                    p = reach[start] + padded[piece] + leave[end] - reach[length]
                    total += np.bincount(piece[used], np.exp(p[used]) * counts[at][used], len(total))
        return total


@cache
def lattice(path: str) -> Lattice:
    return Lattice(path)


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end token included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens(text))
                counts[END] += 1
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_weights(words: DataFrame, vocabulary: str, rounds: int = 2) -> np.ndarray:
    """Log probabilities of the vocabulary's pieces, re-estimated from word counts."""
    pieces = lattice(vocabulary)
    weights = pieces.weights(pieces.first_weights)
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            pieces = lattice(vocabulary)
            total = np.zeros(len(pieces.keys))
            for batch in batches:
                total += pieces.expected_counts(batch.column(0).to_pylist(), batch.column(1).to_numpy(), weights)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        # One row for each piece of the vocabulary.
        used = words.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        counts = np.full(len(pieces.keys), 0.01)
        for row in used:
            counts[row["piece"]] += row["n"]
        weights = pieces.weights(counts)
    return weights


def likelihood(spark: SparkSession, docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Log10 probability of every text, learned from those not ``held_out``.

    ``lattice_score`` is what the pieces alone give, without the arcs for known
    words; ``base_score`` is the smoothed word-frequency score, for comparison.
    """
    texts = docs.select("doc_id", held_out.alias("held_out"), text_of(docs).alias("text"))
    words = materialize(spark, count_words(texts.where(~F.col("held_out")).select("text")), "lattice_lm")
    train, distinct, once = words.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    train = train or 0
    new_share = min(0.5, max(once, 1) / train) if train else 1.0
    weights = piece_weights(words, vocabulary)
    common = most_frequent(words, "n", COMMON_WORDS).collect()
    names, counts = [bytes(row["word"]) for row in common], np.array([row["n"] for row in common], float)
    spelled = lattice(vocabulary).log_probabilities(names, weights) if names else np.zeros(0)
    divisor = train + 0.1 * (distinct + 1)
    common_base = np.log10((counts + 0.1) / divisor)
    common_score = np.log10((1 - new_share) * counts / max(train, 1) + new_share * np.exp(spelled))
    common_spelled = spelled / math.log(10)
    place = {name: i for i, name in enumerate(names)}
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        pieces = lattice(vocabulary)
        for batch in batches:
            rows, of, rare, times, common = [], [], [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                found = [place.get(w, w) for w in (*tokens(text), END)]
                known = np.array([x for x in found if type(x) is int], np.int64)
                others = Counter(x for x in found if type(x) is bytes)
                # The sums over common words take a row whose word no text can have.
                rare += [b" %d" % row, *others]
                times += [len(known), *others.values()]
                common.append((common_base[known].sum(), common_score[known].sum(), common_spelled[known].sum()))
                of += [i] * (1 + len(others))
                rows += [row] * (1 + len(others))
                row += 1
            of = np.array(of, np.int64)
            first = np.flatnonzero(np.diff(of, prepend=-1))
            base, score, pure = np.full(len(of), np.nan), np.zeros(len(of)), np.full(len(of), np.nan)
            other = np.ones(len(of), bool)
            other[first] = False
            base[first], score[first], pure[first] = np.array(common).reshape(-1, 3).T
            distinct, back = np.unique(np.array(rare, object)[other], return_inverse=True)
            score[other] = pieces.log_probabilities(distinct.tolist(), weights)[back] if len(distinct) else 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows, pa.int64()),
                    batch.column(0).take(pa.array(of)),
                    batch.column(1).take(pa.array(of)),
                    pa.array(rare, pa.binary()),
                    pa.array(times, pa.int64()),
                    pa.array(base, from_pandas=True),
                    pa.array(score),
                    pa.array(pure, from_pandas=True),
                ],
                names=["row", "doc_id", "held_out", "word", "times", "base", "score", "pure"],
            )

    schema = f"row long, doc_id {kind}, held_out boolean, word binary, times long, base double, score double, pure double"
    rare = texts.mapInArrow(run, schema).join(words, "word", "left")
    seen = F.coalesce(F.col("n"), F.lit(0))
    summed = F.col("base").isNotNull()
    base = F.when(summed, F.col("base")).otherwise(F.col("times") * F.log10((seen + 0.1) / divisor))
    mixed = (1 - new_share) * seen / max(train, 1) + new_share * F.exp("score")
    # Very long words can be less likely than the smallest number.
    log = F.when(mixed > 0, F.log10(mixed)).otherwise(math.log10(new_share) + F.col("score") / math.log(10))
    return (
        rare.groupBy("row")
        .agg(
            F.any_value("doc_id").alias("doc_id"),
            F.any_value("held_out").alias("held_out"),
            F.sum("times").alias("n_tokens"),
            F.sum(F.when(summed | (seen > 0), F.col("times")).otherwise(0)).alias("n_known"),
            F.lit(train).cast("long").alias("train_tokens"),
            F.sum(base).alias("base_score"),
            F.sum(F.when(summed, F.col("score")).otherwise(F.col("times") * log)).alias("score"),
            F.sum(F.coalesce("pure", F.col("times") * F.col("score") / math.log(10))).alias("lattice_score"),
        )
        .drop("row")
    )


def document_likelihood(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score of every document; a tenth of them, by id, is kept out of learning."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return likelihood(spark, docs, held_out, vocabulary)
