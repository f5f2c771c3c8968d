"""Text quality scored by a factorisation machine.

A text is described by its hashed words and by statistics of its structure
and size. The model has a weight for each feature and a low-rank factor whose
inner products weigh all pairs of features; the sum over pairs is half of the
squared sum less the sum of squares, so scoring is linear in the number of
features. It is trained on a bounded sample of labelled rows.

A NULL text counts as empty and is scored by its statistics alone. Without
any labelled row every text scores 0.5. Repeated rows are scored each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.text import read_documents, text_of

BUCKETS = 1 << 14
RANK = 8
# At most this many labelled rows, chosen by a hash of their id, are trained on.
TRAIN_ROWS = 8000
EPOCHS = 12
KEPT_WORDS = 300_000
THRESHOLD = 0.3

WORD = re.compile(r"[^\x20\x09-\x0D]+").findall


class Buckets(dict):
    """Bucket of each word, remembered for the words seen first."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS
        if len(self) < KEPT_WORDS:
            self[word] = bucket
        return bucket


BUCKET = Buckets()


def describe(text: str) -> tuple[np.ndarray, list[float]]:
    """Buckets of the distinct words, and statistics of structure and size."""
    words = WORD(text)
    distinct = set(words)
    n, chars = max(1, len(words)), max(1, len(text))
    lines = [line for line in text.split("\n") if line]
    share = lambda symbols: sum(map(text.count, symbols)) / n
    statistics = [
        np.log1p(len(words)),
        np.log1p(len(text)),
        chars / n,
        len(distinct) / n,
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(map(str.isupper, words)) / n,
        min(1.0, share("#*$%&")),
        min(1.0, share("|<>{}")),
        min(1.0, share("!?")),
        min(1.0, share(".,")),
        min(1.0, share("0123456789")),
    ]
    return np.fromiter(map(BUCKET.__getitem__, distinct), np.int32, len(distinct)), statistics


STATISTICS = len(describe("")[1])


@dataclass
class FactorisationMachine:
    """Weights of words and statistics. Each row of the tables holds the
    linear weight and then the factors of one feature."""

    bias: float
    words: np.ndarray
    statistics: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def new(cls, statistics: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
        rng = np.random.default_rng(5)
        table = lambda n: np.c_[np.zeros(n), rng.normal(0, 0.05, (n, RANK))]
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        spread = statistics.std(axis=0) + 1e-3 if len(labels) else np.ones(STATISTICS)
        mean = statistics.mean(axis=0) if len(labels) else np.zeros(STATISTICS)
        return cls(float(np.log(odds)), table(BUCKETS), table(STATISTICS), mean, spread)

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.spread, -4, 4) / np.sqrt(STATISTICS)

    def sums(self, words: list[np.ndarray], statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text the sums of value * (weight, factors) and of their squares."""
        total, squares = statistics @ self.statistics, statistics**2 @ self.statistics**2
        for i, w in enumerate(words):
            if len(w):
                rows = self.words[w]
                total[i] += rows.sum(axis=0) / np.sqrt(len(w))
                squares[i] += np.einsum("ij,ij->j", rows, rows) / len(w)
        return total, squares

    def probability(self, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
        pairs = 0.5 * (total[:, 1:] ** 2 - squares[:, 1:]).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + total[:, 0] + pairs, -30, 30)))

    def score(self, words: list[np.ndarray], statistics: np.ndarray) -> np.ndarray:
        return self.probability(*self.sums(words, self.scaled(statistics)))

    def fit(self, words: list[np.ndarray], statistics: np.ndarray, labels: np.ndarray) -> None:
        """Adagrad over small batches of the logistic loss."""
        x = self.scaled(statistics)
        word_steps, statistic_steps = np.full_like(self.words, 1e-2), np.full_like(self.statistics, 1e-2)
        rng = np.random.default_rng(6)
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 32)):
                own = [words[i] for i in batch]
                total, squares = self.sums(own, x[batch])
                error = self.probability(total, squares) - labels[batch]
                sizes = np.array([len(w) for w in own])
                value = np.repeat(1 / np.sqrt(np.maximum(1, sizes)), sizes)[:, None]
                flat, of = np.concatenate(own), np.repeat(np.arange(len(own)), sizes)
                # d/dv = value * (sum - v * value); the linear weight's part is its value.
                part = total.copy()
                part[:, 0] = 1
                slope = part[of] - self.words[flat] * value * np.r_[0, np.ones(RANK)]
                slope *= value * error[of][:, None]
                used, back = np.unique(flat, return_inverse=True)
                step = np.stack([np.bincount(back, slope[:, k], len(used)) for k in range(RANK + 1)], axis=1) / len(batch)
                self.descend(self.words, word_steps, used, step)
                own_x = x[batch]
                slope = (own_x * error[:, None]).T @ part - self.statistics * np.r_[0, np.ones(RANK)] * (own_x**2 * error[:, None]).sum(axis=0)[:, None]
                self.descend(self.statistics, statistic_steps, np.arange(STATISTICS), slope / len(batch))
                self.bias -= 0.05 * error.mean()

    @staticmethod
    def descend(table: np.ndarray, steps: np.ndarray, rows: np.ndarray, slope: np.ndarray) -> None:
        slope = slope + 1e-5 * table[rows]
        steps[rows] += slope**2
        table[rows] -= 0.1 * slope / np.sqrt(steps[rows])


def train(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents that are ``usable``."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .where(usable)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w for w, _ in found], pa.list_(pa.int32())), pa.array([s for _, s in found], pa.list_(pa.float64()))],
                names=["label", "words", "statistics"],
            )

    texts = docs.select("doc_id", text_of(docs).alias("text")).join(F.broadcast(chosen), "doc_id").select("label", "text")
    sample = texts.mapInArrow(run, "label int, words array<int>, statistics array<double>").toArrow()
    truth = sample.column("label").to_numpy().astype(float)
    statistics = np.array(sample.column("statistics").to_pylist(), float).reshape(-1, STATISTICS)
    machine = FactorisationMachine.new(statistics, truth)
    if len(truth):
        machine.fit([np.array(w, np.int64) for w in sample.column("words").to_pylist()], statistics, truth)
    return machine


def score_texts(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``score`` between 0 and 1 for every text, higher for better ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text) for text in batch.column(1).to_pylist()]
            score = machine.score([w for w, _ in found], np.array([s for _, s in found]).reshape(-1, STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of them, by id, is kept out of training."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = score_texts(docs, train(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
