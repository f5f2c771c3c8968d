"""Prepare a text corpus for training, stage by stage.

Rules drop poor texts, exact and near copies are reduced to one document each,
secrets are replaced, and what is left is packed into training sequences.
Every stage takes and returns a table of documents; the last returns the
pieces of the packed sequences with their token ids. A stage's result is meant
to be stored before the next one begins, so finished shuffles are removed.

    run(spark, "/path/to/folder")   # holds documents.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voucherflow.llm.exact_dedup import drop_copies
from voucherflow.llm.near_duplicates import drop_near_duplicates
from voucherflow.llm.packing import pack
from voucherflow.llm.quality_cascade import keep_good
from voucherflow.llm.secrets import redact_secrets
from voucherflow.sources import drop_finished_shuffles, new_run_dir, remove_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(spark, docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    drop_finished_shuffles(spark)
    return drop_copies(spark, docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    drop_finished_shuffles(spark)
    return drop_near_duplicates(spark, docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the texts' tokens into sequences with a steady source mix."""
    drop_finished_shuffles(spark)
    return pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``data_dir``. Each stage's result is
    stored, and removed once the next one's is complete."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        folder = new_run_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return docs
