"""The pipeline's stages, one after the other, on made-up texts."""

import os

import corpus_pipeline
from corpora import SCHEMA, words

# Made up: looks like a credential.
KEY = "AKIA" + "Q7Z2X5C8V1B4N6M3"


def documents():
    good = {i: " ".join(words(i, 120, 5000)) for i in range(30)}
    texts = dict(good)
    texts[30] = good[3].replace(" ", "\n")
    texts[31] = good[4] + " and two more"
    texts[32] = good[5].replace(" ", f" {KEY} ", 1)
    texts[33] = "too short"
    texts[34] = "again and again " * 50
    texts[35] = None
    texts[36] = good[6].replace(" ", " # % ")
    return [(i, t, None if i % 4 == 0 else "en", f"s{i % 3}" if i % 5 else None, None, "x", None, "y") for i, t in texts.items()]


def test_each_stage_works_on_what_the_one_before_kept(spark, workdir):
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        before, docs = docs.columns, spark.read.parquet(f"{workdir}/{name}")
        kept[name] = {r["doc_id"] for r in docs.collect()}
        assert name == "packing" or docs.columns == before
        if name == "secrets":
            texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    every = set(range(33))
    assert kept["quality rules"] == every
    # Of equal texts the first stays, as both have the same length.
    assert kept["exact copies"] == every - {30}
    # The document with a key is also a near copy, and the first of a group stays.
    assert kept["near copies"] == kept["secrets"] == kept["packing"] == set(range(30))
    assert texts == {i: t for i, t, *_ in documents() if i < 30}


def test_secrets_are_replaced_before_packing(spark, workdir):
    rows = [r for r in documents() if r[0] == 32]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    text = corpus_pipeline.secrets(spark, docs, workdir).first()["text"]
    assert KEY not in text and len(text.split()) == len(rows[0][1].split())


def test_run_leaves_only_the_last_result(spark, workdir):
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, workdir)
    assert {r["doc_id"] for r in pieces.collect()} == set(range(30))
    folder = os.path.dirname(os.path.dirname(os.path.dirname(pieces.inputFiles()[0].removeprefix("file:"))))
    assert [name for name in os.listdir(folder) if os.listdir(f"{folder}/{name}")] == ["packing"]


def test_empty_table(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
