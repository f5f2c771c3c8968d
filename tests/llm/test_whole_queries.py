"""Whole jobs over stored tables against plain Python. Texts, ids and secrets are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpora import corpus, odd_texts, words

from voucherflow.llm import exact_dedup, lattice_lm, near_duplicates, packing, piece_encoding, quality_cascade, quality_fm, repeated_passages, secrets, sharding

FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def scrambled(seed):
    """Pieces of secrets in any order, so that forms touch, overlap and fall short."""
    rng = random.Random(seed)
    pieces = ["password", "PassWd", "api_key", "apikey", "Secret", "token", "ſecret", ":", "=", " ", "  ", '"', "'", "\n", "é🎉", "AKIA", "ABCDEFGH1234", "deadbeef" * 2, "0" * 16, "hunter22", "a.b-c/d+e=", "x", "Ω"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))


def test_known_secrets(spark, workdir):
    texts = odd_texts() + [(100 + i, scrambled(i)) for i in range(400)]
    corpus(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    got = {r["doc_id"]: r for r in secrets.document_secrets(spark, workdir).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        found = [(m.start(), k, m.end(), kind) for k, (kind, (form, group, least)) in enumerate(FORMS.items()) for m in form.finditer(text or "") if len(m[group]) >= least]
        counts = Counter(f[3] for f in found)
        assert [got[i][f"n_{kind}"] for kind in FORMS] == [counts[kind] for kind in FORMS], text
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text


def test_shards(spark, workdir):
    texts = odd_texts() + [(100 + i, " ".join(words(i, i % 50))) for i in range(500)]
    corpus(spark, texts).repartition(5).write.parquet(f"{workdir}/documents.parquet")
    rows = sharding.document_shards(spark, workdir).collect()
    slots = {}
    for r in rows:
        text = (dict(texts)[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 16, zlib.crc32(text), "rows")
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    assert set(slots) == set(range(40)) and {len(s) for s in slots.values()} == {len(texts) // 40, len(texts) // 40 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pair_sums_equal_explicit_pairs():
    rng = np.random.default_rng(1)
    machine = quality_fm.FactorisationMachine.new(rng.normal(size=(30, quality_fm.STATISTICS)), rng.integers(0, 2, 30))
    machine.words[:, 0] = rng.normal(size=quality_fm.BUCKETS)
    buckets, statistics = quality_fm.describe(" ".join(words(1, 25)))
    x = machine.scaled(np.array([statistics]))[0]
    features = [(1 / np.sqrt(len(buckets)), machine.words[b]) for b in buckets] + list(zip(x, machine.statistics))
    total = machine.bias + sum(value * row[0] for value, row in features)
    for i, (value, row) in enumerate(features):
        total += sum(value * other * (row[1:] @ others[1:]) for other, others in features[:i])
    assert np.isclose(machine.score([buckets], np.array([statistics]))[0], 1 / (1 + np.exp(-total)))


def test_base_rules_and_verdict(spark, workdir):
    texts = odd_texts() + [(100 + i, " ".join(words(i, n, v))) for i, (n, v) in enumerate([(49, 500), (50, 500), (120, 4), (300, 900), (60, 20)])]
    texts += [(200, " ".join(["# word"] * 60)), (201, " ".join(f"ABCDE{k}" for k in range(90)))]
    corpus(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    runs = [{r["doc_id"]: r for r in quality_cascade.document_quality(spark, workdir).collect()} for _ in range(2)]
    assert runs[0] == runs[1]
    good = {r["doc_id"] for r in quality_cascade.keep_good(spark, corpus(spark, texts)).collect()}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + d for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for d in range(3)}
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        row = runs[0][i]
        assert row["base_failed"] == failed and row["kept"] == (i in good) == (row["failed_rule"] is None)
        assert not (failed and row["kept"])
    assert {101, 103} <= good and not {200, 201} & good


@pytest.mark.parametrize(
    "job",
    [
        secrets.document_secrets, lattice_lm.document_likelihood, sharding.document_shards, near_duplicates.document_components, packing.packed_documents,
        repeated_passages.documents_without_repeats, piece_encoding.encoded_documents, quality_cascade.document_quality, exact_dedup.document_copies,
        quality_fm.document_scores,
    ],
)
def test_empty_table(spark, workdir, job):
    corpus(spark, [(1, "a")]).limit(0).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    assert job(spark, workdir).count() == 0
