"""Filter audit against applying every order of filters to every text."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
from corpora import SCHEMA, odd_texts, words

from voucherflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpora():
    texts = [t for _, t in odd_texts()]
    texts += [" ".join(words(i % 7, 150 + 20 * (i % 7), 60 + 30 * (i % 5))) + " #" * (i % 3 == 0) + " ABCDEF" * (i % 4) for i in range(60)]
    texts += ["The same text " * 80] * 20
    rows = [(i, t, "en", None if i % 6 == 0 else "" if i % 11 == 0 else f"s{i % 4}", 0, "x", None, "y") for i, t in enumerate(texts)]
    # A row that occurs twice, and texts without id.
    return rows + [rows[80], (None, texts[80], "en", "s1", 0, "x", None, "y"), (None, None, None, None, None, None, None, None)]


LABELS = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)] + [(3, 1, None), (6, None, 1), (6, None, 1), (None, 1, 1), (9999, 1, 1)]


def expected(rows, labels):
    good, toxic = {d for d, q, _ in labels if q == 1 and d is not None}, {d for d, _, t in labels if t == 1 and d is not None}
    failed = []
    for doc_id, text, _, source, *_ in rows:
        text = text or ""
        found = WORD.findall(text)
        fails = {
            "A": len(found) < 200,
            "B": 100 * len(set(found)) < 50 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows),
        }
        failed.append((source or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    out, shapley = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                fails = [f for f in failed if f[0] == part and name in f[1]]
                alone = sum(f[1] == {name} for f in fails)
                out[part, order, step] = [len(left), len(gone), len(fails) - len(gone), alone, sum(f[2] for f in gone), sum(f[3] for f in gone)]
                shapley[part, name] += len(gone)
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, SCHEMA)
    return filter_audit.audit(spark, docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_audit_equals_brute_force(spark):
    rows = corpora()
    got = audit(spark, rows, LABELS)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected(rows, LABELS)


def test_empty_tables(spark):
    assert audit(spark, [], []).count() == 0
    assert audit(spark, corpora(), []).agg({"good_lost": "max"}).first()[0] == 0


def test_bit_counts_equal_adding_each_bit():
    rng = np.random.default_rng(3)
    for size, groups in [(0, 1), (1, 1), (5000, 1), (5000, 7), (300, 290)]:
        group = rng.integers(0, groups, size)
        word = rng.integers(0, 1 << 32, size, dtype=np.uint64).astype(np.uint32)
        counts = np.zeros((groups, 32), np.int64)
        np.add.at(counts, group, ((word[:, None] >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64))
        assert (filter_audit.bit_counts(group, word, groups) == counts).all()
