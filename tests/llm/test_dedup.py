"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import re
from pathlib import Path

from corpora import corpus, odd_texts, words

from voucherflow.llm import exact_dedup, near_duplicates, repeated_passages
from voucherflow.sources import materialize
from voucherflow.sources.tables import checkpoint_root


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(spark):
    texts = odd_texts() + [(100 + i, "a frequent text") for i in range(60)] + [(99, "a  frequent text")]
    docs = corpus(spark, texts)
    rows = materialize(spark, exact_dedup.digests(docs, exact_dedup.F.monotonically_increasing_id()), "test")
    got = {r["doc_id"]: r for r in exact_dedup.copy_groups(rows).collect()}
    groups = {}
    for i, text in texts:
        groups.setdefault("".join(split(text)), []).append((-len(text or ""), i))
    assert len(got) == len(texts)
    for key, group in groups.items():
        for _, i in group:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(group)[1], len(group), i == min(group)[1])
            assert got[i]["text_sha256"] == hashlib.sha256(key.encode()).hexdigest()
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(g)[1] for g in groups.values()}


def test_of_wholly_repeated_rows_one_stays(spark):
    docs = corpus(spark, [(1, "a b"), (1, "a b"), (2, "c")])
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(spark, docs).collect()) == [1, 2]


def shingle_set(text):
    w = [x.lower() for x in split(text)]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies(spark):
    texts = odd_texts()
    # Small sets at the edge of similarity, and a chain whose ends aren't similar.
    for size in (5, 8, 9, 12, 13, 16, 20, 40, 70, 150):
        base = words(size, size + 4)
        texts += [(size * 10 + 1000 + k, " ".join(base + words(k, k))) for k in range(0, size // 3 + 2)]
    chain = words(77, 200)
    texts += [(9000 + k, " ".join(chain[k * 12 : k * 12 + 100])) for k in range(8)]
    sets = {i: shingle_set(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(spark, corpus(spark, texts)).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_signatures_are_few_and_miss_no_similar_set():
    """Their number doesn't grow with the text, and sets at the threshold share some."""
    rng = near_duplicates.np.random.default_rng(1)
    for size in (5, 10, 50, 500, 5000):
        for _ in range(200):
            a = rng.integers(0, 1 << 63, size, near_duplicates.np.uint64)
            b = a[size // 5 :]
            found = [near_duplicates.signatures(s) for s in (a, b)]
            assert len(found[0]) == len(found[1]) <= 50
            assert set(found[0]) & set(found[1])


def test_near_copies_keep_no_signatures_or_sets_on_disk(spark, monkeypatch):
    """Once links are known, what is stored is much smaller than the texts."""
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(300))) for i in range(600)]
    texts += [(1000 + i, text + " end") for i, text in texts[:10]]
    stored, link = [], near_duplicates.components

    def measured(session, links):
        folder = Path(checkpoint_root(session).removeprefix("file:"))
        stored.append(sum(f.stat().st_size for purpose in ("near_duplicates", "signatures", "shingle_sets") for f in folder.glob(f"{purpose}/*/*/*.parquet")))
        return link(session, links)

    monkeypatch.setattr(near_duplicates, "components", measured)
    before = Path(checkpoint_root(spark).removeprefix("file:"))
    assert not list(before.glob("signatures/*")) and not list(before.glob("shingle_sets/*"))
    got = near_duplicates.near_duplicates(spark, corpus(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i % 1000 for i, _ in texts}
    assert 0 < max(stored) < sum(len(text) for _, text in texts) / 3


def without_repeats(texts):
    first, expected = {}, {}
    for i, text in sorted(texts):
        w = split(text)
        covered = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                covered.update(range(k, k + 50))
        expected[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))
    return expected


def test_repeated_passages(spark):
    texts = odd_texts() + [(50 + i, " ".join(words(i, 20) + words(500, 70) + words(i + 90, 20))) for i in range(6)]
    got = repeated_passages.remove_repeated_passages(spark, corpus(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == without_repeats(texts)


def test_a_passage_in_many_surroundings_does_not_fill_one_shard(spark, monkeypatch):
    index = repeated_passages.earliest_owners

    def bounded(shard):
        assert sum(map(len, shard.column("words").to_pylist())) / 8 <= 8000
        return index(shard)

    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 2000)
    monkeypatch.setattr(repeated_passages, "earliest_owners", bounded)
    texts = odd_texts() + [(50 + i, " ".join(words(i, 40) + words(500, 70) + words(i + 900, 40))) for i in range(300)]
    got = repeated_passages.remove_repeated_passages(spark, corpus(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == without_repeats(texts)


def test_empty_tables(spark):
    docs = corpus(spark, [(1, "x")]).where("false")
    assert exact_dedup.drop_copies(spark, docs).count() == 0
    assert near_duplicates.near_duplicates(spark, docs).count() == 0
    assert repeated_passages.remove_repeated_passages(spark, docs).count() == 0
