"""Encoding, packing and scoring against the tokenizers' own libraries and plain Python."""

import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from corpora import corpus, odd_texts, words
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voucherflow.llm import lattice_lm, packing, piece_encoding, quality_fm

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")

SPELLINGS = ["  lead", "trail  ", "a  b   c", "▁ ▁▁x", "aaaa aaaabaaaab", "<s> <0x41>", "an <|endoftext|> inside", "it's we'll", "hahahaha", " " * 40 + "x", "\x00a\n\n b", "a\t \n", "x\xa0 y"]


def test_piece_encoding_round_trip(spark):
    texts = odd_texts() + [(100 + i, t) for i, t in enumerate(SPELLINGS)]
    library = SentencePieceProcessor(model_file=PIECES)
    own = piece_encoding.vocabulary(PIECES)
    got = {r["doc_id"]: r for r in piece_encoding.encode_texts(corpus(spark, texts), PIECES).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert bytes(got[i]["decoded"]).decode() == library.decode(ids) == own.decode(ids)


def test_packing(spark):
    texts = odd_texts() + [(100 + i, t) for i, t in enumerate(SPELLINGS)] + [(200 + i, " ".join(words(i, 300))) for i in range(60)]
    tokenizer = Tokenizer.from_file(BYTES)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    pieces = packing.pack(spark, corpus(spark, texts).coalesce(1), BYTES).toPandas()
    for i, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]]).tolist() == ids[i]
        assert own["start"].tolist() == np.cumsum([0, *own["length"][:-1]]).tolist()
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    assert set(pieces["doc_id"]) == set(ids)
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert (filled[:-1] == packing.LENGTH).all() and filled.index.tolist() == list(range(len(filled)))


def test_a_table_stored_source_by_source_is_mixed(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_TOKENS", 100_000)
    rows = [(i, " ".join(words(i, 100)), "a" if i < 900 else "b") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(4, "doc_id")
    pieces = packing.pack(spark, docs, BYTES, with_ids=False).toPandas()
    assert set(pieces["doc_id"]) == set(range(1200))
    share = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
    served = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    mixed = (served["b"] / served.sum(axis=1) - share["b"]).abs() < 0.25
    assert mixed.mean() > 0.8


def test_sources_stay_near_their_share():
    tokens = [900] * 40
    queues, share = [list(range(30)), list(range(30, 40))], np.array([0.75, 0.25])
    served = np.zeros(2)
    for doc, _, n, _, _ in packing.deal(queues, tokens, share, np.zeros(2), 1024):
        served[int(doc >= 30)] += n
        assert abs(served - share * served.sum()).max() <= packing.QUANTUM


def test_lattice_sums_over_all_spellings():
    model = lattice_lm.lattice(PIECES)
    weights = model.weights(model.first_weights)
    library = SentencePieceProcessor(model_file=PIECES)
    place = {int(k): i for i, k in enumerate(model.keys)}

    def total(rest):
        if not rest:
            return 1.0
        out = 0.0
        for end in range(1, len(rest) + 1):
            key = int(model.hashes(model.codes([rest[:end]]))[0, -1])
            if key in place:
                assert library.piece_to_id(rest[:end])
                out += math.exp(weights[place[key]]) * total(rest[end:])
        return out

    for word in ("the", "hahaha", "token"):
        assert math.isclose(model.log_probabilities([word.encode()], weights)[0], math.log(total("▁" + word)), rel_tol=1e-9)


def test_long_words_are_read_in_blocks(monkeypatch):
    model = lattice_lm.lattice(PIECES)
    weights = model.weights(model.first_weights)
    longer = ["".join(words(k, 40)) + "日本語 é".replace(" ", "") * k for k in range(5)]
    whole = [model.forward(model.arcs(codes), codes.shape[1], weights)[-1][0] for word in longer for codes in [model.codes(["▁" + word])]]
    for block in (lattice_lm.BLOCK, 70, 16, 3):
        monkeypatch.setattr(lattice_lm, "BLOCK", block)
        assert np.allclose(model.log_probabilities([w.encode() for w in longer], weights), whole, rtol=1e-12)


def test_a_word_of_a_million_characters_takes_bounded_memory():
    model = lattice_lm.lattice(PIECES)
    weights = model.weights(model.first_weights)
    word = ("".join(words(3, 2000)) * 200)[:1_000_000].encode()
    tracemalloc.start()
    score = model.log_probabilities([word], weights)[0]
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert -1e8 < score < -1e5 and used < 200e6


def test_likelihood(spark):
    texts = odd_texts()
    docs = corpus(spark, texts)
    got = {r["doc_id"]: r for r in lattice_lm.likelihood(spark, docs, F.col("doc_id") % 4 == 0, PIECES).collect()}
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for i, t in texts if i % 4 for w in split(t))
    n, v = counts.total(), len(counts)
    assert len(got) == len(texts)
    for i, text in texts:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(text))
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["train_tokens"] == n
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(split(text)), sum(counts[w] > 0 for w in split(text)))
        assert math.isfinite(got[i]["score"]) and got[i]["score"] < 0


def test_classifier_on_held_out_texts(spark):
    good = [(i, " ".join(words(i, 80))) for i in range(300)]
    bad = [(1000 + i, " ".join(w + "###" for w in words(i, 80))) for i in range(300)]
    docs = corpus(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad] + [(5, None), (None, 1)], "doc_id long, quality int")
    machine = quality_fm.train(docs, labels, F.col("doc_id") % 3 != 0)
    held_out = [r for r in quality_fm.score_texts(docs, machine).collect() if r["doc_id"] % 3 == 0]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 1000) for r in held_out]) > 0.95
    odd = quality_fm.score_texts(corpus(spark, odd_texts()), machine).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in odd)
