"""Alignment of two tokenizers against their own libraries and plain counting."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from corpora import corpus, odd_texts, words
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voucherflow.llm import token_alignment
from voucherflow.llm.packing import byte_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
SPELLINGS = ["  lead", "trail  ", "a  b   c", "▁ ▁▁x", "a▁b", "<s> <0x41>", "an <|endoftext|> inside", "it's we'll", "\x00a\n\n b", "a\t \n", "x\xa0 y", " ", "𝔘𝔫𝔦 ﬁ"]


def expected(texts):
    """Every measure by hand: one pass for the links' counts, one for each text."""
    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    of_a = {i: token for token, i in byte_ranks({t: i for t, i in tokenizer.get_vocab().items() if i != 50256}).items()}
    of_b = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    aligned, counts = {}, Counter()
    for key, text in texts:
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else [], model.encode(text or "")
        spelled = [[of_a[i] for i in a], [of_b(i) for i in b]]
        if not text or not all(b"".join(s) == f" {text}".encode() for s in spelled):
            aligned[key] = None
            continue
        ends = [list(accumulate(map(len, s))) for s in spelled]
        links = [(x, y) for x, at in zip(a, ends[0]) for y in [dict(zip(ends[1], b)).get(at)] if y is not None]
        common, groups, i, j = sorted(set(ends[0]) & set(ends[1])), [], 0, 0
        for end in common:
            to_i, to_j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            i, j = to_i, to_j
        aligned[key] = len(a), len(b), groups, links
        counts.update(links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = {}
    for key, found in aligned.items():
        if found is None:
            rows[key] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        n_best = sum(counts[link] == best[link[1]] for link in links)
        rows[key] = (n_a, n_b, len(groups), len(links), n_best, sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    return rows


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 60, 0])
def test_alignment_equals_brute_force(spark, workdir, monkeypatch, common):
    """Also where only some pairs, or none, are frequent enough to be sent to every worker."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    texts = [(i, t[:3000] if t else t) for i, t in odd_texts()] + [(100 + i, t) for i, t in enumerate(SPELLINGS)]
    texts += [(200 + i, " ".join(words(i, 80)) + " Straßenbahnhof, naïveté!") for i in range(20)]
    corpus(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in token_alignment.aligned_documents(spark, workdir).collect()}
    assert got == expected(texts)


def test_empty_table(spark, workdir):
    corpus(spark, [(1, "a")]).limit(0).write.parquet(f"{workdir}/documents.parquet")
    assert token_alignment.aligned_documents(spark, workdir).count() == 0
