"""Small made-up corpora with odd rows. All texts, ids and secrets are invented."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, digest string"


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus(spark, texts):
    """A table with further columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", None, "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    base = words(1, 120)
    return [
        (1, " ".join(base)),
        (2, " ".join(base)),
        (3, "\n".join(base) + "\t"),
        (4, " ".join(base[:60] + ["changed"] + base[61:])),
        (5, " ".join(words(2, 30) + base[20:100] + words(3, 30))),
        (6, None),
        (7, ""),
        (8, " \n\t "),
        (9, "one two"),
        (10, "ONE  two"),
        (11, "x" * 5000),
        (12, "é 日本語 🎉 " * 20),
        (13, " ".join(words(4, 6000, 3000))),
        (14, "same line\n" * 40),
        (15, None),
    ]
