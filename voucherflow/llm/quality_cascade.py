"""Quality rules applied as a short-circuit cascade.

Each rule's cost and rejection rate are measured on a sample, and the rules
run in the order of most rejections per second, so later and dearer rules see
only the texts that earlier ones let pass. The order changes the cost, never
the verdict: a document is kept when no rule rejects it.

A NULL text counts as empty and fails the rule on too few words. An empty
table gives an empty result. Columns other than ``text`` are not read.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.text import let, read_documents, text_of, words
from voucherflow.sources import working_tables

SYMBOLS = "[#*$%&|<>]"
# Texts whose rejection is timed; enough for a rule to take longer than its job does.
SAMPLE_ROWS = 10_000

# With up to this many distinct repeated windows, looking each window up among
# them is cheaper than sorting all windows with their positions.
FEW_REPEATS = 24


def dup_lines(text: Column, _: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeat_words(_: Column, words: Column) -> Column:
    """Words inside a window of three words that occurs more than once.

    Windows are compared by hash. Sorting puts equal hashes side by side; the
    result counts the distinct positions that repeated windows cover.
    """

    def hashes(w: Column) -> Column:
        return F.transform(
            F.slice(w, F.lit(3), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda third, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), third),
        )

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.concat(starts, F.transform(starts, lambda i: i + 1), F.transform(starts, lambda i: i + 2))))

    def among_few(h: Column, repeated: Column) -> Column:
        return covered(F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(repeated, x), i)), lambda i: i.isNotNull()))

    def among_many(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def neighbours(s: Column) -> Column:
            same = F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))
            return covered(F.transform(same, lambda x: x["i"]))

        return let(placed, neighbours)

    def count(h: Column) -> Column:
        repeated = let(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, j: x == F.get(s, j - 1))))
        some = let(repeated, lambda r: F.when(F.size(r) <= FEW_REPEATS, among_few(h, r)).otherwise(among_many(h)))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(some)

    return let(let(words, hashes), count)


# Each measure is built from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit(SYMBOLS)),
    "n_dup_lines": dup_lines,
    "n_repeat_words": repeat_words,
    "upper_chars": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
}

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds the condition from a lookup of measures by name."""

    name: str
    rejects: Callable[[Measure], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("capitals", lambda m: 2 * m("upper_chars") > m("word_chars")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words"))),
)


def first_rejection(rules: Sequence[Rule], measure: Measure) -> Column:
    """Name of the first rule that rejects, or NULL; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measure), F.lit(rule.name)).otherwise(verdict)
    return verdict


def from_text(text: Column, split: Column | None = None) -> Measure:
    """Measures computed from the text where, and only where, a rule needs them."""
    return lambda name: MEASURES[name](text, words(text) if split is None else split)


def verdict(text: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects a text, or NULL. The text is split into
    words once for all rules."""
    return let(words(text), lambda split: first_rejection(rules, from_text(text, split)))


def estimate_order(spark: SparkSession, docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on a random sample of ``sample_rows`` texts."""
    total = docs.count()
    if not total:
        return list(rules)
    with working_tables(spark, "rule_sample") as store:
        sample = store(docs.select(text_of(docs).alias("text")).sample(min(1.0, sample_rows / total), seed=7))

        def measure(*tried: Rule) -> tuple[int, float]:
            """How many texts the rules reject, and the seconds that takes."""
            probe = sample.agg(F.count_if(verdict(F.col("text"), tried).isNotNull()))
            probe.collect()  # one row; the first run also compiles the plan
            began = time.perf_counter()
            return probe.collect()[0][0], time.perf_counter() - began

        # What a job takes that only splits the texts, which every rule shares.
        _, shared = measure(Rule("none", lambda m: m("n_words") < 0))
        gain = {}
        for rule in rules:
            rejected, seconds = measure(rule)
            gain[rule.name] = rejected / max(seconds - shared, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def keep_good(spark: SparkSession, docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` without the rows that a rule rejects."""
    return docs.where(verdict(text_of(docs), estimate_order(spark, docs, rules)).isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the rules for every document.

    All measures are reported here, so the cascade reads them from columns
    and computes only what isn't reported. ``failed_rule`` is the first in the
    rules' own order that rejects, whatever order they were applied in.
    """
    docs = read_documents(spark, data_dir)
    ordered = estimate_order(spark, docs, RULES)
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    split = docs.select("doc_id", text_of(docs).alias("text")).withColumn("words", words(F.col("text")))
    build = lambda name: MEASURES[name](F.col("text"), F.col("words"))
    measured = split.select("doc_id", "text", "words", *[build(name).cast("long").alias(name) for name in reported])
    measure = lambda name: F.col(name) if name in reported else build(name)
    base_failed = BASE_RULES[0].rejects(measure) | BASE_RULES[1].rejects(measure)
    failed_rule = F.when(first_rejection(ordered, measure).isNotNull(), first_rejection(RULES, measure))
    judged = measured.select("doc_id", *reported, base_failed.alias("base_failed"), failed_rule.alias("failed_rule"))
    return judged.withColumn("kept", F.col("failed_rule").isNull())
