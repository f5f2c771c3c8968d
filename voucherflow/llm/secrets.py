"""Find secrets in text by known forms and by sliding-window entropy.

Known forms (assignments to secret-like names, access key ids, long
hexadecimal runs) are matched by pattern. In addition, every long run of
key-like characters is scanned with a window whose Shannon entropy is updated
from the counts of the one character that enters and the one that leaves.
Random text of fewer distinct characters has less entropy, so hexadecimal
digits, letters of one case with digits, and other characters have thresholds
of their own. A key can stand between separators (``id=...``, ``/.../``), so
the letters and digits between them are scanned by their own class, too. Runs
that match the allow-list are not reported by the entropy scan; known forms
always are. Spans can overlap.

A NULL text counts as empty, and an empty text has no spans. Positions count
code points; ends are exclusive. Columns other than ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.text import let, read_documents, text_of

# kind: pattern, group whose length counts, least length
FORMS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        1,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}

ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_-="
# Runs that are too short for the window have a shorter one.
WINDOW = 24
SHORT_WINDOW = 16
RUN = f"[A-Za-z0-9+/_=-]{{{SHORT_WINDOW},}}"
PART = f"[A-Za-z0-9]{{{SHORT_WINDOW},}}"
# Least entropy in bits per character of a window and of a short window, by
# character class. About 99 of 100 random keys of a window's length reach it.
CLASSES = (
    ("^([0-9a-f]+|[0-9A-F]+)$", 3.0, 2.7),
    ("^([0-9a-z]+|[0-9A-Z]+)$", 3.5, 3.05),
    ("^[0-9A-Za-z]+$", 3.8, 3.35),
)
# Paths and hyphenated names come close to keys that contain separators.
KEY_BITS = 4.0
# Short runs with at most one number are names or numbers, such as release2024.
NAME = "^([A-Z]?[a-z]*[0-9]*[a-z]*|[A-Z]*[0-9]*[A-Z]*)$"
# Runs of letters alone, identifiers made of words, counting sequences,
# documentation examples and universally unique ids aren't secrets.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^[A-Za-z][a-z]*([_/-][A-Za-z]?[a-z]*)+$",
    r"(?i)example|0123456789|abcdefghij",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)

SPAN = "struct<start:int,kind_order:int,end:int,kind:string>"
PLACEHOLDER = "[SECRET]"


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def span(start: Column, end: Column, kind: str, order: int) -> Column:
    return F.struct(start, F.lit(order), end, F.lit(kind)).cast(SPAN)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Each match with its start: the pattern splits the text into gaps, and
    gaps and matches before a match add up to its position."""
    p = F.lit(pattern)
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, p, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, p, F.lit(group)).alias("value"),
    )

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        found = F.struct(start.alias("start"), x["match"].alias("match"), x["value"].alias("value"))
        return F.struct(
            (start + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(x["match"].isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(found))).alias("found"),
        )

    empty = F.array().cast("array<struct<start:int,match:string,value:string>>")
    return F.when(
        text.rlike(pattern), F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step)["found"]
    ).otherwise(empty)


def known_forms(text: Column) -> dict[str, Column]:
    """Spans of each known form."""

    def form(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        return F.transform(long, lambda m: span(m["start"], m["start"] + F.length(m["match"]), kind, order))

    return {kind: form(order, kind, *how) for order, (kind, how) in enumerate(FORMS.items())}


def dense_part(run: Column, window: Column, bits: Column) -> Column:
    """Start and end of the part of ``run`` whose windows reach ``bits`` of
    entropy per character; both NULL if none does.

    With counts c of the characters in a window of length w, the entropy is
    log2(w) - sum(c * log2(c)) / w. Only the terms of the entering and the
    leaving character change from one window to the next.
    """
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def scan(code: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            enters, leaves = F.get(code, i), F.get(code, i - window)
            before = F.get(acc["counts"], enters)
            grown = F.get(acc["counts"], leaves) + (enters == leaves).cast("int")
            total = acc["total"] + term(before + 1) - term(before) + F.coalesce(term(grown - 1) - term(grown), F.lit(0.0))
            counts = F.transform(
                acc["counts"],
                lambda c, k: c + (k == enters).cast("int") - F.coalesce((k == leaves).cast("int"), F.lit(0)),
            )
            dense = (i >= window - 1) & (F.log2(window) - total / window >= bits)
            return F.struct(
                counts.alias("counts"),
                total.alias("total"),
                F.coalesce(acc["start"], F.when(dense, i - window + 1)).alias("start"),
                F.when(dense, i + 1).otherwise(acc["end"]).alias("end"),
            )

        first = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(None).cast("int").alias("start"),
            F.lit(None).cast("int").alias("end"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(code) - 1), first, step, lambda acc: F.struct(acc["start"], acc["end"]))

    return let(codes, scan)


def entropy_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Parts of key-like runs that are too random for text, but for allowed runs."""

    def suspicious(m: Column) -> Column:
        passes = F.lit(True)
        for pattern in allowed:
            passes = passes & ~m["match"].rlike(pattern)
        return passes

    def stretch(match: Column, start: Column, bits: Column) -> Column:
        return F.struct(match.alias("match"), start.alias("start"), bits.alias("bits"))

    def part(m: Column, offset: Column) -> Column:
        long = F.length(m["match"]) >= WINDOW
        bits = F.coalesce(*[F.when(m["match"].rlike(c), F.when(long, usual).otherwise(short)) for c, usual, short in CLASSES])
        return stretch(m["match"], offset + m["start"], F.when(long | ~m["match"].rlike(NAME), bits))

    def stretches(run: Column) -> Column:
        """The run's parts of letters and digits, and the run itself if it has other characters."""
        parts = F.transform(F.filter(matches(run["match"], PART), suspicious), lambda m: part(m, run["start"]))
        mixed = (F.length(run["match"]) >= WINDOW) & run["match"].rlike("[^A-Za-z0-9]")
        return F.concat(parts, F.array(stretch(run["match"], run["start"], F.when(mixed, KEY_BITS))))

    def locate(x: Column) -> Column:
        window = F.when(F.length(x["match"]) >= WINDOW, WINDOW).otherwise(SHORT_WINDOW)
        dense = let(window, lambda w: dense_part(x["match"], w, x["bits"]))
        return let(dense, lambda d: span(x["start"] + d["start"], x["start"] + d["end"], "entropy", len(FORMS)))

    scanned = F.filter(F.flatten(F.transform(F.filter(matches(text, RUN), suspicious), stretches)), lambda x: x["bits"].isNotNull())
    return F.array_distinct(F.filter(F.transform(scanned, locate), lambda s: s["start"].isNotNull()))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start, then kind."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def all_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    return F.concat(*known_forms(text).values(), entropy_spans(text, allowed))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every group of overlapping or touching spans replaced."""

    def step(acc: Column, s: Column) -> Column:
        apart = F.when(s["start"] > acc["at"], F.concat(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(PLACEHOLDER)))
        opening = F.when(acc["at"] == 0, F.lit(PLACEHOLDER)).otherwise(F.lit(""))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], F.coalesce(apart, opening)).alias("out")
        )

    whole = F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a placeholder.

    ``n_chars``, where present, follows the changed texts; NULL texts stay.
    """
    clean = let(docs["text"], lambda t: let(all_spans(t, allowed), lambda s: redact(t, s)))
    stored = docs.withColumns({"__clean": clean})
    changed = {"text": F.col("__clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.equal_null(F.col("__clean"), F.col("text")), F.col("n_chars")).otherwise(
            F.length("__clean").cast(docs.schema["n_chars"].dataType)
        )
    return stored.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, and counts of the known forms."""
    docs = read_documents(spark, data_dir)
    text = text_of(docs)
    forms = known_forms(text)
    found = docs.select("doc_id", *[spans.alias(kind) for kind, spans in forms.items()], entropy_spans(text).alias("entropy"))
    base = F.concat(*[F.col(kind) for kind in forms])
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in forms],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.concat(base, F.col("entropy"))).alias("spans"),
    )
