"""Text normalisation for identifiers, cities, platforms and codes.

Each rule is written once as Spark SQL text (the ``*_sql`` functions, taking
a SQL expression and returning one) and exposed as a ``Column``. Building a
whole column from one SQL expression keeps plan construction cheap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the spaces U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
# Spark's plain trim only removes the ASCII space.
WHITESPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A word starts at the beginning of the text or after white space or one of
# the characters - . / (
WORD_BREAK_AFTER = r"(?U)(?<=[\s\-./(])"

# Canonical purchase channels and the spellings that map onto them.
CANONICAL_PLATFORMS = ["app", "web", "touch"]
PLATFORM_SYNONYMS = {"mobile": "app", "mobile app": "app", "desktop": "web"}


def sql_text(value: str) -> str:
    """A Spark SQL raw string literal (no escape processing)."""
    if "'" in value:
        raise ValueError("literal must not contain a quote")
    return f"r'{value}'"


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _expr(column) -> str:
    return f"`{column}`" if isinstance(column, str) else column


def _escaped(chars: str) -> str:
    return "".join(f"\\u{ord(c):04x}" for c in chars)


def trim_ws_sql(expr: str) -> str:
    """Strip leading and trailing Unicode white space (a character-set trim,
    about twice as fast as the equivalent regular expression)."""
    return f"trim(BOTH '{_escaped(WHITESPACE)}' FROM {expr})"


def title_case_sql(expr: str) -> str:
    words = f"split(lower({trim_ws_sql(expr)}), {sql_text(WORD_BREAK_AFTER)})"
    return f"array_join(transform({words}, w -> concat(upper(substring(w, 1, 1)), substring(w, 2))), '')"


def blank_to_null_sql(expr: str) -> str:
    return f"nullif({trim_ws_sql(expr)}, '')"


def canonical_platform_sql(expr: str) -> str:
    key = f"lower({trim_ws_sql(expr)})"
    branches = " ".join(f"WHEN {key} = '{s}' THEN '{t}'" for s, t in PLATFORM_SYNONYMS.items())
    return f"CASE WHEN {key} IN ({_sql_list(CANONICAL_PLATFORMS)}) THEN {key} {branches} END"


def platform_unknown_sql(expr: str) -> str:
    known = CANONICAL_PLATFORMS + list(PLATFORM_SYNONYMS)
    return f"coalesce(NOT lower({trim_ws_sql(expr)}) IN ({_sql_list(known)}), false)"


def trim_ws(col) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    if isinstance(col, Column):
        return F.trim(col, F.lit(WHITESPACE))
    return F.expr(trim_ws_sql(_expr(col)))


def title_case(col: str) -> Column:
    """Trim, lower-case, then upper-case the first letter of every word.

    Unlike ``initcap``, a word also starts after '-', '.', '/' or '(' so
    'STOKE-on-trent' becomes 'Stoke-On-Trent'.
    """
    return F.expr(title_case_sql(_expr(col)))


def blank_to_null(col: str) -> Column:
    """Trim, and turn an empty result into NULL; case is kept."""
    return F.expr(blank_to_null_sql(_expr(col)))


def canonical_platform(col: str) -> Column:
    """Map a raw platform to app, web or touch; anything else becomes NULL."""
    return F.expr(canonical_platform_sql(_expr(col)))


def platform_unknown(col: str) -> Column:
    """True only for a non-NULL platform that no rule recognises (empty included)."""
    return F.expr(platform_unknown_sql(_expr(col)))


def short_digest(col: str) -> list[Column]:
    """Two columns, 96 bits together, that stand for a text where rows are only
    told apart, as ids take several times the room. NULL stays NULL."""
    known = F.col(col).isNotNull()
    return [F.when(known, F.xxhash64(col)).alias("_digest"), F.when(known, F.hash(col)).alias("_digest_2")]
