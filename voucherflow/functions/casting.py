"""Safe casts from feed text: malformed values become NULL, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow.functions.text import _expr, sql_text, trim_ws_sql

# Both patterns end in \z, the very end of the text: Java's $ would also
# match before a final line terminator such as U+2029.

# A calendar day written exactly as four-digit year, month and day.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Optional sign, digits with at most one decimal point, optional exponent.
# Spark's own cast would also accept NaN, inf, '1.5d' and hex floats.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _checked_sql(expr: str, pattern: str, convert) -> str:
    """``convert`` applied to the trimmed text when it matches ``pattern``.

    Neither pattern admits white space, so text that already matches needs no
    trimming; only the rest pays for the Unicode trim, which costs more than
    the match itself.
    """
    t = trim_ws_sql(expr)
    p = sql_text(pattern)
    return f"CASE WHEN {expr} RLIKE {p} THEN {convert(expr)} WHEN {t} RLIKE {p} THEN {convert(t)} END"


def safe_date_sql(expr: str) -> str:
    return _checked_sql(expr, ISO_DAY, lambda e: f"try_to_date({e}, 'yyyy-MM-dd')")


def safe_double_sql(expr: str) -> str:
    return _checked_sql(expr, DECIMAL_NUMBER, lambda e: f"try_cast({e} AS DOUBLE)")


def safe_date(col) -> Column:
    """Parse a trimmed ``YYYY-MM-DD`` text naming a real day; else NULL."""
    return F.expr(safe_date_sql(_expr(col)))


def safe_double(col) -> Column:
    """Parse a trimmed plain or exponent decimal number; else NULL."""
    return F.expr(safe_double_sql(_expr(col)))
