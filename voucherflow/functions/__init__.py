"""Column expressions: casting, text normalisation and money helpers.

Each function takes and returns a ``Column`` built only from Spark built-ins,
so the expressions stay inside whole-stage code generation.
"""

from voucherflow.functions.casting import safe_date, safe_double
from voucherflow.functions.money import (
    is_non_refunded,
    is_refunded,
    month_start,
    round_to,
    to_usd,
)
from voucherflow.functions.text import (
    blank_to_null,
    canonical_platform,
    platform_unknown,
    short_digest,
    title_case,
    trim_ws,
)

__all__ = [
    "blank_to_null",
    "canonical_platform",
    "is_non_refunded",
    "is_refunded",
    "month_start",
    "platform_unknown",
    "round_to",
    "safe_date",
    "safe_double",
    "short_digest",
    "title_case",
    "to_usd",
    "trim_ws",
]
