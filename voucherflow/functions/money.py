"""Currency conversion, status predicates, rounding and month keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow.schema import FX, STATUS

REFUNDED = "refunded"


def to_usd(amount: str, rate: str = FX) -> Column:
    """Local-currency amount times the row's own FX rate, unrounded."""
    return F.col(amount) * F.col(rate)


def is_refunded(status: str = STATUS) -> Column:
    """True for a refunded line; NULL when the status is NULL."""
    return F.col(status) == REFUNDED


def is_non_refunded(status: str = STATUS) -> Column:
    """True when the status is known and not 'refunded' (NULL status is excluded)."""
    return F.col(status).isNotNull() & (F.col(status) != REFUNDED)


def round_to(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(col, places)


def month_start(col: Column) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(col, "month")
