"""Financial business rules on published orders, in local currency.

A rule is a name, a predicate and evidence columns, defined once and used
both by the detail query (the offending lines) and by the scorecard (their
count). A predicate that evaluates to NULL is no violation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.functions import is_non_refunded, is_refunded
from voucherflow.schema import (
    AMOUNT_COLUMNS,
    COUNTRY,
    DATE,
    DISCOUNT,
    FX,
    GROSS,
    LIST_PRICE,
    MARGIN,
    ORDER,
    STATUS,
    VFM,
)

# Tolerances: a cent for comparisons between amounts; for the gross formula
# the larger of ten cents and 1% of the list price; the largest plausible
# FX rate; and the decimals at which two FX rates count as the same.
CENT = 0.01
GROSS_FORMULA_MIN = 0.10
GROSS_FORMULA_SHARE = 0.01
FX_MAX = 10000
FX_PLACES = 6


@dataclass(frozen=True)
class Rule:
    code: str
    title: str
    predicate: Column
    evidence: tuple

    @property
    def check_name(self) -> str:
        """Name used in the detail listing, e.g. 'F03 - negative list_price'."""
        return f"{self.code} - {self.title}"

    @property
    def score_name(self) -> str:
        """Name used in the scorecard, e.g. 'F03 · negative list_price'."""
        return f"{self.code} · {self.title}"


def _first_null_amount() -> Column:
    out = None
    for c in AMOUNT_COLUMNS:
        out = F.when(F.col(c).isNull(), F.lit(c)) if out is None else out.when(F.col(c).isNull(), F.lit(c))
    return out


def _any_null_amount() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in AMOUNT_COLUMNS])


def order_rules() -> list[Rule]:
    """F01-F11, each checked line by line."""
    nr = is_non_refunded()
    refunded = is_refunded()
    lp, disc, gross, margin, vfm, fx = (F.col(c) for c in (LIST_PRICE, DISCOUNT, GROSS, MARGIN, VFM, FX))
    expected = lp - disc
    return [
        Rule("F01", "fx_rate out of range", (fx <= 0) | (fx > FX_MAX),
             (F.col(COUNTRY), fx.alias("failing_value"))),
        Rule("F02", "NULL financial column", _any_null_amount(),
             (_first_null_amount().alias("failing_column"),)),
        Rule("F03", "negative list_price", lp < 0, (lp.alias("failing_value"),)),
        Rule("F04", "negative discount", disc < 0, (disc.alias("failing_value"),)),
        Rule("F05", "discount exceeds list_price", nr & (disc > lp + CENT), (lp, disc)),
        Rule("F06", "gross_bookings formula mismatch",
             nr & (F.abs(gross - expected) > F.greatest(F.lit(GROSS_FORMULA_MIN), GROSS_FORMULA_SHARE * F.abs(lp))),
             (lp, disc, gross, expected.alias("expected_gross"))),
        Rule("F07", "refund with non-negative gross_bookings", refunded & (gross >= 0), (gross,)),
        Rule("F08", "non-refund with negative gross_bookings", nr & (gross < 0), (F.col(STATUS), gross)),
        Rule("F09", "positive margin/vfm on refunded row", refunded & ((margin > 0) | (vfm > 0)), (margin, vfm)),
        Rule("F10", "margin_1 exceeds gross_bookings", nr & (margin > gross + CENT), (gross, margin)),
        Rule("F11", "vfm exceeds margin_1", nr & (vfm > margin + CENT), (margin, vfm)),
    ]


FX_INCONSISTENT = "F12 - inconsistent fx_rate for same country + date"


def rule_by_code(code: str) -> Rule:
    return next(r for r in order_rules() if r.code == code)


def violations(orders: DataFrame, rule: Rule) -> DataFrame:
    """Offending lines of one rule with its check name and evidence."""
    return orders.where(F.coalesce(rule.predicate, F.lit(False))).select(
        F.lit(rule.check_name).alias("check_name"), F.col(ORDER), *rule.evidence
    )


def fx_inconsistent(orders: DataFrame, places: int = FX_PLACES) -> DataFrame:
    """Country-days whose rates, rounded to ``places``, take several values.

    Rows with a NULL country are ignored; a NULL date is a day of its own.
    """
    return (
        orders.where(F.col(COUNTRY).isNotNull())
        .groupBy(COUNTRY, DATE)
        .agg(
            F.count_distinct(F.round(F.col(FX), places)).alias("distinct_rates"),
            F.min(FX).alias("min_rate"),
            F.max(FX).alias("max_rate"),
        )
        .where(F.col("distinct_rates") > 1)
        .select(F.lit(FX_INCONSISTENT).alias("check_name"), COUNTRY, DATE, "distinct_rates", "min_rate", "max_rate")
    )


def financial_rule_audit(orders: DataFrame) -> DataFrame:
    """Every line or country-day breaking one of the twelve rules, tagged by rule.

    The eleven line rules share one scan: each line is expanded into the
    names of the rules it breaks.
    """
    rules = order_rules()
    broken = F.filter(
        F.array(*[F.when(F.coalesce(r.predicate, F.lit(False)), F.lit(r.check_name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    per_line = orders.select(
        F.explode(broken).alias("check_name"), F.col(ORDER), F.col(COUNTRY), F.col(DATE)
    )
    per_day = fx_inconsistent(orders).select(
        "check_name", F.lit(None).cast("string").alias(ORDER), COUNTRY, DATE
    )
    return per_line.unionByName(per_day)
