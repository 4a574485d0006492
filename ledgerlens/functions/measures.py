"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact means: a sum is widened to decimal(38,18) before the
# division so that rounding the quotient to 2 places is never a double rounding.
_MEAN_TYPE = "decimal(38,18)"


def net_revenue(total: str = "total", fee: str = "payment_fee") -> Column:
    """Sum of totals minus sum of fees, the fee read as an amount.

    Two separate sums, each skipping NULLs; the result is NULL when either sum
    has no non-NULL input.  On decimal(6,2) money this is decimal(17,2).
    """
    return F.sum(total) - F.sum(fee)


def fee_as_rate(total: str = "total", fee: str = "payment_fee") -> Column:
    """Sum of total times fee over rows where both are present (decimal(23,4))."""
    return F.sum(F.col(total) * F.col(fee))


def exact_mean(col: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean of the non-NULL values, rounded once, halves away from zero.

    Spark's decimal ``avg`` rounds the quotient to a fixed scale before any
    later ``round``, which can round twice; dividing a widened sum keeps the
    quotient exact to 18 places first.
    """
    c = F.col(col) if isinstance(col, str) else col
    quotient = F.try_divide(F.sum(c.cast(_MEAN_TYPE)), F.count(c))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def asc(col: str) -> Column:
    """Ascending with NULL last, as the reports' database orders."""
    return F.asc_nulls_last(col)


def desc(col: str) -> Column:
    """Descending with NULL first, as the reports' database orders."""
    return F.desc_nulls_first(col)


def summer_month_label(date: str = "date") -> Column:
    """'June' for month 6, 'July' for month 7, 'August' for anything else.

    A NULL date falls into 'August' too, as the CASE expression it mirrors
    has no NULL branch.
    """
    m = F.month(date)
    return F.when(m == 6, "June").when(m == 7, "July").otherwise("August")


def padded_month_name(date: str = "date", width: int = 9) -> Column:
    """English month name blank-padded to ``width`` characters ('May      ')."""
    return F.rpad(F.date_format(date, "MMMM"), width, " ")


def month_start(date: str = "date") -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


# Study-hour bands of the banded-mean report, in declared order:
# (label, lowest hour, highest hour); anything else is the fallback band.
STUDY_BANDS = [
    ("1-5 hours", 1, 5),
    ("6-10 hours", 6, 10),
    ("11-15 hours", 11, 15),
]
STUDY_BAND_FALLBACK = "16+ hours"


def band_label(
    col: str,
    bands: Sequence[tuple[str, int, int]] = STUDY_BANDS,
    fallback: str = STUDY_BAND_FALLBACK,
) -> Column:
    """First band whose inclusive range holds the value; else ``fallback``.

    NULL, zero and negative values get the fallback label.
    """
    expr = None
    for label, lo, hi in bands:
        cond = F.col(col).between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(fallback) if expr is not None else F.lit(fallback)


def trimmed_text(col: str) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def folded_text(col: str) -> Column:
    """Text with surrounding white space removed and letters lower-cased."""
    return F.lower(trimmed_text(col))


def normalized_text(col: str) -> Column:
    """:func:`folded_text`, with an empty result as NULL, so blank and
    missing values group together."""
    folded = folded_text(col)
    return F.when(folded == "", F.lit(None).cast("string")).otherwise(folded)
