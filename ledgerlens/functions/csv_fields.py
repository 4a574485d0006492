"""Column expressions that split delivered CSV lines and validate their fields.

A field that starts with a quote runs to the closing quote before the next
comma or the end (``""`` inside stands for one quote); any other field runs to
the next comma, and quotes inside it are ordinary text.  A field that starts
with a quote but has no such end is malformed, and its line counts as having
the wrong field count.  The patterns are possessive, so they never backtrack
and a field may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole quoted field.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
QUOTED_PATTERN = rf"\A{QUOTED}\z"
# A field: a quoted run that ends where the field does, or all up to a comma.
FIELD = rf"{QUOTED}(?=,|\z)|[^,]*+"

# Literal forms accepted by the typed columns.
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"
MONEY_PATTERN = r"\A[+-]?(?:\d++(?:\.\d{0,2})?|\.\d{1,2})\z"
# Stands for an amount with more digits than a decimal holds.
HUGE = "9" * 36


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_fields(line: Column) -> Column:
    """Array of raw field texts, quotes included; empty fields are kept.

    A line without any quote splits on every comma; only quoted lines pay for
    the quote-aware pattern.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), F.lit(1))
    )


def first_field(line: Column) -> Column:
    """Raw text of the line's first field, without splitting the rest."""
    return F.regexp_extract(line, rf"\A({FIELD})", 1)


def well_formed(fields: Column) -> Column:
    """True when every field that starts with a quote is one whole quoted run."""
    return F.forall(fields, lambda f: ~f.startswith('"') | f.rlike(QUOTED_PATTERN))


def unquote(field: Column) -> Column:
    """Field value: quotes removed and ``""`` undone; an unquoted empty field is NULL."""
    quoted = field.startswith('"') & field.rlike(QUOTED_PATTERN)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def parse_date(text: Column) -> Column:
    """Date for a real calendar date written yyyy-mm-dd, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_int(text: Column) -> Column:
    """32-bit integer for a signed or unsigned integer literal, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Exact decimal(38,2) for a plain decimal literal with at most two
    fractional digits, else NULL.  Range is checked separately; a literal with
    too many digits for the type counts as a huge amount."""
    value = F.coalesce(text.try_cast("decimal(38,2)"), F.lit(HUGE).cast("decimal(38,2)"))
    return F.when(text.rlike(MONEY_PATTERN), value)
