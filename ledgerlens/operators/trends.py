"""Period-over-period building blocks over aggregated series.

A series is identified by ``keys`` (nullable text allowed: window partitions
and null-safe joins keep NULL as a value).  These operators run after the
aggregation, on one row per series and period, so their windows partition by
series and never hold raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def previous_row_change(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: str,
    prev_name: str = "prev_value",
    change_name: str = "change",
) -> DataFrame:
    """Add the previous row's value within each series and the change from it.

    Rows are ordered by ``order_col`` ascending with NULL last; the first row
    of a series has NULL previous value and change.
    """
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order_col))
    prev = F.lag(value).over(w)
    return df.withColumn(prev_name, prev).withColumn(change_name, F.col(value) - F.col(prev_name))


def fill_month_gaps(
    monthly: DataFrame,
    keys: Sequence[str],
    month_col: str = "month_start",
    value: str = "net_revenue",
    fill_value: Column | None = None,
) -> DataFrame:
    """Give every series a row for each month from its first to its last month.

    The calendar of each series is generated from its own first and last month
    with ``sequence`` and ``explode`` (no join against a global calendar), then
    left-joined to the present months on null-safe keys.  Months that had no
    rows get ``fill_value`` (default 0 cast to the value's type); months with
    rows keep their value, NULL included.
    """
    value_type = monthly.schema[value].dataType
    fill = fill_value if fill_value is not None else F.lit(0).cast(value_type)
    spans = monthly.groupBy(*keys).agg(
        F.min(month_col).alias("_first"), F.max(month_col).alias("_last")
    )
    calendar = spans.select(
        *keys,
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias(month_col),
    )
    present = monthly.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col(month_col).alias("_r_month"),
        F.col(value).alias("_r_value"),
        F.lit(True).alias("_r_present"),
    )
    cond = None
    for k in keys:
        part = calendar[k].eqNullSafe(present[f"_r_{k}"])
        cond = part if cond is None else cond & part
    cond = cond & (calendar[month_col] == present["_r_month"])
    joined = calendar.join(present, cond, "left")
    return joined.select(
        *keys,
        month_col,
        F.when(F.col("_r_present"), F.col("_r_value")).otherwise(fill).alias(value),
    )


def trend_labels(
    trend_rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    change: str = "change_trend",
    value: str = "net_revenue",
    label: str = "month",
) -> DataFrame:
    """Label each series by the signs of its non-NULL changes, in row order.

    First match wins: 'single' (no changes), 'declining' (all below 0),
    'growing' (all above 0), 'rebound' (last above 0 after an earlier fall),
    otherwise 'mixed'.  Also returns the last change and the label of the
    period with the highest value (earliest on ties).  One aggregation per
    series, with ``max_by``/``min_by`` instead of a second window.
    """
    # Sort keys that put NULL order values last, as the series order does.
    order_key = F.struct(F.col(order_col).isNull().alias("n"), F.col(order_col).alias("v"))
    has_change = F.col(change).isNotNull()
    peak_key = F.struct(F.col(value).alias("v"), F.col("_neg_order"))
    rows = trend_rows.withColumn("_order", order_key).withColumn(
        "_neg_order",
        F.struct(
            F.col(order_col).isNotNull().alias("n"),
            (-F.col(order_col)).alias("v"),
        ),
    )
    summary = rows.groupBy(*keys).agg(
        F.count_if(has_change).alias("_n"),
        F.count_if(F.col(change) < 0).alias("_neg"),
        F.count_if(F.col(change) > 0).alias("_pos"),
        F.max_by(F.col(change), F.when(has_change, F.col("_order"))).alias("last_change"),
        F.max_by(
            F.col(label), F.when(F.col(value).isNotNull(), peak_key)
        ).alias("peak_label"),
    )
    trend = (
        F.when(F.col("_n") == 0, "single")
        .when(F.col("_neg") == F.col("_n"), "declining")
        .when(F.col("_pos") == F.col("_n"), "growing")
        .when((F.col("last_change") > 0) & (F.col("_neg") > 0), "rebound")
        .otherwise("mixed")
    )
    return summary.select(*keys, trend.alias("trend"), "last_change", "peak_label")


def calendar_bounds(df: DataFrame, date_col: str = "date") -> tuple[dt.date, dt.date] | None:
    """First days of the earliest and latest months in the table (one scalar pair)."""
    row = df.agg(
        F.trunc(F.min(date_col), "month").alias("lo"), F.trunc(F.max(date_col), "month").alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def missing_months(
    df: DataFrame, keys: Sequence[str], date_col: str = "date", name: str = "month_start"
) -> DataFrame:
    """Months of the table's calendar in which a known series had no dated row.

    The calendar spans every month from the earliest to the latest date in the
    table.  Each series expands to that calendar with ``explode`` and the months
    it has are removed with a null-safe anti join.
    """
    dated = df.where(F.col(date_col).isNotNull())
    bounds = calendar_bounds(dated, date_col)
    present = dated.select(*keys, F.trunc(date_col, "month").alias(name)).distinct()
    if bounds is None:
        return present.limit(0)
    lo, hi = bounds
    series = present.select(*keys).distinct()
    calendar = series.select(
        *keys,
        F.explode(
            F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))
        ).alias(name),
    )
    cond = _null_safe_on(calendar, present, keys) & (calendar[name] == present[name])
    return calendar.join(present, cond, "left_anti")


def same_period_last_year(
    df: DataFrame,
    keys: Sequence[str],
    year: str,
    month: str,
    value: str,
    prev_name: str,
    change_name: str,
) -> DataFrame:
    """Add the value of the same month one year earlier and the change from it.

    A range frame of exactly one year back over the year column finds the
    matching row if it exists, without a self join.
    """
    w = (
        Window.partitionBy(*keys, month)
        .orderBy(F.col(year))
        .rangeBetween(-1, -1)
    )
    prev = F.max(value).over(w)
    return df.withColumn(prev_name, prev).withColumn(change_name, F.col(value) - F.col(prev_name))


def running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value: str, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per series up to and including each row."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_last(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(w))
