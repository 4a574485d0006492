"""Profiles: per-value means and counts in long form, column profiles, text
variants and numeric associations.

Wide profiles are computed in a single aggregation and turned into one row
per column with ``stack``, so each table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.measures import folded_text, trimmed_text


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def mean_by_each_factor(
    df: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Count and mean outcome for every value of every factor, in long form.

    Each row is expanded into one (factor, value) pair per factor with
    ``stack``; the map-side partial aggregation reduces the expansion to one
    row per factor and value before the shuffle.
    """
    pairs = ", ".join(f"{_sql_str(f)}, CAST({_quote(f)} AS STRING)" for f in factors)
    long = df.selectExpr(
        f"stack({len(factors)}, {pairs}) AS (factor, value)", _quote(outcome)
    )
    return long.groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n_students"), F.avg(outcome).alias("avg_exam_score")
    )


def mean_by_factor_pair(
    df: DataFrame, factor_a: str, factor_b: str, outcome: str
) -> DataFrame:
    """Count and mean outcome for every pair of values of two factors."""
    return df.groupBy(
        F.col(factor_a).alias("value_a"), F.col(factor_b).alias("value_b")
    ).agg(
        F.count(F.lit(1)).alias("n_students"), F.avg(outcome).alias("avg_exam_score")
    ).select(
        F.lit(factor_a).alias("factor_a"),
        "value_a",
        F.lit(factor_b).alias("factor_b"),
        "value_b",
        "n_students",
        "avg_exam_score",
    )


def null_and_width_profile(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Per column: row count, NULL count, and text values over the declared width.

    ``n_too_long`` is NULL for columns without a declared width.
    """
    cols = df.columns
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        if c in widths:
            aggs.append(F.count_if(F.length(c) > widths[c]).alias(f"_long{i}"))
    wide = df.agg(*aggs)
    parts = []
    for i, c in enumerate(cols):
        long_expr = f"_long{i}" if c in widths else "CAST(NULL AS BIGINT)"
        parts.append(f"{_sql_str(c)}, _rows, _null{i}, {long_expr}")
    return wide.selectExpr(
        f"stack({len(cols)}, {', '.join(parts)}) AS (column_name, n_rows, n_null, n_too_long)"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, longest text.

    Distinct counts are exact.  Each value is tagged with its column and cast
    to text (exact for strings, and one-to-one for numbers and dates), the
    pairs are de-duplicated with a partial aggregation and counted per column.
    """
    cols = df.columns
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        if c in text_cols:
            aggs.append(F.max(F.length(c)).alias(f"_len{i}"))
    wide = df.agg(*aggs)
    parts = []
    for i, c in enumerate(cols):
        len_expr = f"CAST(_len{i} AS INT)" if c in text_cols else "CAST(NULL AS INT)"
        parts.append(f"{_sql_str(c)}, _rows, _null{i}, {len_expr}")
    basics = wide.selectExpr(
        f"stack({len(cols)}, {', '.join(parts)}) AS (column_name, n_rows, n_null, max_length)"
    )
    tagged = ", ".join(f"{_sql_str(c)}, CAST({_quote(c)} AS STRING)" for c in cols)
    distincts = (
        df.selectExpr(f"stack({len(cols)}, {tagged}) AS (column_name, value)")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    out = basics.join(distincts, "column_name", "left").select(
        "column_name",
        "n_rows",
        "n_null",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "max_length",
    )
    return out


def spelling_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column and stored spelling, with the spelling's normalized form."""
    tagged = ", ".join(f"{_sql_str(c)}, {_quote(c)}" for c in columns)
    return (
        df.selectExpr(f"stack({len(columns)}, {tagged}) AS (column_name, spelling)")
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normalized", folded_text("spelling"))
    )


def respellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored spellings that differ from their column's standard one, and that one.

    Spellings that share a normalized form take the most frequent of them,
    surrounding white space removed; on a tie, the first in code point order.
    The standard of a blank spelling is NULL.
    """
    trimmed = spelling_counts(df, columns).withColumn("trimmed", trimmed_text("spelling"))
    same = Window.partitionBy("column_name", "normalized", "trimmed")
    first = Window.partitionBy("column_name", "normalized").orderBy(F.desc("n_trimmed"), "trimmed")
    standard = F.when(F.col("normalized") != "", F.first("trimmed").over(first))
    return (
        trimmed.withColumn("n_trimmed", F.sum("n_rows").over(same))
        .select("column_name", "spelling", standard.alias("standard"))
        .where(~F.col("standard").eqNullSafe(F.col("spelling")))
    )


def text_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spellings that share a normalized form with at least one other spelling.

    Normalized means surrounding white space removed and letters lower-cased.
    Counting spellings per column is one partial aggregation; the comparison of
    spellings runs on those counts, one window per normalized form.
    """
    w = Window.partitionBy("column_name", "normalized")
    return (
        spelling_counts(df, columns).withColumn("_k", F.count(F.lit(1)).over(w))
        .where(F.col("_k") >= 2)
        .select("column_name", "spelling", "normalized", "n_rows")
    )


def association(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Least-squares slope and Pearson correlation of ``outcome`` on each factor.

    Each factor uses the rows where it and the outcome are both present.  All
    moments come from one aggregation of Spark's numerically stable
    co-moment aggregates; slope and correlation are NULL with fewer than two
    rows or a zero variance.
    """
    y = F.col(outcome)
    aggs: list[Column] = []
    for i, f in enumerate(factors):
        x = F.col(f).cast("double")
        xm = F.when(y.isNotNull(), x)
        ym = F.when(x.isNotNull(), y.cast("double"))
        aggs += [
            F.count(xm).alias(f"_n{i}"),
            F.covar_pop(xm, ym).alias(f"_cxy{i}"),
            F.var_pop(xm).alias(f"_vx{i}"),
            F.var_pop(ym).alias(f"_vy{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"{_sql_str(f)}, _n{i}, _cxy{i}, _vx{i}, _vy{i}" for i, f in enumerate(factors))
    long = wide.selectExpr(f"stack({len(factors)}, {parts}) AS (factor, n, cxy, vx, vy)")
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return long.select(
        "factor",
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("cxy") / F.col("vx")).alias("slope"),
        F.when(ok, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
    )
