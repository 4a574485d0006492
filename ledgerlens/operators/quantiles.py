"""Exact and approximate percentiles.

Exact percentiles use the nearest-rank rule: for a fraction q of n values,
the smallest stored value v with at least q * n values at most v.  They are
computed from value counts (one partial aggregation), so a group holding a
third of all rows costs one row per distinct value, not per row; the counts
are then ordered within each group to get cumulative counts.  The comparison
with q * n is done in exact decimals.

Approximate percentiles use Spark's mergeable quantile sketch
(``percentile_approx``), whose rank error is at most 1 / accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import value_positions


def _q_lit(q: float):
    return F.lit(Decimal(str(q))).cast("decimal(10,8)")


def exact_percentiles_by_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
) -> DataFrame:
    """Nearest-rank percentiles of ``value`` per group, over non-NULL values.

    One row per group with at least one non-NULL value; percentiles keep the
    value's type, since each is an actual stored value.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w_cum = (
        Window.partitionBy(*group)
        .orderBy(F.col(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_all = Window.partitionBy(*group)
    cum = counts.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn(
        "_n", F.sum("_c").over(w_all)
    )
    aggs = [F.first("_n").alias(count_name)]
    for q, name in zip(qs, names):
        reached = F.col("_cum").cast("decimal(20,0)") >= _q_lit(q) * F.col("_n")
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def exact_percentiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    count_name: str = "n",
) -> DataFrame:
    """Nearest-rank percentiles over the whole table, one row per q.

    Distinct values with their counts are ordered with
    :func:`ledgerlens.operators.ranking.value_positions`, which splits large
    value sets into ranges instead of one window partition.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    placed = value_positions(counts, value, weight="_c", descending=False)
    totals = placed.agg(F.sum("_c").alias("_n"))
    n = totals.first()["_n"] or 0
    aggs = []
    for i, q in enumerate(qs):
        reached = F.col("cum_weight").cast("decimal(20,0)") >= _q_lit(q) * F.lit(n)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(f"_p{i}"))
    if n == 0:
        return (
            df.sparkSession.createDataFrame([], f"q double, {value} double, {count_name} bigint")
        )
    wide = placed.agg(*aggs)
    stacked = ", ".join(f"CAST({q!r} AS DOUBLE), _p{i}" for i, q in enumerate(qs))
    return wide.selectExpr(
        f"stack({len(qs)}, {stacked}) AS (q, {value})",
    ).withColumn(count_name, F.lit(n).cast("bigint"))


def approx_percentiles_by_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
    accuracy: int = 10_000,
) -> DataFrame:
    """Sketch-based percentiles per group; rank error at most 1 / ``accuracy``."""
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, list(qs), accuracy).alias("_ps"),
    )
    return agg.select(
        *group,
        count_name,
        *[F.col("_ps")[i].alias(name) for i, name in enumerate(names)],
    )
