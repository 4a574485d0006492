"""Ranking building blocks: per-group ranks, top and bottom k, top n, and a
global dense rank that does not funnel the table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

# Rows that a lookup table may have to be sent to every task.
LOOKUP_ROWS = 100_000


def _order(col: str, descending: bool) -> Column:
    # Descending puts NULL first and ascending puts it last, as the reports'
    # database does; the same NULL order is used everywhere.
    return F.desc_nulls_first(col) if descending else F.asc_nulls_last(col)


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    measure: str,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Add a gapped rank (1, 1, 3) of ``measure`` within each partition."""
    w = Window.partitionBy(*partition_by).orderBy(_order(measure, descending))
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    measure: str,
    k: int,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked ``k`` or better within their group, ties kept.

    Filtering directly on ``rank`` lets Spark plan a ``WindowGroupLimit``,
    which trims each group before and after the shuffle.
    """
    return rank_within(df, partition_by, measure, descending, name).where(
        F.col(name) <= k
    )


def both_ends_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    measure: str,
    high_name: str = "highest_ranking",
    low_name: str = "lowest_ranking",
) -> DataFrame:
    """Rows that rank first in either direction within their group."""
    w_hi = Window.partitionBy(*partition_by).orderBy(_order(measure, True))
    w_lo = Window.partitionBy(*partition_by).orderBy(_order(measure, False))
    return (
        df.withColumn(high_name, F.rank().over(w_hi).cast("bigint"))
        .withColumn(low_name, F.rank().over(w_lo).cast("bigint"))
        .where((F.col(high_name) == 1) | (F.col(low_name) == 1))
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows in the given order (planned as a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def dense_rank_prefix(
    df: DataFrame,
    measure: str,
    n: int,
    tiebreak: Sequence[str] = (),
    name: str = "dense_rank",
) -> DataFrame:
    """The first ``n`` rows by ``measure`` descending (NULL first), densely ranked.

    A sorted prefix of the table holds every value ranked above its last row,
    so dense ranks computed on the prefix equal the table-wide ones.  Each
    task keeps its own top ``n`` and only those are merged, instead of sending
    every row to one partition for a global window.
    """
    order = [F.desc_nulls_first(measure)] + [F.asc_nulls_last(c) for c in tiebreak]
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(F.desc_nulls_first(measure))
    return head.withColumn(name, F.dense_rank().over(w).cast("bigint"))


def small_lookup(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast when counting shows that it is small.

    A larger one joins as it is, and adaptive execution splits skewed keys.
    """
    table = checkpointed(table)
    return F.broadcast(table) if table.count() <= LOOKUP_ROWS else table


def value_positions(
    values: DataFrame, measure: str, weight: str | None = None, descending: bool = True
) -> DataFrame:
    """Position of each distinct value in sorted order, plus cumulative weight.

    ``values`` has one row per distinct value of ``measure`` (NULL allowed)
    and optionally a ``weight`` column (a row count).  Adds ``position`` (1 for
    the first value; NULL sorts first descending, last ascending) and, when
    ``weight`` is given, ``cum_weight``: the total weight of this value and
    all values before it.

    The values are range-partitioned and sorted once and written to the shared
    checkpoint folder, each with its partition and place in it, so recomputed
    tasks see the same ranges.  Totals per partition, one row each, then shift
    the places within partitions to places in the whole order.
    """
    placed = values.orderBy(_order(measure, descending)).withColumn("_id", F.monotonically_increasing_id())
    # The id holds the partition's number above 33 bits of the row's place.
    placed = checkpointed(placed).withColumn("_range", F.shiftright("_id", 33))
    totals = [F.count(F.lit(1)).alias("_n")]
    if weight is not None:
        totals.append(F.sum(weight).alias("_w"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(*totals)
    offsets = offsets.select(
        "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in offsets.columns[1:]]
    )
    out = placed.join(F.broadcast(offsets), "_range")
    place = F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    out = out.withColumn("position", (place + F.col("_n_before")).cast("bigint"))
    if weight is not None:
        upto = Window.partitionBy("_range").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn("cum_weight", F.sum(weight).over(upto) + F.col("_w_before"))
    return out.drop("_id", "_range", "_n_before", "_w_before")


def dense_rank_all(df: DataFrame, measure: str, descending: bool = True, name: str = "dense_rank") -> DataFrame:
    """Dense rank of every row by ``measure`` over the whole table.

    The dense rank of a row is the position of its value among the distinct
    values.  Distinct values are found with a partial aggregation, positioned
    by :func:`value_positions`, and joined back on the value.
    """
    ranked = value_positions(df.select(measure).distinct(), measure, descending=descending)
    return _join_rank(df, ranked.select(F.col(measure).alias("_value"), F.col("position").alias(name)), measure)


def global_rank(df: DataFrame, measure: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Gapped rank (1, 1, 3) of every row by ``measure`` over the whole frame.

    A row's rank is one plus the number of rows whose value sorts strictly
    before its own.  Distinct values with their row counts are positioned by
    :func:`value_positions`, and the rank is joined back on the value.
    """
    counts = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_w"))
    ranked = value_positions(counts, measure, weight="_w", descending=descending)
    rank = (F.col("cum_weight") - F.col("_w") + 1).cast("bigint")
    return _join_rank(df, ranked.select(F.col(measure).alias("_value"), rank.alias(name)), measure)


def _join_rank(df: DataFrame, ranked: DataFrame, measure: str) -> DataFrame:
    ranked = small_lookup(ranked)
    return df.join(ranked, df[measure].eqNullSafe(ranked["_value"]), "inner").drop("_value")


def running_totals(df: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its running total in the given order.

    Rows are sorted in ranges and saved with their place. Totals run within each
    range, and one row per range adds those of the ranges before it, so the
    table never passes through one task.
    """
    placed = checkpointed(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = offsets.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in columns])
    upto = Window.partitionBy("_range").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(upto) + F.col(f"_{c}_before") for c in columns}
    return placed.join(F.broadcast(offsets), "_range").withColumns(totals).select(*df.columns)
