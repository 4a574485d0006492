"""The most frequent values of a column with very many different ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(rows: DataFrame, group: str, column: str, min_share: float = 0.01) -> DataFrame:
    """Values that make up at least ``min_share`` of their group's values, with exact counts.

    Counting every value would shuffle one row per different value. A
    frequent-items sketch per group first names candidates in memory that
    depends on ``min_share`` alone; only those are then counted. A sketch that
    tracks m values is wrong by less than 3.5 / m of all values. With
    m = 7 / min_share, no value at the threshold is missed, and at most
    2 / min_share values can seem to reach it.

    Returns ``group``, ``value``, ``n`` and ``share``. Missing values are left out
    of counts and shares; rows without a group form one of their own. Repeated
    rows count each time.
    """
    values = rows.select(F.col(group).alias("_group"), F.col(column).alias("_value")).where("_value IS NOT NULL")
    seeming, tracked = math.ceil(2 / min_share), math.ceil(7 / min_share)
    sketched = values.groupBy("_group").agg(F.count("*").alias("_all"), F.expr(f"approx_top_k(_value, {seeming}, {tracked})").alias("_top"))
    candidates = sketched.select(F.col("_group").alias("_in"), "_all", F.explode("_top.item").alias("_item"))
    found = values.join(candidates, F.col("_group").eqNullSafe(F.col("_in")) & (F.col("_value") == F.col("_item")))
    counts = found.groupBy("_group", "_value", "_all").agg(F.count("*").alias("n")).withColumn("share", F.col("n") / F.col("_all"))
    return counts.where(F.col("share") >= min_share).select(F.col("_group").alias(group), F.col("_value").alias("value"), "n", "share")
