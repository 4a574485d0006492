"""Distinct delivered orders of any period, from one stored sketch per day.

Counts of distinct orders can't be added up: an order sent again on another day
would count twice. A sketch of each day's order numbers can be merged instead,
so a period's count needs the sketches of its days and no delivered line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.landing import first_field_lines, landing_date

# 2^14 registers take up to 16 KB a day and give a standard error below 1%.
SKETCH_BITS = 14


def daily_order_sketches(landing: DataFrame) -> DataFrame:
    """One row per landing day (UTC) with a HyperLogLog sketch of its order numbers.

    Lines without an order number add nothing to their day.
    """
    key = F.when(F.col("order_number") != "", F.col("order_number"))
    return first_field_lines(landing).groupBy(landing_date("landed_at").alias("landing_date")).agg(F.hll_sketch_agg(key, F.lit(SKETCH_BITS)).alias("orders"))


def merged_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sketches with those of new deliveries, which may fall on stored days."""
    return stored.unionByName(new).groupBy("landing_date").agg(F.hll_union_agg("orders").alias("orders"))


def distinct_orders_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct orders delivered from ``first_day`` to ``last_day``, both included.

    One row per distinct period. A period without deliveries, with a missing
    bound, or that ends before it starts has 0 orders.
    """
    days = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    by_day = periods.select("first_day", "last_day").distinct().withColumn("landing_date", F.explode_outer(days))
    merged = by_day.join(sketches, "landing_date", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("orders").alias("orders"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("orders"), F.lit(0)).alias("approx_distinct_orders"))


def trailing_periods(sketches: DataFrame, lengths: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """Periods of each length in days that end on a day with deliveries."""
    length = F.explode(F.array(*[F.lit(n) for n in lengths]))
    ends = sketches.select(F.col("landing_date").alias("last_day"), length.alias("length"))
    return ends.select(F.date_sub("last_day", F.col("length") - 1).alias("first_day"), "last_day")
