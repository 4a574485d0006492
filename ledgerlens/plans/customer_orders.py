"""What customers order together, and for how long they keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def parts_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Sets of two or more parts that recur in the same orders.

    ``lines`` has ``l_orderkey`` and ``l_partkey``. Returns ``parts``
    (ascending), ``n_orders`` and ``lift`` (how many times more often the set
    occurs than independent parts would) for each set in at least
    ``min_orders`` orders, unless a larger one occurs in all of them too.

    Sets grow by one part at a time and are closed at once: all parts that the
    set's orders have in common join it. A set is only grown by parts after the
    last one it was grown by, and dropped if an earlier part would join, so each
    is found once and a large order that recurs doesn't yield all its subsets.
    Equal orders count as one with a weight, parts in fewer than ``min_orders``
    orders are left out first, and all counts are partially aggregated.
    """
    bought = lines.where("l_orderkey IS NOT NULL AND l_partkey IS NOT NULL").select("l_orderkey", F.col("l_partkey").cast("long").alias("part")).distinct()
    bought = checkpointed(bought)
    total = bought.select(F.count_distinct("l_orderkey")).scalar()
    frequent = checkpointed(bought.groupBy("part").agg(F.count("*").alias("n_part")).where(F.col("n_part") >= min_orders))
    orders = bought.join(frequent, "part").groupBy("l_orderkey").agg(F.array_sort(F.collect_list("part")).alias("order")).where("size(order) > 1")
    orders = orders.groupBy("order").agg(F.count("*").alias("weight"))
    rows = checkpointed(orders.select(F.array().cast("array<long>").alias("set"), F.lit(None).cast("long").alias("last"), "order", "weight"))
    found = []
    while not rows.isEmpty():
        later = F.filter("order", lambda part: (F.col("last").isNull() | (part > F.col("last"))) & ~F.array_contains("set", part))
        grown = rows.select("set", "order", "weight", F.explode(later).alias("by"))
        sizes = grown.groupBy("set", "by").agg(F.sum("weight").alias("n_orders")).where(F.col("n_orders") >= min_orders)
        grown = checkpointed(grown.join(sizes, ["set", "by"]))
        shared = grown.select("set", "by", "n_orders", "weight", F.explode("order").alias("part")).groupBy("set", "by", "n_orders", "part").agg(F.sum("weight").alias("n")).where("n = n_orders")
        closed = shared.groupBy("set", "by", "n_orders").agg(F.array_sort(F.collect_list("part")).alias("closed"))
        earlier = F.exists("closed", lambda part: (part < F.col("by")) & ~F.array_contains("set", part))
        closed = checkpointed(closed.where(~earlier))
        found.append(closed.where("size(closed) > 1").select(F.col("closed").alias("parts"), "n_orders"))
        rows = checkpointed(grown.join(closed.drop("n_orders"), ["set", "by"]).where("size(order) > size(closed)").select(F.col("closed").alias("set"), F.col("by").alias("last"), "order", "weight"))
    sets = lines.sparkSession.createDataFrame([], "parts array<long>, n_orders long")
    for level in found:
        sets = sets.unionByName(level)
    shares = sets.select("parts", "n_orders", F.explode("parts").alias("part")).join(frequent, "part")
    return shares.groupBy("parts", "n_orders").agg(F.product(F.col("n_part") / total).alias("chance")).select("parts", "n_orders", (F.col("n_orders") / (total * F.col("chance"))).alias("lift"))


def customer_activity_survival(orders: DataFrame, inactive_days: int = 365) -> DataFrame:
    """Share of customers who keep ordering beyond each number of days.

    ``orders`` has ``o_custkey`` and ``o_orderdate``. A customer who hasn't
    ordered for more than ``inactive_days`` before the latest order of all has
    stopped, after the days between their first and last order. The others count
    as active for as long as they have been seen, and never as stopped (the
    Kaplan-Meier estimate). Returns ``days``, ``n_at_risk``, ``n_stopped`` and
    ``survival`` for each duration at which someone stopped. Customers are
    aggregated first; the running figures cover one row per duration.
    """
    known = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL").select("o_custkey", F.to_date("o_orderdate").alias("day"))
    customers = known.groupBy("o_custkey").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    stopped = F.datediff(known.select(F.max("day")).scalar(), "last") > inactive_days
    durations = customers.groupBy(F.datediff("last", "first").alias("days")).agg(F.count("*").alias("n"), F.count_if(stopped).alias("n_stopped"))
    at_risk = durations.withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("days"))))
    survival = F.product(1 - F.col("n_stopped") / F.col("n_at_risk")).over(Window.orderBy("days"))
    return at_risk.where("n_stopped > 0").select("days", "n_at_risk", "n_stopped", survival.alias("survival"))
