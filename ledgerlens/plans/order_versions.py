"""Reports over the versions of delivered orders: figures as once known, and taking a delivery back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.landing import checked_lines, landing_date, quarantined, sales_order_history, winning_versions
from ledgerlens.session import checkpointed
from ledgerlens.sources.schemas import SALES_COLUMNS


def revenue_as_known_on(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Delivered orders and their net revenue per warehouse, as known on each day.

    A version of an order counts from the day it landed until the day its next
    one did, so a correction may move an order to another warehouse. Days run
    from the first to the last delivery, in UTC. Each version adds to its first
    day and takes away from the day after its last; running totals of these
    changes, a row per warehouse and day with one, give all days between.
    """
    versions = sales_order_history(landing, sales).select("warehouse", "total", "payment_fee", landing_date("valid_from").alias("from"), landing_date("valid_to").alias("to"))
    steps = versions.select(
        "warehouse", "total", "payment_fee", F.explode(F.array(F.struct(F.col("from").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("to").alias("day"), F.lit(-1).alias("sign")))).alias("step")
    ).where("step.day IS NOT NULL")
    sign = F.col("step.sign")
    amounts = {c: F.sum(F.when(sign > 0, F.col(c)).otherwise(-F.col(c))) for c in ("total", "payment_fee")}
    daily = steps.groupBy("warehouse", F.col("step.day").alias("day")).agg(
        F.sum(sign).alias("n_orders"), *[F.coalesce(amount, F.lit(0)).alias(c) for c, amount in amounts.items()], *[F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0)).alias(f"n_{c}") for c in amounts]
    )
    by_day = Window.partitionBy("warehouse").orderBy("day")
    upto = {c: F.sum(c).over(by_day) for c in daily.columns[2:]}
    last = landing.select(F.max(landing_date("landed_at"))).scalar()
    known = daily.withColumns(upto | {"until": F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)}).where("n_orders > 0")
    revenue = F.when((F.col("n_total") > 0) & (F.col("n_payment_fee") > 0), F.col("total") - F.col("payment_fee"))
    return known.select(F.explode(F.sequence("day", "until")).alias("known_on"), "warehouse", "n_orders", revenue.cast("decimal(17,2)").alias("net_revenue"))


def latest_file(landing: DataFrame) -> str | None:
    """The file that landed last, by name if several did."""
    return landing.agg(F.max(F.struct("landed_at", "file_name"))["file_name"]).first()[0]


def without_files(landing: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Delivered lines except those of withdrawn files (``withdrawn`` has their ``file_name``)."""
    return landing.join(withdrawn, "file_name", "left_anti")


def withdraw_delivery(landing: DataFrame, sales: DataFrame, folder: str, file_name: str | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Take a delivered file back and say which orders that removes or changes.

    Writes to the new ``folder``: ``orders``, the order table with all other
    deliveries added; ``quarantine``, their rejected lines; and ``withdrawn``,
    the names of all withdrawn files. Pass that list to the next call, and leave
    its files out of later loads with :func:`without_files`. ``file_name``
    defaults to the file that landed last.

    Returns ``order_number``, ``change`` (``removed`` or ``replaced``),
    ``total_before`` and ``total_after``. Only orders whose winning line is in
    the file can change. A file that was withdrawn before changes nothing.
    """
    spark = landing.sparkSession
    file_name = latest_file(landing) if file_name is None else file_name
    withdrawn = spark.createDataFrame([], "file_name string") if withdrawn is None else withdrawn
    lines = checkpointed(checked_lines(without_files(landing, withdrawn), sales))
    before = winning_versions(lines).where(F.col("file_name") == F.lit(file_name))
    rest = lines.where(F.col("file_name") != F.lit(file_name))
    winners = checkpointed(winning_versions(rest))
    sales.select(*SALES_COLUMNS).unionByName(winners.select(*SALES_COLUMNS)).write.parquet(f"{folder}/orders")
    quarantined(rest, winners).write.parquet(f"{folder}/quarantine")
    withdrawn.unionByName(spark.createDataFrame([(file_name,)], "file_name string")).where("file_name IS NOT NULL").distinct().write.parquet(f"{folder}/withdrawn")
    values = F.struct(*SALES_COLUMNS)
    pairs = before.select("order_number", values.alias("old")).join(winners.select("order_number", values.alias("new")), "order_number", "left")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_number", F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("change"), F.col("old.total").alias("total_before"), F.col("new.total").alias("total_after")
    )
