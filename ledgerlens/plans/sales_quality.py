"""Checks and distributions over the typed order table: column profiles,
spelling variants, unusual fees, inconsistent totals and order-total
percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.profiles import column_profile, respellings, text_variants
from ledgerlens.operators.quantiles import (
    approx_percentiles_by_group,
    exact_percentiles_by_group,
)
from ledgerlens.operators.ranking import small_lookup
from ledgerlens.session import checkpointed
from ledgerlens.sources.schemas import SALES_CATEGORY_COLUMNS, SALES_COLUMNS


def sales_column_profile(sales: DataFrame) -> DataFrame:
    """Per column of the order table: rows, NULLs, distinct values, longest text."""
    return column_profile(sales.select(*SALES_COLUMNS))


def text_variant_report(sales: DataFrame) -> DataFrame:
    """Category values stored under spellings that differ only in case or blanks."""
    return text_variants(sales, SALES_CATEGORY_COLUMNS)


def standardize_sales_table(sales: DataFrame) -> DataFrame:
    """The order table with one spelling of each warehouse, client type, product line and payment.

    Only the few spellings that change are looked up, so orders keep their
    place unless a column has very many of them.
    """
    changes = checkpointed(respellings(sales, SALES_CATEGORY_COLUMNS))
    for c in SALES_CATEGORY_COLUMNS:
        own = changes.where(F.col("column_name") == c)
        own = small_lookup(own.select(F.col("spelling").alias(c), F.col("standard").alias("_standard"), F.lit(True).alias("_changed")))
        spelling = F.when(F.col("_changed"), F.col("_standard")).otherwise(F.col(c))
        sales = sales.join(own, c, "left").withColumn(c, spelling).drop("_standard", "_changed")
    return sales.select(*SALES_COLUMNS)


def usual_fees(sales: DataFrame) -> DataFrame:
    """Most frequent fee per payment method; the smallest fee on a tie.

    Counts per (payment, fee) come from a partial aggregation; the pick per
    method is a second aggregation over those few rows.
    """
    counts = (
        sales.where(F.col("payment").isNotNull() & F.col("payment_fee").isNotNull())
        .groupBy("payment", "payment_fee")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return counts.groupBy("payment").agg(
        F.max_by("payment_fee", F.struct(F.col("_c"), -F.col("payment_fee"))).alias("usual_fee")
    )


def payment_fee_anomalies(sales: DataFrame) -> DataFrame:
    """Orders whose fee differs from the usual fee of their payment method.

    The usual-fee table has one row per payment method, so orders are looked
    up in it where they are instead of being shuffled by payment method.
    """
    usual = small_lookup(usual_fees(sales))
    rows = sales.where(F.col("payment").isNotNull() & F.col("payment_fee").isNotNull()).select(
        "order_number", "payment", "payment_fee"
    )
    return (
        rows.join(usual, "payment")
        .where(F.col("payment_fee") != F.col("usual_fee"))
        .select("order_number", "payment", "payment_fee", "usual_fee")
    )


def price_consistency_check(sales: DataFrame) -> DataFrame:
    """Orders whose stored total differs from quantity times unit price (exact)."""
    expected = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (
        sales.where(
            F.col("quantity").isNotNull()
            & F.col("unit_price").isNotNull()
            & F.col("total").isNotNull()
        )
        .select("order_number", "quantity", "unit_price", "total", expected.alias("expected_total"))
        .where(F.col("total") != F.col("expected_total"))
        .withColumn("difference", F.col("total") - F.col("expected_total"))
    )


def order_total_percentiles(sales: DataFrame) -> DataFrame:
    """Nearest-rank 50th, 90th and 99th percentiles of order totals per warehouse."""
    return exact_percentiles_by_group(
        sales, ["warehouse"], "total", (0.5, 0.9, 0.99), ("p50", "p90", "p99"), "n_orders"
    ).select("warehouse", "n_orders", "p50", "p90", "p99")


def approx_order_total_quantiles(sales: DataFrame) -> DataFrame:
    """Sketch-based 50th, 90th and 99th percentiles of totals per warehouse."""
    return approx_percentiles_by_group(
        sales, ["warehouse"], "total", (0.5, 0.9, 0.99), ("p50", "p90", "p99"), "n_orders"
    )


# Equivalent SQL over a ``part_sales`` view (DuckDB dialect).

SALES_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
    f"COUNT(DISTINCT {c}) AS n_distinct, "
    + (f"CAST(max(length({c})) AS INT)" if c in ("order_number", "warehouse", "client_type", "product_line", "payment") else "CAST(NULL AS INT)")
    + " AS max_length FROM part_sales"
    for c in SALES_COLUMNS
)

TEXT_VARIANT_REPORT_SQL = r"""
WITH v AS (
  SELECT 'warehouse' AS column_name, warehouse AS spelling FROM part_sales
  UNION ALL SELECT 'client_type', client_type FROM part_sales
  UNION ALL SELECT 'product_line', product_line FROM part_sales
  UNION ALL SELECT 'payment', payment FROM part_sales),
s AS (
  SELECT column_name, spelling, lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS normalized,
         COUNT(*) AS n_rows
  FROM v WHERE spelling IS NOT NULL GROUP BY column_name, spelling)
SELECT column_name, spelling, normalized, n_rows FROM s
QUALIFY COUNT(*) OVER (PARTITION BY column_name, normalized) >= 2
"""

PAYMENT_FEE_ANOMALIES_SQL = """
WITH c AS (
  SELECT payment, payment_fee, COUNT(*) AS n FROM part_sales
  WHERE payment IS NOT NULL AND payment_fee IS NOT NULL GROUP BY ALL),
u AS (
  SELECT payment, payment_fee AS usual_fee FROM c
  QUALIFY ROW_NUMBER() OVER (PARTITION BY payment ORDER BY n DESC, payment_fee ASC) = 1)
SELECT s.order_number, s.payment, s.payment_fee, u.usual_fee
FROM part_sales s JOIN u ON s.payment = u.payment
WHERE s.payment_fee IS NOT NULL AND s.payment_fee <> u.usual_fee
"""

PRICE_CONSISTENCY_CHECK_SQL = """
SELECT order_number, quantity, unit_price, total, quantity * unit_price AS expected_total,
       total - quantity * unit_price AS difference
FROM part_sales
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total IS NOT NULL
  AND total <> quantity * unit_price
"""

ORDER_TOTAL_PERCENTILES_SQL = """
WITH c AS (
  SELECT warehouse, total, COUNT(*) AS c FROM part_sales WHERE total IS NOT NULL GROUP BY ALL),
k AS (
  SELECT *, SUM(c) OVER (PARTITION BY warehouse ORDER BY total ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
            SUM(c) OVER (PARTITION BY warehouse) AS n
  FROM c)
SELECT warehouse, CAST(max(n) AS BIGINT) AS n_orders,
       min(total) FILTER (WHERE cum * 100 >= 50 * n) AS p50,
       min(total) FILTER (WHERE cum * 100 >= 90 * n) AS p90,
       min(total) FILTER (WHERE cum * 100 >= 99 * n) AS p99
FROM k GROUP BY warehouse
"""
