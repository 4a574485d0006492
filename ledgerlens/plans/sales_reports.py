"""The ten sales reports, as functions of the typed order table.

Each report groups on the stored text exactly (case and blanks matter, NULL is
its own group) and measures net revenue as the sum of totals minus the sum of
fees, the fee read as an amount.  Sorts follow the order of the database the
reports were written for: NULL last ascending, first descending.

Every report is one partial/final hash aggregation over the scan; the ranking
reports then window over the aggregated groups, which are few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import (
    asc,
    desc,
    exact_mean,
    net_revenue,
    padded_month_name,
    summer_month_label,
)
from ledgerlens.operators.ranking import both_ends_per_group, top_k_per_group
from ledgerlens.operators.trends import previous_row_change


def wholesale_monthly_cells(sales: DataFrame, client_type: str = "Wholesale") -> DataFrame:
    """Unsorted cells of :func:`wholesale_monthly_revenue`."""
    return (
        sales.where(F.col("client_type") == client_type)
        .groupBy("product_line", summer_month_label("date").alias("month"), "warehouse")
        .agg(net_revenue().alias("net_revenue"))
    )


def wholesale_monthly_revenue(sales: DataFrame, client_type: str = "Wholesale") -> DataFrame:
    """Net revenue of wholesale orders per product line, month label and warehouse.

    Months 6 and 7 are 'June' and 'July'; every other month and a NULL date
    are 'August', and years are ignored.  The original statement joins the
    table to a filtered copy of itself on the primary key; with a unique,
    non-NULL key that join is exactly this filter, and one scan suffices.
    """
    return (
        wholesale_monthly_cells(sales, client_type)
        .orderBy(asc("warehouse"), asc("product_line"), asc("month"))
        .select("product_line", "month", "warehouse", "net_revenue")
    )


def warehouse_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per warehouse, highest first (NULL revenue first)."""
    return (
        sales.groupBy("warehouse")
        .agg(net_revenue().alias("net_revenue"))
        .orderBy(desc("net_revenue"))
    )


def product_warehouse_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per product line and warehouse."""
    return sales.groupBy("product_line", "warehouse").agg(net_revenue().alias("net_revenue"))


def top_product_lines(sales: DataFrame, k: int = 3, drop_null_measure: bool = False) -> DataFrame:
    """Product lines ranked ``k`` or better by net revenue in each warehouse, ties kept.

    A NULL revenue ranks first; ``drop_null_measure`` leaves such lines out.
    """
    cells = product_warehouse_revenue(sales)
    ranked = top_k_per_group(
        cells.where("net_revenue IS NOT NULL") if drop_null_measure else cells, ["warehouse"], "net_revenue", k, True, "rank_product"
    )
    return ranked.select("product_line", "warehouse", "net_revenue", "rank_product")


def bottom_product_lines(sales: DataFrame) -> DataFrame:
    """Lowest-revenue product line in each warehouse, ties kept; NULL revenue ranks last."""
    ranked = top_k_per_group(
        product_warehouse_revenue(sales), ["warehouse"], "net_revenue", 1, False, "_rank"
    )
    return ranked.select("product_line", "warehouse", "net_revenue")


def product_line_revenue(sales: DataFrame) -> DataFrame:
    """Units and net revenue per product line, highest revenue first."""
    return (
        sales.groupBy("product_line")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            net_revenue().alias("net_revenue"),
        )
        .orderBy(desc("net_revenue"))
    )


def quantity_extremes(sales: DataFrame, mean: Callable[[str], Column] = exact_mean) -> DataFrame:
    """Most and least ordered product lines by units in each warehouse.

    ``average_price`` is the plain mean of unit prices rounded once to 2 places.
    Only the descending rank is output; rows are sorted by warehouse, then
    units descending.
    """
    per_line = sales.groupBy("warehouse", "product_line").agg(
        mean("unit_price").alias("average_price"),
        F.sum("quantity").cast("bigint").alias("total_quantity_ordered"),
    )
    ends = both_ends_per_group(per_line, ["warehouse"], "total_quantity_ordered")
    return ends.orderBy(asc("warehouse"), desc("total_quantity_ordered")).select(
        "warehouse",
        "product_line",
        "average_price",
        "total_quantity_ordered",
        "highest_ranking",
    )


def most_ordered_product_line(sales: DataFrame) -> DataFrame:
    """The one product line with the most units; ties broken on the name."""
    return (
        sales.groupBy("product_line")
        .agg(F.sum("quantity").cast("bigint").alias("total_ordered"))
        .orderBy(desc("total_ordered"), asc("product_line"))
        .limit(1)
    )


def client_distribution(sales: DataFrame, count: Callable[[str], Column] = F.count) -> DataFrame:
    """Orders per warehouse and client type.

    The count is of non-NULL client types, so the NULL client-type group shows 0.
    """
    return (
        sales.groupBy("warehouse", "client_type")
        .agg(count("client_type").alias("number_of_orders"))
        .orderBy(asc("warehouse"))
    )


def payment_mix(sales: DataFrame, count: Callable[[str], Column] = F.count, fee: str = "payment_fee") -> DataFrame:
    """Orders per client type, payment method and fee value (NULL payment counts 0)."""
    return (
        sales.groupBy("client_type", "payment", F.col(fee).alias("payment_fee"))
        .agg(count("payment").alias("number_of_orders"))
        .orderBy(asc("client_type"))
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per warehouse, product line and month of the year (years merged)."""
    return sales.groupBy(
        "warehouse",
        "product_line",
        F.month("date").alias("month_number"),
        padded_month_name("date").alias("month"),
    ).agg(net_revenue().alias("net_revenue"))


def monthly_revenue_trend_rows(sales: DataFrame) -> DataFrame:
    """Monthly series with previous value and change; keeps ``month_number``."""
    return previous_row_change(
        monthly_revenue(sales),
        keys=["warehouse", "product_line"],
        order_col="month_number",
        value="net_revenue",
        prev_name="prev_revenue",
        change_name="change_trend",
    )


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Monthly net revenue per warehouse and product line, previous month and change.

    Month names are padded to 9 characters; a month without sales has no row,
    so the previous row may be months earlier.
    """
    return (
        monthly_revenue_trend_rows(sales)
        .orderBy(asc("warehouse"), asc("product_line"), asc("month_number"))
        .select(
            "warehouse", "product_line", "month", "net_revenue", "prev_revenue", "change_trend"
        )
    )


SALES_REPORTS = {
    "wholesale_monthly_revenue": wholesale_monthly_revenue,
    "warehouse_revenue": warehouse_revenue,
    "top_product_lines": top_product_lines,
    "bottom_product_lines": bottom_product_lines,
    "product_line_revenue": product_line_revenue,
    "quantity_extremes": quantity_extremes,
    "most_ordered_product_line": most_ordered_product_line,
    "client_distribution": client_distribution,
    "payment_mix": payment_mix,
    "monthly_revenue_trend": monthly_revenue_trend,
}


# Equivalent SQL for each report over a ``part_sales`` view, for checking the
# DataFrame plans against an independent engine (DuckDB dialect).

NET = "SUM(total) - SUM(payment_fee)"

WHOLESALE_MONTHLY_REVENUE_SQL = f"""
SELECT product_line,
       CASE WHEN month(date) = 6 THEN 'June' WHEN month(date) = 7 THEN 'July' ELSE 'August' END AS month,
       warehouse,
       {NET} AS net_revenue
FROM part_sales
WHERE client_type = 'Wholesale'
GROUP BY ALL
ORDER BY warehouse ASC NULLS LAST, product_line ASC NULLS LAST, month ASC NULLS LAST
"""

WAREHOUSE_REVENUE_SQL = f"""
SELECT warehouse, {NET} AS net_revenue
FROM part_sales GROUP BY warehouse
ORDER BY net_revenue DESC NULLS FIRST
"""

TOP_PRODUCT_LINES_SQL = f"""
WITH pw AS (SELECT product_line, warehouse, {NET} AS net_revenue FROM part_sales GROUP BY ALL)
SELECT product_line, warehouse, net_revenue,
       RANK() OVER (PARTITION BY warehouse ORDER BY net_revenue DESC NULLS FIRST) AS rank_product
FROM pw
QUALIFY rank_product <= 3
"""

BOTTOM_PRODUCT_LINES_SQL = f"""
WITH pw AS (SELECT product_line, warehouse, {NET} AS net_revenue FROM part_sales GROUP BY ALL)
SELECT product_line, warehouse, net_revenue
FROM pw
QUALIFY RANK() OVER (PARTITION BY warehouse ORDER BY net_revenue ASC NULLS LAST) = 1
"""

PRODUCT_LINE_REVENUE_SQL = f"""
SELECT product_line, CAST(SUM(quantity) AS BIGINT) AS total_quantity, {NET} AS net_revenue
FROM part_sales GROUP BY product_line
ORDER BY net_revenue DESC NULLS FIRST
"""


def rounded_mean_sql(col: str, scale_digits: int = 2, out: str = "DECIMAL(10,2)") -> str:
    """Exact mean rounded half away from zero, in integer arithmetic."""
    factor = 10**scale_digits
    s = f"CAST(SUM({col} * {factor}) AS HUGEINT)"
    n = f"COUNT({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
        f"AS DOUBLE) / {factor} AS {out}) END"
    )


MOST_ORDERED_PRODUCT_LINE_SQL = """
SELECT product_line, CAST(SUM(quantity) AS BIGINT) AS total_ordered
FROM part_sales GROUP BY product_line
ORDER BY total_ordered DESC NULLS FIRST, product_line ASC NULLS LAST
LIMIT 1
"""


MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (
  SELECT warehouse, product_line, month(date) AS month_number,
         rpad(strftime(date, '%B'), 9, ' ') AS month, {NET} AS net_revenue
  FROM part_sales GROUP BY ALL)
SELECT warehouse, product_line, month, net_revenue,
       LAG(net_revenue) OVER w AS prev_revenue,
       net_revenue - LAG(net_revenue) OVER w AS change_trend
FROM m
WINDOW w AS (PARTITION BY warehouse, product_line ORDER BY month_number ASC NULLS LAST)
ORDER BY warehouse ASC NULLS LAST, product_line ASC NULLS LAST, month_number ASC NULLS LAST
"""
