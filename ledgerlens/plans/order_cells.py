"""Orders added up once, so that all sales reports come from one pass over the table.

A cell holds the orders that agree in every column a report groups or filters
on. There are few cells, however many orders there are, unless fees differ from
order to order. The reports take cells in place of orders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.sales_reports import SALES_REPORTS, client_distribution, payment_mix, quantity_extremes


def order_cells(sales: DataFrame) -> DataFrame:
    """One row per warehouse, product line, client type, payment method, fee and month of the year.

    Columns keep the names that the reports read: ``total``, ``payment_fee``,
    ``quantity`` and ``unit_price`` are sums, and ``date`` is the cell's first
    date. ``fee`` is the fee that the orders have in common.
    """
    keys = ["warehouse", "product_line", "client_type", "payment", F.col("payment_fee").alias("fee"), F.month("date").alias("month_number")]
    sums = [F.sum(name).alias(name) for name in ("total", "payment_fee", "quantity", "unit_price")]
    return sales.groupBy(*keys).agg(F.min("date").alias("date"), *sums, F.count("unit_price").alias("n_prices"), F.count("*").alias("n_orders"))


def orders_with(col: str) -> Column:
    """Orders of the cells in which ``col`` isn't NULL."""
    return F.coalesce(F.sum(F.when(F.col(col).isNotNull(), F.col("n_orders"))), F.lit(0))


def mean_price(col: str) -> Column:
    """Mean over orders of a price that cells hold the sum of, rounded once to 2 places."""
    mean = F.try_divide(F.sum(F.col(col).cast("decimal(38,18)")), F.sum("n_prices"))
    return F.round(mean, 2).cast("decimal(10,2)")


# The sales reports as functions of cells.
CELL_REPORTS = SALES_REPORTS | {
    "quantity_extremes": partial(quantity_extremes, mean=mean_price),
    "client_distribution": partial(client_distribution, count=orders_with),
    "payment_mix": partial(payment_mix, count=orders_with, fee="fee"),
}
