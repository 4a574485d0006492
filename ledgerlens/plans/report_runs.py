"""Batch runs that export every report of a table as CSV files.

All reports of a run derive from one DataFrame, whose file listing is fixed when
it is created, so they see one snapshot. The sales reports share one pass over it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.measures import month_start, net_revenue
from ledgerlens.plans.landing import LandingLoad
from ledgerlens.plans.order_cells import CELL_REPORTS, order_cells
from ledgerlens.plans.sales_reports import warehouse_revenue
from ledgerlens.plans.student_reports import STUDENT_REPORTS
from ledgerlens.session import checkpointed
from ledgerlens.sources.export import numbered_csv_lines, write_report_csv
from ledgerlens.sources.schemas import SALES_COLUMNS

SALES_LINE_END = "\n"
STUDENT_LINE_END = "\r\n"


def run_reports(
    table: DataFrame, reports: dict, out_dir: str, line_sep: str
) -> DataFrame:
    """Write each report of ``table`` to ``out_dir/<name>.csv``; one row per report."""
    spark = table.sparkSession
    counts = []
    for name, report in reports.items():
        counts.append((name, write_report_csv(report(table), os.path.join(out_dir, f"{name}.csv"), line_sep)))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def sales_report_run(sales: DataFrame, out_dir: str) -> DataFrame:
    """The ten sales reports as CSV files with LF line ends, from one pass over the orders."""
    return run_reports(checkpointed(order_cells(sales)), CELL_REPORTS, out_dir, SALES_LINE_END)


def changed_months(sales: DataFrame, new: DataFrame) -> DataFrame:
    """Net revenue per warehouse and month before and after ``new`` orders came.

    Only months that have new orders are returned; those without a date form a
    month of their own. One aggregation covers both figures.
    """
    old_only = {c: F.when(~F.col("_new"), F.col(c)) for c in ("total", "payment_fee")}
    rows = sales.select(*SALES_COLUMNS, F.lit(False).alias("_new")).unionByName(new.select(*SALES_COLUMNS, F.lit(True).alias("_new")))
    return (
        rows.groupBy("warehouse", month_start().alias("month_start"))
        .agg(
            F.count_if("_new").alias("n_new_orders"),
            (F.sum(old_only["total"]) - F.sum(old_only["payment_fee"])).alias("net_revenue_before"),
            net_revenue().alias("net_revenue_after"),
        )
        .where(F.col("n_new_orders") > 0)
    )


def sales_refresh_run(landing: DataFrame, sales: DataFrame, folder: str) -> DataFrame:
    """Add delivered orders to the order table, rewrite its reports, and say what changed.

    Writes ``orders`` (the merged table), ``quarantine`` and ``reports`` under
    the new ``folder``. The same deliveries against the merged table add
    nothing and return no rows.
    """
    load = LandingLoad(landing, sales)
    new = checkpointed(load.accepted)
    sales.select(*SALES_COLUMNS).unionByName(new).write.parquet(f"{folder}/orders")
    load.quarantine.write.parquet(f"{folder}/quarantine")
    sales_report_run(sales.sparkSession.read.parquet(f"{folder}/orders"), f"{folder}/reports")
    return changed_months(sales, new)


def student_report_run(students: DataFrame, out_dir: str) -> DataFrame:
    """The four student reports as CSV files with CRLF line ends."""
    return run_reports(students, STUDENT_REPORTS, out_dir, STUDENT_LINE_END)


def export_report_csv(sales: DataFrame) -> DataFrame:
    """The warehouse revenue report as numbered lines of its CSV export."""
    return numbered_csv_lines(warehouse_revenue(sales))


def write_export_report_csv(spark: SparkSession, sales: DataFrame, path: str) -> int:
    """Write the warehouse revenue report as a CSV file; returns its data lines."""
    return write_report_csv(warehouse_revenue(sales), path, SALES_LINE_END)
