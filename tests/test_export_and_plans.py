"""CSV export dialect, report runs, and the shape of the physical plans."""

from __future__ import annotations

import glob
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.plans import report_runs as rr
from ledgerlens.plans import sales_reports as sr
from ledgerlens.sources.export import write_report_csv
from ledgerlens.sources.tables import read_sales


def _file_bytes(path):
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part, "rb") as fh:
        return fh.read()


def test_dialect_quotes_text_only(spark, scratch):
    df = spark.createDataFrame(
        [(' North "x"', D("17.50"), None, 3), (None, D("-2.00"), 1.5, None)],
        "warehouse string, net_revenue decimal(17,2), score double, n bigint",
    )
    n = write_report_csv(df, os.path.join(scratch, "r.csv"))
    assert n == 2
    assert _file_bytes(os.path.join(scratch, "r.csv")) == (
        b'"warehouse","net_revenue","score","n"\n'
        b'" North ""x""",17.50,NULL,3\n'
        b"NULL,-2.00,1.5,NULL\n"
    )


def test_crlf_and_order_kept_across_partitions(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_rows = spark.range(0, 5000, numPartitions=4).selectExpr(
            "CAST(id % 97 AS INT) AS k", "id AS v"
        ).orderBy(F.desc("k"), F.asc("v"))
        assert sorted_rows.rdd.getNumPartitions() > 1
        path = os.path.join(scratch, "t.csv")
        assert write_report_csv(sorted_rows, path, "\r\n") == 5000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    lines = _file_bytes(path).split(b"\r\n")
    assert lines[0] == b'"k","v"'
    assert lines[-1] == b""
    want = [f"{k},{v}".encode() for k, v in sorted(((v % 97, v) for v in range(5000)), key=lambda t: (-t[0], t[1]))]
    assert lines[1:-1] == want


def test_export_lines_numbered(spark, data_root):
    sales = read_sales(spark, f"{data_root}/sf0.001")
    lines = rr.export_report_csv(sales).orderBy("line_no").collect()
    report = sr.warehouse_revenue(sales).collect()
    assert lines[0].line == '"warehouse","net_revenue"'
    assert [r.line_no for r in lines] == list(range(1, len(report) + 2))
    assert len(lines) == len(report) + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_in_report_plans(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ["warehouse_revenue", "top_product_lines", "monthly_revenue_trend", "load_sales_files",
                 "quarantine_sales_lines", "student_dense_rank", "score_by_factor", "order_total_percentiles"]:
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan, name


def test_top_k_plans_group_limit(spark, data_root):
    df = jobs.top_product_lines(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in _optimized(df)


def test_wholesale_report_scans_once(spark, data_root):
    df = jobs.wholesale_monthly_revenue(spark, f"{data_root}/sf0.001")
    assert _optimized(df).count("Relation") == 1
    assert "Join" not in _optimized(df)


def test_leaderboard_is_distributed_top_n(spark, data_root):
    df = jobs.exam_leaderboard(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scans_prune_columns_and_push_filters(spark, data_root):
    df = jobs.score_by_study_hours(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(extracurricular_activities), IsNotNull(hours_studied)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert read_schema.count(":") == 3


def test_global_dense_rank_never_gathers_raw_rows(spark, data_root):
    df = jobs.student_dense_rank(spark, f"{data_root}/sf0.001")
    lines = [ln.strip(" +-:") for ln in _plan(df).splitlines()]
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange SinglePartition"):
            # Only the de-duplicated scores are brought together, never the rows.
            assert lines[i + 1].startswith("HashAggregate"), lines[i + 1]
