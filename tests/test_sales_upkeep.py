"""Order history, refresh runs and standard spellings over small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from helpers import as_multiset, rows_of
from ledgerlens.plans import jobs
from ledgerlens.plans import landing as ld
from ledgerlens.plans import report_runs as rr
from ledgerlens.plans import sales_quality as sq
from ledgerlens.sources.schemas import LANDING_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from ledgerlens.sources.tables import read_landing, read_sales

JUNE = dt.date(2023, 6, 1)


def _at(day: int) -> dt.datetime:
    return dt.datetime(2023, 7, day, tzinfo=dt.timezone.utc)


def _order(key, warehouse="North", date=JUNE, total="5.00", line="Lighting", client="Retail", payment="Cash"):
    return (key, date, warehouse, client, line, 1, D("5.00"), D(total), payment, D("0.00"))


def _line(key, total, date="2023-06-01", warehouse="North"):
    return f"{key},{date},{warehouse},Retail,Lighting,1,5.00,{total},Cash,0.00"


def _landing(spark, *lines):
    return spark.createDataFrame([(f"incoming/{day}.csv", n, line, _at(day)) for day, n, line in lines], LANDING_SCHEMA)


def test_order_history_skips_copies_and_keeps_returns(spark):
    sales = spark.createDataFrame([_order("OLD")], SALES_SCHEMA)
    landing = _landing(
        spark, (1, 2, _line("A", "5.00")), (2, 2, _line("A", "5.00")), (3, 2, _line("A", "6.00")), (3, 3, _line("A", "5.00")),
        (4, 2, _line("A", "bad")), (1, 3, _line("B", "7.00", date="")), (2, 3, _line("B", "7.00", date="")), (1, 4, _line("OLD", "9.00")),
    )
    got = ld.sales_order_history(landing, sales).selectExpr("order_number", "version_no", "total", "day(valid_from)", "day(valid_to)")
    assert sorted(rows_of(got)) == [("A", 1, 5.0, 1, 3), ("A", 2, 6.0, 3, 3), ("A", 3, 5.0, 3, None), ("B", 1, 7.0, 1, None)]


def test_last_versions_are_the_loaded_orders(spark, data_root):
    landing, sales = read_landing(spark, f"{data_root}/odd"), read_sales(spark, f"{data_root}/odd")
    last = ld.sales_order_history(landing, sales).where("valid_to IS NULL").select(*SALES_COLUMNS)
    assert as_multiset(rows_of(last)) == as_multiset(rows_of(ld.load_sales_files(landing, sales)))


def test_refresh_reports_changed_months_once(spark, scratch):
    sales = spark.createDataFrame([_order("OLD"), _order("OLD2", warehouse="South")], SALES_SCHEMA)
    landing = _landing(
        spark, (1, 2, _line("A", "6.00")), (1, 3, _line("B", "7.00", date="")), (1, 4, _line("C", "8.00", warehouse="")), (1, 5, "torn"),
    )
    got = rows_of(rr.sales_refresh_run(landing, sales, f"{scratch}/one"))
    assert as_multiset(got) == as_multiset([("North", JUNE, 1, 5.0, 11.0), ("North", None, 1, None, 7.0), (None, JUNE, 1, None, 8.0)])
    merged = spark.read.parquet(f"{scratch}/one/orders")
    assert merged.count() == 5
    assert [r.reason for r in spark.read.parquet(f"{scratch}/one/quarantine").collect()] == ["field_count"]
    assert rr.sales_refresh_run(landing, merged, f"{scratch}/two").count() == 0
    assert as_multiset(rows_of(spark.read.parquet(f"{scratch}/two/orders"))) == as_multiset(rows_of(merged))
    for name in rr.CELL_REPORTS:
        first, second = (spark.read.text(f"{scratch}/{run}/reports/{name}.csv").collect() for run in ("one", "two"))
        assert first == second


def test_standard_spellings(spark):
    names = ["North ", "North", "north", "NORTH", "NORTH", " ", None, "Été", "été", "a  b", "A b"]
    sales = spark.createDataFrame([_order(str(i), warehouse=w) for i, w in enumerate(names)], SALES_SCHEMA)
    got = sq.standardize_sales_table(sales)
    # "North" and "NORTH" occur twice each once trimmed: the first by code point stays.
    want = ["NORTH"] * 5 + [None, None, "Été", "Été", "a  b", "A b"]
    assert {r.order_number: r.warehouse for r in got.collect()} == {str(i): w for i, w in enumerate(want)}
    assert got.columns == SALES_COLUMNS


def test_standardizing_twice_changes_nothing(spark, data_root):
    sales = read_sales(spark, f"{data_root}/odd")
    once = sq.standardize_sales_table(sales)
    assert once.count() == sales.count()
    assert as_multiset(rows_of(sq.standardize_sales_table(once))) == as_multiset(rows_of(once))


def test_standard_table_has_the_normalized_revenues(spark, data_root):
    revenue = jobs.sr.warehouse_revenue(jobs.standardize_sales_table(spark, f"{data_root}/sf0.001"))
    normalized = jobs.warehouse_revenue_normalized(spark, f"{data_root}/sf0.001")
    assert sorted(map(str, revenue.toPandas()["net_revenue"])) == sorted(map(str, normalized.toPandas()["net_revenue"]))
