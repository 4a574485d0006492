"""Revenue as once known and withdrawn deliveries, over small made-up orders."""

from __future__ import annotations

import datetime as dt

from helpers import as_multiset, rows_of
from ledgerlens.plans import landing as ld
from ledgerlens.plans import order_versions as ov
from ledgerlens.plans import sales_reports as sr
from ledgerlens.sources.schemas import LANDING_HEADER, LANDING_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from ledgerlens.sources.tables import read_landing, read_sales


def line(key, total, warehouse="North", fee="0.00"):
    return f"{key},2023-06-01,{warehouse},Retail,Lighting,1,5.00,{total},Cash,{fee}"


def landing(spark, *lines):
    return spark.createDataFrame([(f"incoming/{day}.csv", n, text, dt.datetime(2023, 7, day, 23, tzinfo=dt.timezone.utc)) for day, n, text in lines], LANDING_SCHEMA)


def test_revenue_as_known_on(spark):
    lines = landing(
        spark, (1, 1, LANDING_HEADER), (2, 2, line("A", "5.00")), (2, 3, line("B", "7.00", "South", fee="")), (4, 2, line("A", "6.00", "South")),
        (4, 3, line("C", "1.00", "")), (5, 2, line("C", "2.00", "")), (5, 3, line("C", "3.00", "")), (6, 1, LANDING_HEADER),
    )
    got = ov.revenue_as_known_on(lines, spark.createDataFrame([], SALES_SCHEMA)).selectExpr("day(known_on)", "warehouse", "n_orders", "net_revenue")
    # South has no fee, so no revenue, until A moves there; a day without deliveries keeps the day before.
    want = [(day, "North", 1, 5.0) for day in (2, 3)] + [(day, "South", 1, None) for day in (2, 3)] + [(day, "South", 2, 13.0) for day in (4, 5, 6)]
    assert as_multiset(rows_of(got)) == as_multiset([*want, (4, None, 1, 1.0), (5, None, 1, 3.0), (6, None, 1, 3.0)])


def test_last_day_equals_the_load_and_past_days_stay(spark, data_root):
    lines, sales = read_landing(spark, f"{data_root}/odd"), read_sales(spark, f"{data_root}/odd")
    known = ov.revenue_as_known_on(lines, sales)
    last = known.where(known.known_on == known.agg({"known_on": "max"}).first()[0])
    loaded = sr.warehouse_revenue(ld.load_sales_files(lines, sales))
    assert as_multiset(rows_of(last.select("warehouse", "net_revenue"))) == as_multiset(rows_of(loaded.select("warehouse", "net_revenue")))
    early = ov.revenue_as_known_on(lines.where("landed_at < '2023-07-15'"), sales)
    assert early.exceptAll(known).isEmpty() and not early.isEmpty()


def test_withdrawn_file(spark, scratch):
    lines = landing(
        spark, (1, 2, line("A", "5.00")), (1, 3, line("B", "7.00")), (1, 4, line("C", "1.00")), (2, 2, line("A", "6.00")), (2, 3, line("B", "7.00")),
        (2, 4, line("D", "8.00")), (2, 5, "torn"), (1, 5, line("E", "9.00")),
    )
    sales = spark.createDataFrame([], SALES_SCHEMA)
    got = ov.withdraw_delivery(lines, sales, f"{scratch}/one")
    assert sorted(rows_of(got)) == [("A", "replaced", 6.0, 5.0), ("D", "removed", 8.0, None)]
    withdrawn = spark.read.parquet(f"{scratch}/one/withdrawn")
    assert rows_of(withdrawn) == [("incoming/2.csv",)]
    orders = spark.read.parquet(f"{scratch}/one/orders")
    assert as_multiset(rows_of(orders)) == as_multiset(rows_of(ld.append_sales_batch(ov.without_files(lines, withdrawn), sales)))
    again = ov.withdraw_delivery(lines, sales, f"{scratch}/two", "incoming/2.csv", withdrawn)
    assert again.isEmpty()
    assert spark.read.parquet(f"{scratch}/two/orders").exceptAll(orders).isEmpty()
    assert spark.read.parquet(f"{scratch}/two/quarantine").isEmpty()


def test_withdrawal_equals_loads_with_and_without_the_file(spark, data_root, scratch):
    lines, sales = read_landing(spark, f"{data_root}/odd"), read_sales(spark, f"{data_root}/odd")
    changed = {r.order_number: r.total_after for r in ov.withdraw_delivery(lines, sales, scratch + "/out").collect()}
    before, after = (
        {r.order_number: tuple(r) for r in ld.load_sales_files(rows, sales).select(*SALES_COLUMNS).collect()} for rows in (lines, lines.where(lines.file_name != ov.latest_file(lines)))
    )
    assert set(changed) == {key for key in before if before[key] != after.get(key)} and changed
