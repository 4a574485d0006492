"""The delivery load against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

import plain_landing as ref
from ledgerlens.plans import landing as ld
from ledgerlens.sources.schemas import LANDING_SCHEMA, SALES_SCHEMA
from ledgerlens.sources.tables import read_landing, read_sales

H = ref.HEADER
T0 = dt.datetime(2023, 7, 1, 9, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2023, 7, 2, 9, 0, tzinfo=dt.timezone.utc)

# Made-up delivered lines covering each rule; keys starting with X are
# invented for the test.
HAND_LINES = [
    ("incoming/a.csv", 1, H + "\r", T0),
    ("incoming/a.csv", 2, 'X001,2023-06-01,North,Retail,"Bags, racks & mounts",2,10.00,20.00,Cash,0.00\r', T0),
    ("incoming/a.csv", 3, 'X002,2023-06-01,North,Retail,"Say ""hi""",1,1.00,1.00,Cash,0.00', T0),
    ("incoming/a.csv", 4, "X003,2023-06-01,North,Retail,Lighting,2,12,50,25.00,Cash,0.00", T0),
    ("incoming/a.csv", 5, "X004,2023-06-01,North,Retail,Lighting,2", T0),
    ("incoming/a.csv", 6, ",2023-06-01,North,Retail,Lighting,2,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 7, "X005,2023-06-01,NorthNorthX,Retail,Lighting,2,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 8, "X006,2023-02-30,North,Retail,Lighting,2,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 9, "X007,31/07/2023,North,Retail,Lighting,2,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 10, "X008,2023-06-01,North,Retail,Lighting,1.5,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 11, "X009,2023-06-01,North,Retail,Lighting,99999999999,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 12, "X010,2023-06-01,North,Retail,Lighting,2,$12.50,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 13, "X011,2023-06-01,North,Retail,Lighting,2,1.00,10000.00,Cash,0.00", T0),
    ("incoming/a.csv", 14, "X012,2023-06-01,North,Retail,Lighting,2,1.00,2.005,Cash,0.00", T0),
    ("incoming/a.csv", 15, "EXIST01,2023-06-01,North,Retail,Lighting,2,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 16, "X013,2023-06-01,North,Retail,Lighting,2,1.00,2.00,Cash,0.00", T0),
    ("incoming/a.csv", 17, "", T0),
    ("incoming/a.csv", 18, 'X014,2023-06-01,North,Retail,"bad"quote,2,1.00,2.00,Cash,0.00', T0),
    ("incoming/a.csv", 19, "X015,,,,,,,,,", T0),
    ("incoming/b.csv", 1, H, T1),
    ("incoming/b.csv", 2, "X013,2023-06-01,North,Retail,Lighting,3,1.00,3.00,Cash,0.00", T1),
    ("incoming/b.csv", 3, "X013,2023-06-01,North,Retail,Lighting,4,1.00,4.00,Cash,0.00", T1),
    ("incoming/b.csv", 4, "X001,2023-06-01,North,Retail,\"Bags, racks & mounts\",2,10.00,20.00,Cash,0.00", T1),
    ("incoming/b.csv", 5, "X016,2023-06-01,North,Retail,Lighting,-2,-1.00,+2.00,Cash,.5", T1),
]

EXISTING = [("EXIST01", dt.date(2021, 6, 1), "North", "Retail", "Lighting", 1, D("1.00"), D("1.00"), "Cash", D("0.00"))]


@pytest.fixture(scope="module")
def hand(spark):
    landing = spark.createDataFrame(HAND_LINES, LANDING_SCHEMA)
    sales = spark.createDataFrame(EXISTING, SALES_SCHEMA)
    return landing, sales


def _expected(lines, keys):
    return ref.classify([(f, n, ln, t) for f, n, ln, t in lines], set(keys))


def test_hand_lines_reasons(hand):
    landing, sales = hand
    got = {(r.file_name, r.line_no): r.reason for r in ld.quarantine_sales_lines(landing, sales).collect()}
    assert got == {
        ("incoming/a.csv", 4): "field_count",
        ("incoming/a.csv", 5): "field_count",
        ("incoming/a.csv", 6): "missing_key",
        ("incoming/a.csv", 7): "too_long",
        ("incoming/a.csv", 8): "bad_date",
        ("incoming/a.csv", 9): "bad_date",
        ("incoming/a.csv", 10): "bad_quantity",
        ("incoming/a.csv", 11): "bad_quantity",
        ("incoming/a.csv", 12): "bad_number",
        ("incoming/a.csv", 13): "overflow",
        ("incoming/a.csv", 14): "bad_number",
        ("incoming/a.csv", 15): "existing_key",
        ("incoming/a.csv", 16): "superseded",
        ("incoming/a.csv", 18): "field_count",
        ("incoming/a.csv", 2): "superseded",
        ("incoming/b.csv", 2): "superseded",
    }


def test_hand_lines_accepted(hand):
    landing, sales = hand
    got = {r.order_number: r for r in ld.load_sales_files(landing, sales).collect()}
    assert set(got) == {"X001", "X002", "X013", "X015", "X016"}
    assert got["X001"].product_line == "Bags, racks & mounts"
    assert got["X002"].product_line == 'Say "hi"'
    assert got["X013"].quantity == 4 and got["X013"].total == D("4.00")
    assert got["X015"].date is None and got["X015"].warehouse is None and got["X015"].total is None
    assert got["X016"].quantity == -2 and got["X016"].unit_price == D("-1.00")
    assert got["X016"].payment_fee == D("0.50")


def test_hand_lines_match_plain_rules(hand):
    landing, sales = hand
    accepted, quarantine, _ = _expected(HAND_LINES, {"EXIST01"})
    got = {r.order_number: tuple(r) for r in ld.load_sales_files(landing, sales).collect()}
    assert got == accepted
    q = {(r.file_name, r.line_no): (r.line, r.reason) for r in ld.quarantine_sales_lines(landing, sales).collect()}
    assert q == quarantine


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_plain_rules_on_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    landing = read_landing(spark, data_dir)
    sales = read_sales(spark, data_dir)
    lines = [(r.file_name, r.line_no, r.line, r.landed_at) for r in landing.collect()]
    keys = {r.order_number for r in sales.select("order_number").collect()}
    accepted, quarantine, winners = ref.classify(lines, keys)

    load = ld.LandingLoad(landing, sales)
    got = {r.order_number: tuple(r) for r in load.accepted.collect()}
    assert got == accepted
    q = {(r.file_name, r.line_no): (r.line, r.reason) for r in load.quarantine.collect()}
    assert q == quarantine
    n_data = sum(1 for _ in ref.data_lines(lines))
    assert len(got) + len(q) == n_data

    summary = {r.file_name: r for r in load.file_summary.collect()}
    per_file = Counter(f for f, _, _, _ in lines)
    data_per_file = Counter(f for f, _, _, _, _ in ref.data_lines(lines))
    acc_per_file = Counter(v[1] for v in winners.values())
    for f, r in summary.items():
        assert r.n_lines == per_file[f]
        assert r.n_data_lines == data_per_file[f]
        assert r.n_accepted == acc_per_file[f]
        assert r.n_rejected == data_per_file[f] - acc_per_file[f]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_violations_match_plain_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    landing = read_landing(spark, data_dir)
    sales = read_sales(spark, data_dir)
    lines = [(r.file_name, r.line_no, r.line, r.landed_at) for r in landing.collect()]
    keys = {r.order_number for r in sales.select("order_number").collect()}
    want = ref.violations(lines, keys)
    got = {(r.column_name, r.rule): r.n_rows for r in ld.sales_constraint_violations(landing, sales).collect()}
    assert got == want


def test_duplicate_keys_and_versions(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing = read_landing(spark, data_dir)
    sales = read_sales(spark, data_dir)
    lines = list(ref.data_lines([(r.file_name, r.line_no, r.line, r.landed_at) for r in landing.collect()]))
    keys = {r.order_number for r in sales.select("order_number").collect()}
    per_key = {}
    for _, _, _, _, text in lines:
        fields = ref.split_csv(text)
        k = ref.value(fields[0]) if fields else text.split(",")[0]
        if not k:
            continue
        per_key.setdefault(k, []).append(text)
    want = {
        k: (len(v), len(set(v)), k in keys) for k, v in per_key.items() if len(v) >= 2 or k in keys
    }
    got = {r.order_number: (r.n_lines, r.n_versions, r.in_table) for r in ld.duplicate_landing_keys(landing, sales).collect()}
    assert got == want


def test_append_is_idempotent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing = read_landing(spark, data_dir)
    sales = read_sales(spark, data_dir)
    merged = ld.append_sales_batch(landing, sales).cache()
    assert merged.count() == merged.select("order_number").distinct().count()
    assert sales.exceptAll(merged).count() == 0
    again = ld.append_sales_batch(landing, merged)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    merged.unpersist()


def test_approx_distinct_within_five_percent(spark, data_root):
    landing = read_landing(spark, f"{data_root}/odd")
    lines = [(r.file_name, r.line_no, r.line, r.landed_at) for r in landing.collect()]
    exact = {}
    for _, _, _, landed_at, text in ref.data_lines(lines):
        day = landed_at.astimezone(dt.timezone.utc).date()
        fields = ref.split_csv(text)
        k = ref.value(fields[0]) if fields else text.split(",")[0]
        exact.setdefault(day, [0, set()])
        exact[day][0] += 1
        if k:
            exact[day][1].add(k)
    got = ld.approx_distinct_landing_orders(landing).collect()
    assert {r.landing_date for r in got} == set(exact)
    for r in got:
        n, keys = exact[r.landing_date]
        assert r.n_data_lines == n
        assert abs(r.approx_distinct_orders - len(keys)) <= 0.05 * len(keys)


def test_late_delivery_profile_matches_plain_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    landing = read_landing(spark, data_dir)
    sales = read_sales(spark, data_dir)
    lines = [(r.file_name, r.line_no, r.line, r.landed_at) for r in landing.collect()]
    keys = {r.order_number for r in sales.select("order_number").collect()}
    accepted, _, winners = ref.classify(lines, keys)
    want = Counter()
    for key, order in accepted.items():
        landed_at, file_name, _ = winners[key]
        date = order[1]
        if date is None:
            band = "undated"
        else:
            delay = (landed_at.astimezone(dt.timezone.utc).date() - date).days
            band = ("future" if delay < 0 else "0-30 days" if delay <= 30 else "31-90 days" if delay <= 90
                    else "91-365 days" if delay <= 365 else "over 365 days")
        want[(file_name, order[2], band)] += 1
    got = {(r.file_name, r.warehouse, r.delay_band): r.n_orders for r in ld.late_delivery_profile(landing, sales).collect()}
    assert got == dict(want)
