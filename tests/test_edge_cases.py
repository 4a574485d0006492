"""Hand-built tables with NULLs, ties, boundary months and odd values.

The expected values follow from the reports' rules: two separate sums for
net revenue, NULL first when descending, 'August' for any month but June and
July, counts that skip NULL, and the '16+ hours' fallback band.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.plans import sales_analyses as sa
from ledgerlens.plans import sales_reports as sr
from ledgerlens.sources.schemas import SALES_SCHEMA, STUDENT_SCHEMA


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


SALES_ROWS = [
    ("A1", "2021-06-05", "North", "Wholesale", "Alpha", 10, "10.00", "100.00", "Transfer", "0.01"),
    ("A2", "2021-08-09", "North", "Wholesale", "Alpha", 20, "10.01", "200.20", "Transfer", "0.01"),
    ("A3", "2021-09-01", "North", "Wholesale", "Beta", 30, "10.00", "300.19", "Transfer", "0.01"),
    ("A4", "2021-07-15", "North", "Retail", "Gamma", 1, "50.00", "50.00", "Credit card", "0.03"),
    ("A5", "2021-06-20", "West", "Retail", "Alpha", 2, "20.00", "40.00", "Cash", "0.00"),
    ("A6", "2022-06-20", "West", "Retail", "Alpha", 3, "20.00", "60.00", "Credit card", None),
    ("A7", None, "West", None, "Beta", 4, "5.00", "20.00", None, None),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (o, _d(d), w, c, p, q, D(u), D(t), pay, None if f is None else D(f))
        for o, d, w, c, p, q, u, t, pay, f in SALES_ROWS
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_wholesale_monthly_revenue_labels_every_other_month_august(sales):
    got = [tuple(r) for r in sr.wholesale_monthly_revenue(sales).collect()]
    assert got == [
        ("Alpha", "August", "North", D("200.19")),
        ("Alpha", "June", "North", D("99.99")),
        ("Beta", "August", "North", D("300.18")),
    ]


def test_warehouse_revenue_keeps_two_sums(sales):
    got = [tuple(r) for r in sr.warehouse_revenue(sales).collect()]
    assert got == [("North", D("650.33")), ("West", D("120.00"))]


def test_top_product_lines_rank_null_first_and_ties(sales):
    got = {(r.product_line, r.warehouse): (r.net_revenue, r.rank_product) for r in sr.top_product_lines(sales).collect()}
    assert got == {
        ("Beta", "North"): (D("300.18"), 1),
        ("Alpha", "North"): (D("300.18"), 1),
        ("Gamma", "North"): (D("49.97"), 3),
        ("Beta", "West"): (None, 1),
        ("Alpha", "West"): (D("100.00"), 2),
    }


def test_bottom_product_lines_null_revenue_ranks_last(sales):
    got = {tuple(r) for r in sr.bottom_product_lines(sales).collect()}
    assert got == {("Gamma", "North", D("49.97")), ("Alpha", "West", D("100.00"))}


def test_product_line_revenue(sales):
    got = [tuple(r) for r in sr.product_line_revenue(sales).collect()]
    assert got == [("Alpha", 35, D("400.18")), ("Beta", 34, D("320.18")), ("Gamma", 1, D("49.97"))]


def test_quantity_extremes_mean_price_rounded_once(sales):
    got = [tuple(r) for r in sr.quantity_extremes(sales).collect()]
    assert len(got) == 5  # North's Alpha and Beta tie for most units
    north_alpha = [r for r in got if r[0] == "North" and r[1] == "Alpha"][0]
    assert north_alpha[2] == D("10.01")
    assert [r[0] for r in got] == ["North", "North", "North", "West", "West"]
    assert [r[3] for r in got] == [30, 30, 1, 5, 4]
    assert [r[4] for r in got] == [1, 1, 3, 1, 2]


def test_most_ordered_product_line(sales):
    assert [tuple(r) for r in sr.most_ordered_product_line(sales).collect()] == [("Alpha", 35)]


def test_client_distribution_counts_null_group_as_zero(sales):
    got = {(r.warehouse, r.client_type): r.number_of_orders for r in sr.client_distribution(sales).collect()}
    assert got == {("North", "Retail"): 1, ("North", "Wholesale"): 3, ("West", "Retail"): 2, ("West", None): 0}


def test_payment_mix_splits_by_fee_and_counts_null_payment_zero(sales):
    got = {(r.client_type, r.payment, r.payment_fee): r.number_of_orders for r in sr.payment_mix(sales).collect()}
    assert got[("Retail", "Credit card", D("0.03"))] == 1
    assert got[("Retail", "Credit card", None)] == 1
    assert got[(None, None, None)] == 0
    assert len(got) == 5


def test_monthly_revenue_trend_merges_years_and_pads_names(sales):
    rows = sr.monthly_revenue_trend(sales).collect()
    assert len(rows) == 6
    north_alpha = [r for r in rows if r.warehouse == "North" and r.product_line == "Alpha"]
    assert [r.month for r in north_alpha] == ["June     ", "August   "]
    assert north_alpha[1].prev_revenue == D("99.99")
    assert north_alpha[1].change_trend == D("100.20")
    west_alpha = [r for r in rows if r.warehouse == "West" and r.product_line == "Alpha"]
    assert [(r.month, r.net_revenue) for r in west_alpha] == [("June     ", D("100.00"))]
    west_beta = [r for r in rows if r.warehouse == "West" and r.product_line == "Beta"]
    assert west_beta[0].month is None and west_beta[0].net_revenue is None


def test_reports_run_on_an_empty_table(spark):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    for report in sr.SALES_REPORTS.values():
        assert report(empty).collect() == []
    assert sa.best_worst_ratio(empty).collect() == []
    assert sa.peak_wholesale_month(empty).collect() == []
    assert sa.missing_periods(empty).collect() == []


def test_trend_summary_labels(spark):
    rows = [
        ("G1", "2021-01-05", "W", "Retail", "Up", 1, "1.00", "10.00", "Cash", "0.00"),
        ("G2", "2021-02-05", "W", "Retail", "Up", 1, "1.00", "20.00", "Cash", "0.00"),
        ("G3", "2021-03-05", "W", "Retail", "Up", 1, "1.00", "30.00", "Cash", "0.00"),
        ("D1", "2021-01-05", "W", "Retail", "Down", 1, "1.00", "30.00", "Cash", "0.00"),
        ("D2", "2021-02-05", "W", "Retail", "Down", 1, "1.00", "20.00", "Cash", "0.00"),
        ("R1", "2021-01-05", "W", "Retail", "Back", 1, "1.00", "30.00", "Cash", "0.00"),
        ("R2", "2021-02-05", "W", "Retail", "Back", 1, "1.00", "10.00", "Cash", "0.00"),
        ("R3", "2021-03-05", "W", "Retail", "Back", 1, "1.00", "20.00", "Cash", "0.00"),
        ("S1", "2021-01-05", "W", "Retail", "One", 1, "1.00", "30.00", "Cash", "0.00"),
        ("M1", "2021-01-05", "W", "Retail", "Mix", 1, "1.00", "10.00", "Cash", "0.00"),
        ("M2", "2021-02-05", "W", "Retail", "Mix", 1, "1.00", "30.00", "Cash", "0.00"),
        ("M3", "2021-03-05", "W", "Retail", "Mix", 1, "1.00", "20.00", "Cash", "0.00"),
    ]
    df = spark.createDataFrame(
        [(o, _d(d), w, c, p, q, D(u), D(t), pay, D(f)) for o, d, w, c, p, q, u, t, pay, f in rows], SALES_SCHEMA
    )
    got = {r.product_line: (r.trend, r.last_change, r.peak_month) for r in sa.trend_summary(df).collect()}
    assert got["Up"] == ("growing", D("10.00"), "March    ")
    assert got["Down"] == ("declining", D("-10.00"), "January  ")
    assert got["Back"] == ("rebound", D("10.00"), "January  ")
    assert got["One"] == ("single", None, "January  ")
    assert got["Mix"] == ("mixed", D("-10.00"), "February ")


STUDENT_ROWS = [
    # (hours_studied, extracurricular_activities, tutoring_sessions, exam_score)
    (0, "Yes", 0, 50.0),
    (5, "No", 0, 60.0),
    (6, "Yes", 1, 70.0),
    (10, "Yes", 1, 70.0),
    (11, "Yes", 1, 81.0),
    (11, "Yes", 2, None),
    (16, "No", 2, 90.0),
    (None, "Yes", 2, 46.0),
]


@pytest.fixture(scope="module")
def students(spark):
    names = [f.name for f in STUDENT_SCHEMA.fields]
    rows = []
    for h, e, t, s in STUDENT_ROWS:
        rec = dict.fromkeys(names)
        rec.update(hours_studied=h, extracurricular_activities=e, tutoring_sessions=t, exam_score=s)
        rows.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(rows, STUDENT_SCHEMA)
