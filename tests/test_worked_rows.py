"""Reports over seven made-up orders and a few made-up students, with rows worked out by hand.

They hold a NULL in every column but the key, and ties for most ranks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import as_multiset, rows_of
from ledgerlens.plans import sales_analyses as sa
from ledgerlens.plans import sales_reports as sr
from ledgerlens.plans import student_analyses as st
from ledgerlens.sources.schemas import SALES_SCHEMA, STUDENT_NUMERIC_FACTORS, STUDENT_SCHEMA

JUNE, JULY, AUGUST = (dt.date(2022, month, 1) for month in (6, 7, 8))

ORDERS = [
    ("1", dt.date(2022, 6, 10), "North", "Wholesale", "Brakes", 2, D("5.00"), D("10.00"), "Cash", D("0.00")),
    ("2", dt.date(2022, 6, 20), "North", "Wholesale", "Lights", 3, D("2.00"), D("10.00"), "Cash", D("0.00")),
    ("3", JULY, "North", "Retail", "Brakes", 1, D("5.01"), D("30.00"), "Transfer", D("0.01")),
    ("4", dt.date(2022, 8, 5), "North", "Retail", "Lights", None, None, D("4.00"), "Cash", D("0.00")),
    ("5", None, "South", "Wholesale", None, 4, D("1.00"), None, "Transfer", D("0.01")),
    ("6", dt.date(2022, 8, 9), "South", "Wholesale", "Tyres", 5, None, None, None, None),
    ("7", dt.date(2022, 8, 9), "North", "Retail", "Brakes", 1, D("1.00"), D("24.00"), "Card", D("0.01")),
]

WORKED = {
    "best_worst_ratio": [("Brakes", 63.98, "Lights", 14.0, 4.57)],
    "peak_wholesale_month": [("Brakes", "June", "North", 10.0), ("Lights", "June", "North", 10.0)],
    "order_share": [
        ("Wholesale", "Cash", 2, 0.5, 2 / 7, True), ("Wholesale", "Transfer", 1, 0.25, 1 / 7, False), ("Wholesale", None, 1, 0.25, 1 / 7, False),
        *[("Retail", payment, 1, 1 / 3, 1 / 7, True) for payment in ("Transfer", "Cash", "Card")],
    ],
    "fees_by_payment": [("Cash", 3, 0.0, 0.0), ("Transfer", 2, 0.02, 0.3), (None, 1, None, None), ("Card", 1, 0.01, 0.24)],
    # Brakes sold for 10.00, 29.99 and 23.99, lights for 10.00 and, two months on, 4.00.
    "biggest_mover": [("North", "July     ", "Brakes", 19.99), ("North", "August   ", "Brakes", -6.0), ("North", "August   ", "Lights", -6.0)],
    "missing_periods": [("North", "Lights", JULY), ("South", "Tyres", JUNE), ("South", "Tyres", JULY)],
    "volume_vs_revenue": [("Brakes", 4, 63.98, 3.67, 2, 3), ("Lights", 3, 14.0, 2.0, 4, 4), (None, 4, None, 1.0, 2, 1), ("Tyres", 5, None, None, 1, 1)],
    "wholesale_monthly_revenue_calendar": [("Brakes", JUNE, "North", 10.0), ("Lights", JUNE, "North", 10.0), (None, None, "South", None), ("Tyres", AUGUST, "South", None)],
    "daily_warehouse_revenue": [
        ("North", dt.date(2022, 6, 10), 1, 2, 10.0), ("North", dt.date(2022, 6, 20), 1, 3, 10.0), ("North", JULY, 1, 1, 29.99), ("North", dt.date(2022, 8, 5), 1, None, 4.0),
        ("North", dt.date(2022, 8, 9), 1, 1, 23.99), ("South", dt.date(2022, 8, 9), 1, 5, None),
    ],
    "cumulative_monthly_revenue": [("North", JUNE, 20.0, 20.0), ("North", JULY, 29.99, 49.99), ("North", AUGUST, 27.99, 77.98), ("South", AUGUST, None, None)],
    "average_order_value": [("North", "Wholesale", 2, 5, 10.0), ("North", "Retail", 3, 2, 19.33), ("South", "Wholesale", 2, 9, None)],
    "client_mix_by_month": [(JUNE, "Wholesale", 2, 1.0), (JULY, "Retail", 1, 1.0), (AUGUST, "Retail", 2, 2 / 3), (AUGUST, "Wholesale", 1, 1 / 3)],
    "net_revenue_fee_rate": [("North", 78.0, 0.54, 77.46), ("South", None, 0.0, None)],
    "monthly_revenue_trend_calendar": [
        ("North", "Brakes", JUNE, 10.0, None, None), ("North", "Brakes", JULY, 29.99, 10.0, 19.99), ("North", "Brakes", AUGUST, 23.99, 29.99, -6.0),
        ("North", "Lights", JUNE, 10.0, None, None), ("North", "Lights", JULY, 0.0, 10.0, -10.0), ("North", "Lights", AUGUST, 4.0, 0.0, 4.0), ("South", "Tyres", AUGUST, None, None, None),
    ],
    "warehouse_product_scorecard": [
        ("North", "Brakes", 3, 4, 63.98, 63.98 / 77.98, 1), ("North", "Lights", 2, 3, 14.0, 14 / 77.98, 2), ("South", None, 1, 4, None, None, 1), ("South", "Tyres", 1, 5, None, None, 1),
    ],
}


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, SALES_SCHEMA)


@pytest.mark.parametrize("name", WORKED)
def test_sales_analysis(orders, name):
    assert as_multiset(rows_of(getattr(sa, name)(orders))) == as_multiset(WORKED[name])


def test_top_lines_with_and_without_missing_revenue(orders):
    north = [("Brakes", "North", 63.98, 1), ("Lights", "North", 14.0, 2)]
    assert as_multiset(rows_of(sr.top_product_lines(orders))) == as_multiset([*north, (None, "South", None, 1), ("Tyres", "South", None, 1)])
    assert as_multiset(rows_of(sr.top_product_lines(orders, drop_null_measure=True))) == as_multiset(north)


def test_ratio_without_a_divisor(spark, orders):
    free = orders.where("product_line = 'Brakes'").selectExpr("* EXCEPT (total, payment_fee)", "CAST(0 AS DECIMAL(6,2)) AS total", "CAST(0 AS DECIMAL(6,2)) AS payment_fee")
    assert rows_of(sa.best_worst_ratio(free)) == [("Brakes", 0.0, "Brakes", 0.0, None)]
    assert sa.best_worst_ratio(orders.where("total IS NULL")).isEmpty()
    assert sa.peak_wholesale_month(orders.where("total IS NULL")).isEmpty()


def students(spark, *rows):
    """Students with these hours and scores; all other numbers are 1 and all texts NULL."""
    base = dict.fromkeys(STUDENT_SCHEMA.names) | dict.fromkeys(STUDENT_NUMERIC_FACTORS, 1)
    made = [base | {"hours_studied": hours, "exam_score": score} for hours, score in rows]
    return spark.createDataFrame([tuple(float(v) if v is not None and f.dataType.typeName() == "double" else v for f in STUDENT_SCHEMA for v in [row[f.name]]) for row in made], STUDENT_SCHEMA)


def test_factor_association(spark):
    got = rows_of(st.factor_association(students(spark, (1, 2), (2, 6), (3, 4), (3, 4), (None, 9), (7, None))))
    # Means are 2.25 and 4; products of distances sum to 2, squares to 2.75 and 8.
    worked = ("hours_studied", 4, 2 / 2.75, 2 / 22**0.5)
    assert as_multiset(got) == as_multiset([worked, *[(factor, 5, None, None) for factor in STUDENT_NUMERIC_FACTORS if factor != "hours_studied"]])
