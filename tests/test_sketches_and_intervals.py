"""Order sketches, frequent values and score intervals against exact counts and known formulas."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from helpers import rows_of
from ledgerlens.plans import frequent_values as fv
from ledgerlens.plans import order_sketches as sk
from ledgerlens.plans import score_intervals as si
from ledgerlens.sources.schemas import LANDING_SCHEMA, STUDENT_SCHEMA
from ledgerlens.sources.tables import read_landing

DAY = dt.date(2023, 6, 1)


def deliveries(spark, days):
    """Made-up lines that only have an order number, landed on the given day of June."""
    rows = [(f"f{day}", i, order, dt.datetime(2023, 6, day, 12)) for day, orders in days.items() for i, order in enumerate(orders, 2)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_orders_count_once_in_a_period(spark):
    landing = deliveries(spark, {1: ["A,x", "B,x", ",x", ""], 2: ["B,y", '"C",x', "C\r"], 4: ["A,z"], 5: [",x"]})
    sketches = sk.daily_order_sketches(landing)
    day = {n: dt.date(2023, 6, n) for n in range(1, 10)}
    periods = [(day[1], day[1]), (day[1], day[2]), (day[1], day[2]), (day[2], day[4]), (day[3], day[3]), (day[5], day[9]), (day[4], day[1]), (None, day[4])]
    got = sk.distinct_orders_in_periods(sketches, spark.createDataFrame(periods, "first_day date, last_day date"))
    want = {(day[1], day[1]): 2, (day[1], day[2]): 3, (day[2], day[4]): 3, (day[3], day[3]): 0, (day[5], day[9]): 0, (day[4], day[1]): 0, (None, day[4]): 0}
    assert sorted(rows_of(got), key=str) == sorted([(*period, n) for period, n in want.items()], key=str)


def test_sketches_of_later_deliveries_are_merged(spark):
    first, second = {1: ["A,x", "B,x"]}, {1: ["B,x", "C,x"], 2: ["A,x"]}
    merged = sk.merged_sketches(sk.daily_order_sketches(deliveries(spark, first)), sk.daily_order_sketches(deliveries(spark, second)))
    periods = sk.trailing_periods(merged, (1, 2))
    got = {tuple(r) for r in sk.distinct_orders_in_periods(merged, periods).collect()}
    one = dt.timedelta(days=1)
    assert got == {(DAY, DAY, 3), (DAY - one, DAY, 3), (DAY + one, DAY + one, 1), (DAY, DAY + one, 3)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sketched_counts_are_near_exact_ones(spark, data_root, tables):
    landing = read_landing(spark, f"{data_root}/{tables}")
    lines = sk.first_field_lines(landing).where("order_number != ''").select("order_number", sk.landing_date("landed_at").alias("day")).distinct().collect()
    sketches = sk.daily_order_sketches(landing)
    got = sk.distinct_orders_in_periods(sketches, sk.trailing_periods(sketches, (1, 30))).collect()
    assert got
    for first, last, estimate in got:
        assert estimate == pytest.approx(len({r.order_number for r in lines if first <= r.day <= last}), rel=0.04)


def test_frequent_values_are_whole_and_exact(spark):
    random.seed(2)
    rows = [("a", f"rare{i}") for i in range(30000)] + [("a", "often")] * 2000 + [("a", "just")] * 325 + [("a", "under")] * 150
    rows += [(None, "x"), (None, "x"), (None, None), ("b", None)] + [("c", f"v{i}") for i in range(100)]
    random.shuffle(rows)
    got = fv.frequent_values(spark.createDataFrame(rows, "kind string, item string").repartition(7), "kind", "item", 0.01)
    counts, totals = Counter(r for r in rows if r[1]), Counter(kind for kind, item in rows if item)
    want = {(kind, item, n, n / totals[kind]) for (kind, item), n in counts.items() if n / totals[kind] >= 0.01}
    assert {tuple(r) for r in got.collect()} == want and len(want) == 103


def test_no_rows_have_no_frequent_values(spark):
    assert fv.frequent_values(spark.createDataFrame([], "kind string, item double"), "kind", "item").isEmpty()


def students(spark, rows):
    blank = dict.fromkeys(STUDENT_SCHEMA.names)
    return spark.createDataFrame([tuple((blank | {"hours_studied": h, "exam_score": s}).values()) for h, s in rows], STUDENT_SCHEMA)


def test_intervals_match_the_standard_error(spark):
    random.seed(3)
    rows = [(hours, float(round(random.gauss(mean, 6)))) for hours, mean, n in ((3, 60, 400), (8, 66, 2000)) for _ in range(n)]
    table = students(spark, rows + [(12, 70.0), (None, 50.0), (20, 54.0), (5, None)])
    got = {r.hours_studied_range: r for r in si.study_band_intervals(table).collect()}
    assert {band: r.n_students for band, r in got.items()} == {"1-5 hours": 400, "6-10 hours": 2000, "11-15 hours": 1, "16+ hours": 2}
    for band, hours in (("1-5 hours", 3), ("6-10 hours", 8)):
        scores = np.array([s for h, s in rows if h == hours])
        margin = 1.96 * scores.std() / len(scores) ** 0.5
        assert got[band].avg_exam_score == pytest.approx(scores.mean())
        assert got[band].low == pytest.approx(scores.mean() - margin, abs=0.2 * margin)
        assert got[band].high == pytest.approx(scores.mean() + margin, abs=0.2 * margin)
    assert (got["11-15 hours"].low, got["11-15 hours"].high) == (70, 70)
    assert (got["16+ hours"].low, got["16+ hours"].high) == (50, 54)
    again = si.study_band_intervals(table.repartition(5)).collect()
    assert {r.hours_studied_range: r for r in again} == got


def test_no_students_have_no_intervals(spark):
    assert si.study_band_intervals(students(spark, [(3, None)])).isEmpty()
