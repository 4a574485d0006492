"""Parts bought together, customer survival, revenue levels and matched students against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal as D

import numpy as np
import pytest

from helpers import rows_of
from ledgerlens.plans import customer_orders as co
from ledgerlens.plans import matched_students as ms
from ledgerlens.plans import revenue_levels as rl
from ledgerlens.sources.schemas import SALES_SCHEMA, STUDENT_NUMERIC_FACTORS, STUDENT_SCHEMA
from ledgerlens.sources.tables import read_students


def plain_part_sets(orders, min_orders):
    """Intersections of orders are the only sets that no larger one replaces."""
    sets = set(orders)
    while True:
        more = {a & b for a in sets for b in orders} | sets
        if more == sets:
            break
        sets = more
    result = {}
    for parts in sets:
        n = sum(parts <= order for order in orders)
        if len(parts) > 1 and n >= min_orders:
            result[tuple(sorted(parts))] = (n, n / (len(orders) * math.prod(sum(p in order for order in orders) / len(orders) for p in parts)))
    return result


@pytest.mark.parametrize("min_orders", [1, 2, 4])
def test_parts_bought_together(spark, min_orders):
    random.seed(4)
    orders = [frozenset(random.sample(range(9), random.randrange(1, 6))) for _ in range(30)] + [frozenset(range(20, 50))] * 4
    lines = [(key, part) for key, order in enumerate(orders) for part in order] * 2 + [(99, None), (100, None)]
    got = co.parts_bought_together(spark.createDataFrame(lines, "l_orderkey long, l_partkey long"), min_orders).collect()
    want = plain_part_sets(orders, min_orders)
    assert len(got) == len(want) and {tuple(r.parts): r.n_orders for r in got} == {parts: n for parts, (n, _) in want.items()}
    assert all(r.lift == pytest.approx(want[tuple(r.parts)][1]) for r in got)


def test_no_lines_give_no_sets(spark):
    assert co.parts_bought_together(spark.createDataFrame([], "l_orderkey long, l_partkey long")).isEmpty()


def test_customer_activity_survival(spark):
    def day(n):
        return dt.datetime(2020, 1, 1, 13) + dt.timedelta(days=n)

    orders = [(1, day(0)), (1, day(10)), (2, day(5)), (3, day(0)), (3, day(10)), (4, day(100)), (4, day(500)), (5, day(490)), (6, day(0)), (6, day(135)), (None, day(900)), (7, None)]
    got = co.customer_activity_survival(spark.createDataFrame(orders, "o_custkey long, o_orderdate timestamp"))
    # Customer 6 ordered exactly 365 days before the last order, so is still active.
    assert rows_of(got.orderBy("days")) == [(0, 6, 1, float(f"{5 / 6:.9g}")), (10, 4, 2, float(f"{5 / 12:.9g}"))]


def plain_starts(values, min_months):
    """The best of all splits, listed one by one."""
    n = len(values)
    if n < 2 * min_months:
        return [0]
    penalty = math.log(n) * np.mean(np.diff(values) ** 2)
    splits = []
    for runs in range(1, n // min_months + 1):
        for cuts in itertools.combinations(range(1, n), runs - 1):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= min_months:
                total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + penalty * (runs - 1)
                splits.append((total, runs, edges[:-1]))
    least = min(splits)[0]
    return min((runs, starts) for total, runs, starts in splits if total <= least * (1 + 1e-9) + 1e-12)[1]


def test_level_starts_equal_the_best_of_all_splits():
    random_ = np.random.default_rng(3)
    for n in range(1, 13):
        for _ in range(8):
            values = np.round(random_.normal(0, 1, n) + 6 * random_.integers(0, 2, n).cumsum() % 13, 1)
            for min_months in (1, 2, 3):
                assert rl.level_starts(values, min_months) == plain_starts(values, min_months), (values, min_months)
    assert rl.level_starts(np.zeros(9), 2) == [0]
    # Changes at 3 and at 4 are equally good: the earlier one wins.
    assert rl.level_starts(np.array([0.0, 0, 0, 50, 100, 100, 100]), 3) == [0, 3]


def test_revenue_change_points(spark):
    totals = {1: "10.00", 2: "10.00", 3: "10.00", 4: "90.00", 5: None, 6: "90.00", 7: "90.00"}
    rows = [(f"A{m}", dt.date(2022, m, 3), "North", "Retail", "Lighting", 1, D(1), total and D(total), "Cash", D(0)) for m, total in totals.items()]
    rows += [("B", dt.date(2022, 1, 1), None, "Retail", None, 1, D(1), D(5), "Cash", D(0)), ("C", None, "North", "Retail", "Lighting", 1, D(1), D(5), "Cash", D(0))]
    got = rl.revenue_change_points(spark.createDataFrame(rows, SALES_SCHEMA))
    assert rows_of(got) == [("North", "Lighting", dt.date(2022, 4, 1), 10.0, 90.0)]


def student(tutoring, score, hours, gender="Male", school="Public"):
    values = dict.fromkeys(STUDENT_SCHEMA.names) | dict.fromkeys(STUDENT_NUMERIC_FACTORS, 1) | {"tutoring_sessions": tutoring, "exam_score": score, "hours_studied": hours, "gender": gender, "school_type": school}
    return tuple(float(v) if v is not None and f.dataType.typeName() == "double" else v for f in STUDENT_SCHEMA for v in [values[f.name]])


def test_matched_tutoring_effect(spark):
    # Within each hours value half, or three quarters, are tutored: the model fits both shares exactly.
    rows = [student(1, 70, 10), student(0, 60, 10), student(2, 72, 10), student(0, 66, 10)]
    rows += [student(1, 90, 30), student(1, 92, 30), student(3, 94, 30), student(0, 80, 30)]
    # All students of this school are tutored, so none is like them.
    rows += [student(1, 50, 10, school="Private"), student(1, None, 10), student(None, 60, 10)]
    got = ms.matched_tutoring_effect(spark.createDataFrame(rows, STUDENT_SCHEMA)).first()
    assert got[:3] == (6, 3, 5)
    assert got.raw_difference == pytest.approx(468 / 6 - 206 / 3)
    assert got.matched_difference == pytest.approx((7 + 9 + 10 + 12 + 14) / 5)
    assert ms.matched_tutoring_effect(spark.createDataFrame(rows[:1], STUDENT_SCHEMA)).isEmpty()


def test_students_without_a_match(spark):
    rows = [student(1, 70, 10, "Male"), student(0, 60, 10, "Female")]
    assert tuple(ms.matched_tutoring_effect(spark.createDataFrame(rows, STUDENT_SCHEMA)).first()) == (1, 1, 0, 10.0, None)


def test_matching_with_missing_factors(spark, data_root):
    students = read_students(spark, f"{data_root}/odd")
    known = students.dropna(subset=["exam_score", *STUDENT_NUMERIC_FACTORS])
    got = ms.matched_tutoring_effect(students).first()
    assert got.n_tutored == known.where("tutoring_sessions > 0").count() and got.n_tutored + got.n_untutored == known.count()
    assert 0.9 * got.n_tutored < got.n_matched <= got.n_tutored and 0 < got.matched_difference < 10
