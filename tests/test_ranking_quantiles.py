"""Global ordering in value ranges, exact and sketch percentiles, and the
least-squares fit, each against a direct computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerlens.operators import quantiles as qt
from ledgerlens.operators import ranking as rk
from ledgerlens.plans import student_analyses as st
from ledgerlens.sources.tables import read_sales, read_students


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.randint(0, 400)) if rnd.random() > 0.05 else None, rnd.choice("abc")) for _ in range(3000)]
    rows += [(7.0, "a")] * 800  # one hot value holding a fifth of the rows
    return rows, spark.createDataFrame(rows, "v double, g string")


def _dense(rows):
    distinct = sorted({v for v, _ in rows if v is not None}, reverse=True)
    pos = {v: i + 1 for i, v in enumerate(distinct)}
    has_null = any(v is None for v, _ in rows)
    return lambda v: 1 if v is None else pos[v] + (1 if has_null else 0)


def test_dense_rank_all(values):
    rows, df = values
    expect = _dense(rows)
    got = rk.dense_rank_all(df, "v", name="r").collect()
    assert len(got) == len(rows)
    assert all(r.r == expect(r.v) for r in got)


def test_positions_over_thousands_of_ranges(spark):
    df = spark.range(20_000).selectExpr("(id * 7919) % 20000 AS v", "id % 3 AS w")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rk.value_positions(df, "v", "w", descending=False).toPandas().sort_values("v")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (got["position"].to_numpy() == np.arange(1, 20_001)).all()
    assert (got["cum_weight"].to_numpy() == got["w"].cumsum().to_numpy()).all()


def test_global_rank_gapped(values):
    rows, df = values
    ranked = rk.global_rank(df, "v", True, "r").collect()
    assert len(ranked) == len(rows)
    n_null = sum(1 for v, _ in rows if v is None)
    for r in ranked:
        if r.v is None:
            assert r.r == 1
        else:
            assert r.r == 1 + n_null + sum(1 for v, _ in rows if v is not None and v > r.v)


def _nearest_rank(xs, q):
    xs = sorted(xs)
    k = max(1, math.ceil(q * len(xs) - 1e-12))
    return xs[k - 1]


def test_exact_percentiles_by_group(values):
    rows, df = values
    got = qt.exact_percentiles_by_group(df, ["g"], "v", (0.1, 0.5, 0.9, 0.99), ("a", "b", "c", "d"), "n").collect()
    for r in got:
        xs = [v for v, g in rows if g == r.g and v is not None]
        assert r.n == len(xs)
        for q, name in zip((0.1, 0.5, 0.9, 0.99), "abcd"):
            assert r[name] == _nearest_rank(xs, q)


def test_exact_percentiles_global(values):
    rows, df = values
    got = {r.q: r for r in qt.exact_percentiles(df, "v", (0.1, 0.25, 0.5, 0.75, 0.9), "n").collect()}
    xs = [v for v, _ in rows if v is not None]
    for q, r in got.items():
        assert r.v == _nearest_rank(xs, q) and r.n == len(xs)


def test_approx_percentiles_rank_error(spark, data_root):
    sales = read_sales(spark, f"{data_root}/sf0.01")
    got = qt.approx_percentiles_by_group(sales, ["warehouse"], "total", (0.5, 0.9, 0.99), ("a", "b", "c"), "n").collect()
    per = {}
    for r in sales.select("warehouse", "total").where("total IS NOT NULL").collect():
        per.setdefault(r.warehouse, []).append(r.total)
    for r in got:
        xs = per[r.warehouse]
        n = len(xs)
        assert r.n == n
        for q, name in zip((0.5, 0.9, 0.99), "abc"):
            v = r[name]
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert v in xs
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_regression_matches_least_squares(spark, data_root):
    students = read_students(spark, f"{data_root}/sf0.01")
    factors = ["hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions", "physical_activity"]
    rows = students.select(*factors, "exam_score").dropna().collect()
    x = np.array([[1.0, *[float(r[f]) for f in factors]] for r in rows])
    y = np.array([float(r.exam_score) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in st.exam_score_regression(students).collect()}
    for term, b in zip(["intercept", *factors], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-8)
        assert got[term].n == len(rows)
        assert got[term].r2 == pytest.approx(r2, rel=1e-9)


def test_regression_without_unique_solution_is_null(spark):
    from ledgerlens.sources.schemas import STUDENT_SCHEMA

    names = [f.name for f in STUDENT_SCHEMA.fields]
    rows = []
    for i in range(20):
        rec = dict.fromkeys(names)
        # attendance is an exact multiple of hours, so the fit is not unique
        rec.update(hours_studied=i, attendance=2.0 * i, sleep_hours=float(i % 3), previous_scores=float(i * i),
                   tutoring_sessions=i % 4, physical_activity=i % 5, exam_score=float(50 + i))
        rows.append(tuple(rec[n] for n in names))
    got = st.exam_score_regression(spark.createDataFrame(rows, STUDENT_SCHEMA)).collect()
    assert all(r.coefficient is None and r.r2 is None for r in got)
