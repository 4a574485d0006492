"""Student cohort analyses: factor profiles, associations, percentiles,
table checks and a least-squares fit of the score.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.profiles import (
    association,
    mean_by_each_factor,
    mean_by_factor_pair,
    null_and_width_profile,
)
from ledgerlens.operators.quantiles import approx_percentiles_by_group, exact_percentiles
from ledgerlens.session import evenly_dealt
from ledgerlens.sources.schemas import (
    STUDENT_COLUMNS,
    STUDENT_NUMERIC_FACTORS,
    STUDENT_TEXT_COLUMNS,
    STUDENT_TEXT_WIDTHS,
)


def score_by_factor(students: DataFrame) -> DataFrame:
    """Count and mean score for every value of every text factor, in long form."""
    return mean_by_each_factor(students, STUDENT_TEXT_COLUMNS, "exam_score")


def score_by_factor_pair(
    students: DataFrame, factor_a: str = "teacher_quality", factor_b: str = "motivation_level"
) -> DataFrame:
    """Count and mean score for every combination of two text factors' values."""
    if factor_a not in STUDENT_TEXT_COLUMNS or factor_b not in STUDENT_TEXT_COLUMNS:
        raise ValueError("factor_a and factor_b must name text columns of the student table")
    return mean_by_factor_pair(students, factor_a, factor_b, "exam_score")


def factor_association(students: DataFrame) -> DataFrame:
    """Slope and correlation of the score on each numeric factor."""
    return association(students, STUDENT_NUMERIC_FACTORS, "exam_score")


def student_score_percentiles(
    students: DataFrame, qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)
) -> DataFrame:
    """Nearest-rank percentiles of the score over all students."""
    out = exact_percentiles(students, "exam_score", qs, count_name="n_students")
    return out.select("q", F.col("exam_score").alias("score"), "n_students")


def approx_score_quantiles(
    students: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Sketch percentiles of the score per teacher quality level (rank error 1e-4)."""
    names = [f"_p{i}" for i in range(len(qs))]
    wide = approx_percentiles_by_group(
        students, ["teacher_quality"], "exam_score", qs, names, count_name="n_students"
    )
    stacked = ", ".join(f"CAST({q!r} AS DOUBLE), {n}" for q, n in zip(qs, names))
    return wide.selectExpr(
        "teacher_quality", f"stack({len(qs)}, {stacked}) AS (q, score)", "n_students"
    )


def student_constraint_violations(students: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and text longer than the declared width."""
    return null_and_width_profile(students.select(*STUDENT_COLUMNS), STUDENT_TEXT_WIDTHS)


def student_duplicate_rows(students: DataFrame) -> DataFrame:
    """Row contents occurring at least twice (NULL equal to NULL), with their count.

    Grouping on all twenty columns treats NULLs as equal; the partial
    aggregation collapses copies map-side, so a content repeated across a
    third of the table is one row per task before the shuffle.  Rows are dealt
    evenly first, so no task holds the distinct rows of a whole file.
    """
    return (
        evenly_dealt(students).groupBy(*STUDENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def _ols_from_moments(row, k: int):
    """Solve the centred normal equations from aggregated moments."""
    n = row["n"]
    if n is None or n <= k:
        return None
    cxx = np.zeros((k, k))
    cxy = np.zeros(k)
    means = np.zeros(k)
    for i in range(k):
        means[i] = row[f"m{i}"]
        cxy[i] = row[f"cy{i}"]
        for j in range(i, k):
            cxx[i, j] = cxx[j, i] = row[f"c{i}_{j}"]
    if np.linalg.matrix_rank(cxx) < k:
        return None
    beta = np.linalg.solve(cxx, cxy)
    intercept = row["my"] - float(beta @ means)
    vy = row["vy"]
    r2 = float(beta @ cxy) / vy if vy and vy > 0 else None
    return intercept, beta, r2


def exam_score_regression(students: DataFrame) -> DataFrame:
    """Ordinary least squares of the score on an intercept and six factors.

    Uses complete rows only.  The fit needs means, variances and
    co-variances of the seven variables -- 35 numbers from one aggregation
    with Spark's numerically stable co-moment aggregates, however many rows
    there are -- and the 6 x 6 system is solved on the driver.  If it has no
    unique solution, every coefficient and r2 is NULL.
    """
    factors = STUDENT_NUMERIC_FACTORS
    k = len(factors)
    complete = students.where(
        F.col("exam_score").isNotNull() & F.expr(" AND ".join(f"{f} IS NOT NULL" for f in factors))
    ).select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(factors)],
             F.col("exam_score").cast("double").alias("y"))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.var_pop("y").alias("vy")]
    for i in range(k):
        aggs.append(F.avg(f"x{i}").alias(f"m{i}"))
        aggs.append(F.covar_pop(f"x{i}", "y").alias(f"cy{i}"))
        for j in range(i, k):
            aggs.append(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}"))
    row = complete.agg(*aggs).first()
    fit = _ols_from_moments(row, k)
    n = int(row["n"] or 0)
    terms = ["intercept", *factors]
    if fit is None:
        rows = [(t, None, n, None) for t in terms]
    else:
        intercept, beta, r2 = fit
        coefs = [float(intercept), *[float(b) for b in beta]]
        rows = [
            (t, c if math.isfinite(c) else None, n, r2) for t, c in zip(terms, coefs)
        ]
    spark = students.sparkSession
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint, r2 double")


# Equivalent SQL over a ``student_records`` view (DuckDB dialect).

SCORE_BY_FACTOR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS factor, {c} AS value, COUNT(*) AS n_students, AVG(exam_score) AS avg_exam_score "
    f"FROM student_records GROUP BY {c}"
    for c in STUDENT_TEXT_COLUMNS
)

SCORE_BY_FACTOR_PAIR_SQL = """
SELECT 'teacher_quality' AS factor_a, teacher_quality AS value_a,
       'motivation_level' AS factor_b, motivation_level AS value_b,
       COUNT(*) AS n_students, AVG(exam_score) AS avg_exam_score
FROM student_records GROUP BY teacher_quality, motivation_level
"""

FACTOR_ASSOCIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS factor, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_pop({f}) > 0 AND var_pop(exam_score) > 0
            THEN covar_pop({f}, exam_score) / var_pop({f}) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND var_pop({f}) > 0 AND var_pop(exam_score) > 0
            THEN covar_pop({f}, exam_score) / sqrt(var_pop({f}) * var_pop(exam_score)) END AS correlation
FROM student_records WHERE {f} IS NOT NULL AND exam_score IS NOT NULL"""
    for f in STUDENT_NUMERIC_FACTORS
)

STUDENT_SCORE_PERCENTILES_SQL = """
WITH c AS (SELECT exam_score, COUNT(*) AS c FROM student_records WHERE exam_score IS NOT NULL GROUP BY 1),
k AS (SELECT *, SUM(c) OVER (ORDER BY exam_score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                SUM(c) OVER () AS n FROM c),
q AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS q)
SELECT q.q, min(exam_score) AS score, CAST(max(n) AS BIGINT) AS n_students
FROM q, k WHERE cum * 100 >= CAST(round(q.q * 100) AS INT) * n
GROUP BY q.q
"""

STUDENT_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
    + (
        f"CAST(count_if(length({c}) > {STUDENT_TEXT_WIDTHS[c]}) AS BIGINT)"
        if c in STUDENT_TEXT_WIDTHS
        else "CAST(NULL AS BIGINT)"
    )
    + " AS n_too_long FROM student_records"
    for c in STUDENT_COLUMNS
)

STUDENT_DUPLICATE_ROWS_SQL = """
SELECT *, COUNT(*) AS n_copies FROM student_records GROUP BY ALL HAVING COUNT(*) >= 2
"""

LOAD_STUDENT_RECORDS_SQL = "SELECT * FROM student_records"
