"""Steps that hold a partition at a time get small ones, however the table is stored."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.plans import matched_students as ms
from ledgerlens.plans import student_analyses as st
from ledgerlens.sources.schemas import STUDENT_SCHEMA


@pytest.fixture
def students(spark, monkeypatch):
    """Made-up students in one partition, of which ten recur."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    columns = [F.pmod(F.xxhash64("id", F.lit(f.name)), F.lit(3 if f.dataType.simpleString() == "string" else 40)).cast(f.dataType).alias(f.name) for f in STUDENT_SCHEMA]
    rows = spark.range(400, numPartitions=1)
    return rows.unionByName(rows.limit(10)).coalesce(1).select(*columns)


def largest(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("job, estimator", [ (ms.matched_tutoring_effect, LogisticRegression)])
def test_models_are_fitted_on_small_partitions(students, monkeypatch, job, estimator):
    seen = []
    fit = estimator.fit
    monkeypatch.setattr(estimator, "fit", lambda self, data: seen.append(largest(data)) or fit(self, data))
    assert job(students).count() > 0
    assert seen and max(seen) <= 100


def test_repeated_rows_are_counted_over_small_partitions(students):
    found = st.student_duplicate_rows(students)
    assert found.count() == 10 and found.agg(F.sum("n_copies")).first()[0] == 20
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
