"""How certain the mean exam score of each band of study hours is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import band_label


def study_band_intervals(students: DataFrame, replicates: int = 1000, confidence: float = 0.95) -> DataFrame:
    """Mean score per study band with the interval that resampling the students gives.

    A bootstrap in one pass: in each replicate a student counts as often as a
    Poisson draw with mean 1 says. The draws of n students with the same score
    add up to one draw with mean n, so students are first counted per band and
    score, and the work after that doesn't grow with their number. Draws are
    seeded by band and score: reruns and recomputed tasks agree.

    Returns ``hours_studied_range``, ``n_students``, ``avg_exam_score``, ``low`` and
    ``high``. Students without a score are left out; bands are those of
    ``score_by_study_band``. A band with one student has an interval of no width.
    """
    band = band_label("hours_studied").alias("band")
    counts = students.where("exam_score IS NOT NULL").groupBy(band, F.col("exam_score").alias("score")).agg(F.count("*").alias("n"))

    def resampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                draws = np.random.default_rng(row.seed % 2**64).poisson(row.n, replicates)
                # Replicate 0 is the table as it is.
                weights = np.concatenate([[row.n], draws]).astype(float)
                sums[row.band] = sums.get(row.band, 0) + np.stack([weights, weights * row.score])
        for name, (weights, scores) in sums.items():
            yield pd.DataFrame({"band": name, "replicate": range(replicates + 1), "weight": weights, "scores": scores})

    seeded = counts.withColumn("seed", F.xxhash64("band", "score"))
    parts = seeded.mapInPandas(resampled, "band string, replicate int, weight double, scores double")
    means = parts.groupBy("band", "replicate").agg(F.sum("weight").alias("weight"), F.try_divide(F.sum("scores"), F.sum("weight")).alias("mean"))
    actual, tail = F.col("replicate") == 0, (1 - confidence) / 2
    bounds = F.percentile(F.when(~actual, F.col("mean")), F.array(F.lit(tail), F.lit(1 - tail)))
    bands = means.groupBy("band").agg(F.max(F.when(actual, F.col("weight"))).cast("long").alias("n_students"), F.max(F.when(actual, F.col("mean"))).alias("avg_exam_score"), bounds.alias("bounds"))
    return bands.select(F.col("band").alias("hours_studied_range"), "n_students", "avg_exam_score", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"))
