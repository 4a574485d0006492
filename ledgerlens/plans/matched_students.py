"""Effect of tutoring on the exam score between otherwise similar students."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import running_totals
from ledgerlens.session import checkpointed, evenly_dealt
from ledgerlens.sources.schemas import STUDENT_NUMERIC_FACTORS, STUDENT_TEXT_COLUMNS

NUMBERS = [c for c in STUDENT_NUMERIC_FACTORS if c != "tutoring_sessions"]


def with_propensity(students: DataFrame) -> DataFrame:
    """``students`` with ``propensity``, the modelled probability of being tutored.

    The model is a logistic regression without regularization on ``NUMBERS`` and
    every value of the text columns. Where all students with some value are
    tutored, or none is, its best coefficient is infinite: they get 1 or 0 and
    tell nothing about the others, so the model is fitted without them.
    """
    values = {c: F.coalesce(F.concat(F.lit("="), c), F.lit("NULL")) for c in STUDENT_TEXT_COLUMNS}
    open_ = checkpointed(evenly_dealt(students).select("tutored", "exam_score", *NUMBERS, *[value.alias(c) for c, value in values.items()]))
    settled = None
    while True:
        pairs = open_.select("tutored", F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in values])).alias("v"))
        shares = pairs.groupBy("v").agg(F.avg(F.col("tutored").cast("double")).alias("share"))
        pure = [(row.v.factor, row.v.value, row.share) for row in shares.where("share IN (0, 1)").collect()]
        if not pure:
            break
        fixed = F.coalesce(*[F.when(F.col(factor) == value, share) for factor, value, share in pure])
        rows = checkpointed(open_.withColumn("propensity", fixed))
        done = rows.where("propensity IS NOT NULL").select("tutored", "exam_score", "propensity")
        settled = done if settled is None else settled.unionByName(done)
        open_ = rows.where("propensity IS NULL").drop("propensity")
    if open_.isEmpty():
        return settled
    indexed = StringIndexer(inputCols=list(values), outputCols=[f"{c}_at" for c in values]).fit(open_).transform(open_)
    varied = [f"{c}_at" for c in values if indexed.select(F.max(f"{c}_at")).first()[0] > 0]
    if varied:
        indexed = OneHotEncoder(inputCols=varied, outputCols=[f"{c}_is" for c in varied]).fit(indexed).transform(indexed)
    ready = VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_is" for c in varied]], outputCol="factors").transform(indexed).withColumn("label", F.col("tutored").cast("double"))
    ready = checkpointed(ready.select("tutored", "exam_score", "factors", "label"))
    model = LogisticRegression(featuresCol="factors", labelCol="label", regParam=0.0, maxIter=500, tol=1e-14).fit(ready)
    fitted = model.transform(ready).select("tutored", "exam_score", vector_to_array("probability")[1].alias("propensity"))
    return fitted if settled is None else fitted.unionByName(settled)


def matched_tutoring_effect(students: DataFrame, reach: float = 0.01) -> DataFrame:
    """Mean score difference between tutored and untutored students, raw and matched.

    A tutored student is compared with all untutored ones whose propensity
    differs by at most ``reach``. Returns one row: ``n_tutored``,
    ``n_untutored``, ``n_matched`` (tutored students with a match),
    ``raw_difference`` and ``matched_difference``; none if either group is
    empty. Students with NULL in a numeric factor or the score are left out.

    Matches are never listed: running totals over all untutored students in
    order of propensity give their number and scores between two bounds.
    """
    known = students.dropna(subset=["exam_score", *STUDENT_NUMERIC_FACTORS]).withColumn("tutored", F.col("tutoring_sessions") > 0)
    counts = known.agg(F.count_if("tutored").alias("n_tutored"), F.count_if(~F.col("tutored")).alias("n_untutored"))
    empty = students.sparkSession.createDataFrame([], "n_tutored long, n_untutored long, n_matched long, raw_difference double, matched_difference double")
    if min(counts.first()) == 0:
        return empty
    by_propensity = checkpointed(with_propensity(known).groupBy("tutored", "propensity").agg(F.count("*").alias("n"), F.sum("exam_score").alias("score")))
    treated, others = by_propensity.where("tutored"), by_propensity.where("NOT tutored")
    ask = F.explode(F.array(*[F.struct(F.lit(place).alias("place"), (F.col("propensity") + by).alias("at")) for place, by in ((0, -reach), (2, reach))]))
    bounds = treated.select("propensity", ask.alias("ask")).select("propensity", "ask.place", "ask.at", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("score"))
    listed = others.select(F.lit(None).cast("double").alias("propensity"), F.lit(1).alias("place"), F.col("propensity").alias("at"), "n", "score")
    upto = running_totals(bounds.unionByName(listed), ["at", "place"], ["n", "score"]).where("place != 1")
    between = [F.sum(F.when(F.col("place") == 2, F.col(c)).otherwise(-F.col(c))).alias(f"{c}_near") for c in ("n", "score")]
    matched = treated.join(upto.groupBy("propensity").agg(*between), "propensity").where("n_near > 0")
    effect = matched.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_matched"), (F.sum(F.col("score") - F.col("n") * F.col("score_near") / F.col("n_near")) / F.sum("n")).alias("matched_difference"))
    means = {side: F.sum(F.when(where, F.col("score"))) / F.sum(F.when(where, F.col("n"))) for side, where in (("tutored", F.col("tutored")), ("others", ~F.col("tutored")))}
    raw = by_propensity.agg(
        F.sum(F.when(F.col("tutored"), F.col("n"))).alias("n_tutored"), F.sum(F.when(~F.col("tutored"), F.col("n"))).alias("n_untutored"), (means["tutored"] - means["others"]).alias("raw_difference")
    )
    n_matched, difference = (effect.select(c).scalar() for c in effect.columns)
    return raw.select("n_tutored", "n_untutored", n_matched.alias("n_matched"), "raw_difference", difference.alias("matched_difference"))
