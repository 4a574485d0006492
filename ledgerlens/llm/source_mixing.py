"""Mix sources to target weights by cutting a random order at exact budgets.

Every document gets a hash-random key. Within a source the key range is split
into equal bins, about as many as each bin has documents, so that neither the
bins of a source nor the documents of a bin grow beyond the square root of the
source. Word counts summed per bin give each bin's offset, and a running sum
inside the bin gives each document's place in its source's random order. A
source's budget is then cut at the exact word; a budget above the source's
size repeats whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import WORD, saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 20


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words. A source stops at ``max_epochs`` times its
    size and the others share the excess by weight. At the resulting common
    level a source's target is min(cap, level * weight); the level is the
    largest of (total - caps of the first k) / (weights of the rest) over
    sources in order of cap / weight. Works on one row per source.
    """
    if total_share > max_epochs:
        raise ValueError("total_share can't be reached within max_epochs")
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(by_fill), F.lit(0.0))
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0.0))
    return (
        ranked.withColumn("level", left / free)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a weighted mix takes.

    Returns ``doc_id``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` (of the document's source) and ``taken`` (repeats counted), one
    row per row of ``docs``. Per source, ``taken`` adds up to the target
    rounded to a whole word; only the document at the cut is taken in part.
    Depends on ids and texts only, so reruns agree. A null source is a source
    of its own; an empty table gives an empty result; other columns are ignored.
    """
    sizes = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), id_col).alias("key"),
        )
    )
    targets = source_targets(sizes, weights, total_share, max_epochs).withColumnRenamed("source", "of")
    unit = F.shiftrightunsigned("key", 11) / F.lit(float(2**53))
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "key", "source_no", "source_size", "target",
        F.floor(unit * F.ceil(F.sqrt("n_docs"))).alias("bin"),
    )
    offsets = (
        placed.groupBy("source_no", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("offset", F.sum("words").over(Window.partitionBy("source_no").orderBy("bin")) - F.col("words"))
        .drop("words")
    )
    in_bin = Window.partitionBy("source_no", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.expr("cast(round(target) as long) div nullif(source_size, 0)"), F.lit(0))
    return (
        placed.withColumn("before", F.sum("size").over(in_bin) - F.col("size"))
        .join(offsets, ["source_no", "bin"])
        .withColumn("rest", budget - epochs * F.col("source_size") - F.col("offset") - F.col("before"))
        .select(
            "doc_id", "size", "source_size", "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", "rest"))).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it.

    Texts are never cut: the document at a source's cut is taken whole when at
    least half of it is within the budget. Keeps the columns of ``docs``.
    Documents without words add nothing to a mix and are left out. Rows that
    repeat id, source and text are taken equally often.
    """
    rows = docs.withColumn("__row", F.xxhash64(id_col, source_col, text_col))
    taken = mix_sources(rows, id_col="__row", text_col=text_col, source_col=source_col, **options).where("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias("__row")).agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("__times"))
    return rows.join(times.where("__times > 0"), "__row").withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__times")))).select(*docs.columns)
