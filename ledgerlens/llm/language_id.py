"""Tell the language of texts: first the language family, then the language.

Linear classifiers over hashed byte trigrams decide in two steps. One-versus-
rest classifiers pick the family; within it, one-versus-one support vector
machines separate each pair of languages and vote. All are fitted on a bounded
sample of labelled texts. Trigram counts are summed over whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import saved

# Families of closely related languages by ISO 639-1 code; others stand alone.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt ug uz",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
# The most texts that the classifiers are fitted on, shared evenly by the languages.
TRAINING_TEXTS = 2000
BUCKET_BITS = 13
BLOCK_BYTES = 1 << 20
# Sigmoid slope that turns a margin of 1 into a confidence of 0.95.
SLOPE = 3.0


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; number signs such as ``½`` and ``②`` are none."""
    return any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of the byte trigrams of the whole lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for at in range(0, len(data) - 2, BLOCK_BYTES):
        b = data[at : at + BLOCK_BYTES + 2].astype(np.uint16)
        counts += np.bincount((b[:-2] * 40503 + b[1:-1] * 28411 + b[2:] * 9973) >> (16 - BUCKET_BITS), minlength=len(counts))
    return counts


def fit_svm(rows: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss; the last one is the bias.

    Accelerated gradient descent; both classes weigh the same.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(rows.dtype)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(rows.dtype)
    rate = 1 / (2 * (share * (rows**2).sum(1)).sum() + penalty)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead)) * share * sign
        after = ahead + rate * (2 * (short @ rows) - penalty * ahead)
        ahead, weights = after + step / (step + 3) * (after - weights), after
    return weights


@dataclass
class LanguageModel:
    """Classifiers by family and by pair of languages, over scaled trigram shares."""

    scale: np.ndarray = field(default_factory=lambda: np.ones(1 << BUCKET_BITS, np.float32))
    members: dict[str, list[str]] = field(default_factory=dict)
    families: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def features(self, text: str) -> np.ndarray:
        counts = trigram_counts(text)
        return (counts / counts.sum() * self.scale).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 without a letter or a training text."""
        if not text or not self.members or not has_letter(text):
            return UNKNOWN, 0.0
        x = self.features(text)
        sure = {family: _sigmoid(x @ w[:-1] + w[-1]) for family, w in self.families.items()} or {next(iter(self.members)): 1.0}
        family = max(sure, key=sure.get)
        languages = self.members[family]
        votes = dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            w = self.pairs[a, b]
            first = _sigmoid(x @ w[:-1] + w[-1])
            votes[a] += first
            votes[b] += 1 - first
        language = max(votes, key=votes.get)
        return language, float(sure[family] * (votes[language] / (len(languages) - 1) if len(languages) > 1 else 1))


def _sigmoid(margin: float) -> float:
    return float(1 / (1 + np.exp(-SLOPE * np.clip(margin, -50, 50))))


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit the two levels of classifiers; texts without letters are left out."""
    known = [(text, language) for text, language in zip(texts, languages, strict=True) if text and has_letter(text)]
    model = LanguageModel()
    if not known:
        return model
    counts = np.array([trigram_counts(text) for text, _ in known], np.float32)
    counts /= counts.sum(1, keepdims=True)
    model.scale = (1 / np.sqrt(counts.mean(0) + 1e-5)).astype(np.float32)
    rows, truth = counts * model.scale, np.array([language for _, language in known])
    for language in sorted(set(truth)):
        model.members.setdefault(FAMILY_OF.get(language, language), []).append(language)
    if len(model.members) > 1:
        model.families = {family: fit_svm(rows, np.isin(truth, own)) for family, own in model.members.items()}
    for own in model.members.values():
        for a, b in combinations(own, 2):
            both = np.isin(truth, [a, b])
            model.pairs[a, b] = fit_svm(rows[both], truth[both] == a)
    return model


def training_sample(docs: DataFrame, usable: Column, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``text`` and ``lang`` of at most ``training_texts`` rows, as many for each language.

    Rows are picked by a hash of their id; a language short of rows gives all.
    A first cut by hash keeps about twice the rows wanted of each language, so
    ordering them takes no more work when a language has most of the rows.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = saved(labelled.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(training_texts))
    wanted = max(1, training_texts // max(1, sizes.count()))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    near = spot * F.col("size") < 2 * wanted + 50
    place = F.row_number().over(Window.partitionBy("lang").orderBy(spot, "doc_id"))
    picked = labelled.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(near).withColumn("place", place).where(F.col("place") <= wanted)
    return labelled.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi").select("text", "lang").limit(training_texts)


def identify_languages(docs: DataFrame, usable: Column | None = None, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``usable`` says which rows
    may be learnt from (default: all with a language). Returns ``doc_id``,
    ``lang_pred`` and ``score`` (0 to 1), one row per row of ``docs``. A text
    that is null or has no letter gets ``und`` and 0, as do all when no row has
    a language; an empty table gives no rows. Repeated rows are predicted each,
    alike. Equal votes go to the language that comes first by its code, equal
    families to the one learnt first. Predictions depend on the text alone;
    other columns are ignored.
    """
    sample = training_sample(docs.select("doc_id", "text", "lang"), F.lit(True) if usable is None else usable, training_texts).collect()
    model = fit_languages([row.text for row in sample], [row.lang for row in sample])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
