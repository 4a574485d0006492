"""Find toxic spans with a linear-chain conditional random field.

Documents are labelled, tokens are not: a small set of words and stems that
together cover the toxic documents, and hardly any others, labels the tokens of a
bounded sample. The field learns from those a weight for each token feature
and for each step between states. On a whole text, the forward-backward pass
gives each token its probability of being toxic; these add up to the
document's score, and runs of likely tokens are the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"[^\W\d_]+")
# The most documents of each label that the field is fitted on.
TRAINING_DOCS = 1000
FEATURE_BITS = 18
# Characters of the stems that stand for a word's inflected and compound forms.
STEMS = (5, 7)
WINDOW = 16
# Words whose weights a task keeps before it starts anew.
TABLE_WORDS = 200_000
PADDED_CELLS = 500_000
THRESHOLD = 0.7

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def with_stems(words: list[str]) -> list[tuple[str, str]]:
    """Each word and its longer stems (marked with a hyphen), with the word before it."""
    pairs = zip(["", *words], words, strict=False)
    return [(before, form) for before, word in pairs for form in (word, *(word[:n] + "-" for n in STEMS if len(word) > n))]


def covering_forms(toxic: list[list[str]], clean: list[list[str]], times: int = 3, min_share: float = 0.01, min_precision: float = 0.85) -> set[str]:
    """Words and stems that cover the toxic documents, each up to ``times`` times.

    Each next form is in the most toxic documents that still lack cover. It
    must be in at least three of them and ``min_share`` of all, and, were both
    labels as frequent, ``min_precision`` of the documents with it would be
    toxic. It must also follow half as many different words as it has
    documents, or 20: in copies of one document a word follows the same one.
    """
    in_clean = Counter(form for words in clean for form in {form for _, form in with_stems(words)})
    pairs = [set(with_stems(words)) for words in toxic]
    in_toxic = Counter(form for own in pairs for form in {form for _, form in own})
    follows = Counter(form for _, form in set().union(*pairs))
    balance = len(toxic) / max(1, len(clean))
    sharp = {form for form, n in in_toxic.items() if n >= min_precision * (n + in_clean[form] * balance) and follows[form] >= min(20, max(3, 0.5 * n))}
    least, chosen, left = max(3, min_share * len(toxic)), set(), [({form for _, form in own} & sharp, times) for own in pairs]
    while gain := Counter(form for forms, _ in left for form in forms):
        form, n = max(gain.items(), key=lambda x: (x[1], x[0]))
        if n < least:
            break
        chosen.add(form)
        left = [(forms - {form}, need - (form in forms)) for forms, need in left if need > (form in forms)]
    return chosen


def lower_words(text: str) -> list[str]:
    """Tokens of a text in lower case, split before: a lower-cased capital dotted I would split its word."""
    return [word.lower() for word in TOKEN.findall(text)]


def word_features(words: list[str]) -> np.ndarray:
    """Buckets of features, a row for each word.

    Columns: the word itself, its two stems, and the word as the left and as
    the right neighbour of another token.
    """
    parts = [(crc32(word.encode()), *(crc32(word[:n].encode(), n) for n in STEMS)) for word in words]
    own, short, long = np.array(parts, np.uint32).reshape(-1, 3).T
    return np.column_stack([own, short, long, own ^ np.uint32(0x9E3779B9), own ^ np.uint32(0x7F4A7C15)]) >> (32 - FEATURE_BITS)


def toxic_marginals(emission: np.ndarray, lengths: np.ndarray, start: float, steps: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each token of padded rows.

    ``emission`` has log-weights of the toxic state against the other, one row
    per text. ``steps[i, j]`` weighs going from state i to j. One pass from
    each end; messages are kept as probabilities, so they can't overflow.
    """
    odds = np.exp(np.clip(emission, -30, 30)).T
    (calm, enter), (leave, stay) = (steps / steps.sum(1, keepdims=True)).tolist()
    ahead = np.empty_like(odds)
    after = np.full(odds.shape[1], 1 / (1 + np.exp(-start)))
    for at in range(len(odds)):
        weight = after * odds[at]
        ahead[at] = filtered = weight / (weight + 1 - after)
        after = enter + (stay - enter) * filtered
    # back: weight of the rest of the text given the toxic state, relative to the other.
    back = np.ones(odds.shape[1])
    inside = np.arange(len(odds))[:, None] < lengths
    for at in range(len(odds) - 2, -1, -1):
        own = odds[at + 1] * back
        back = np.where(inside[at + 1], (leave + stay * own) / (calm + enter * own), 1.0)
        odds[at + 1] = own / odds[at + 1]
    odds[0] = back
    weight = ahead * odds
    return (weight / (weight + 1 - ahead)).T


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float64))
    bias: float = 0.0
    start: float = 0.0
    steps: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    # Weights of a document's evidence; without training nothing is toxic.
    score: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0, 0.0]))
    table: dict[str, int] = field(default_factory=dict, repr=False)
    table_weights: list[np.ndarray] = field(default_factory=list, repr=False)

    def word_weights(self, words: list[str]) -> np.ndarray:
        """Weights of each word in its own place, and on its right and left neighbours' tokens."""
        weights = self.weights[word_features(words)]
        return np.column_stack([weights[:, :3].sum(1) + self.bias, weights[:, 3], weights[:, 4]])

    def emissions(self, tokens: list[list[str]]) -> list[np.ndarray]:
        """Log-weight of the toxic state for each token of each text."""
        if len(self.table) > TABLE_WORDS:
            self.table, self.table_weights = {}, []
        table = self.table
        missing = list(set().union(*tokens).difference(table))
        table.update(zip(missing, range(len(table), len(table) + len(missing)), strict=True))
        self.table_weights = [np.concatenate([*self.table_weights, self.word_weights(missing)])]
        rows = []
        for words in tokens:
            own, left, right = self.table_weights[0][np.fromiter(map(table.__getitem__, words), np.int64, len(words))].T
            own[1:] += left[:-1]
            own[:-1] += right[1:]
            rows.append(own)
        return rows

    def marginals(self, texts: list[str | None]) -> list[np.ndarray]:
        """Toxic probability of each token of each whole text."""
        rows = self.emissions([lower_words(text or "") for text in texts])
        found: list[np.ndarray] = [np.empty(0)] * len(rows)
        group: list[int] = []
        by_length = sorted((i for i, row in enumerate(rows) if len(row)), key=lambda i: len(rows[i]))
        for place, i in enumerate(by_length):
            group.append(i)
            last = place == len(by_length) - 1
            if last or (len(group) + 1) * len(rows[by_length[place + 1]]) > PADDED_CELLS:
                lengths = np.array([len(rows[j]) for j in group])
                padded = np.zeros((len(group), lengths[-1]))
                for k, j in enumerate(group):
                    padded[k, : lengths[k]] = rows[j]
                for j, n, p in zip(group, lengths, toxic_marginals(padded, lengths, self.start, self.steps), strict=True):
                    found[j] = p[:n]
                group = []
        return found

    def document_score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(_evidence(marginals) @ self.score, -50, 50))))


def _evidence(marginals: np.ndarray) -> np.ndarray:
    """Inputs of the document score: likeliest token, expected toxic tokens, and all tokens."""
    top = np.clip(marginals.max(initial=1e-6), 1e-6, 1 - 1e-6)
    return np.array([1.0, np.log(top / (1 - top)), np.log1p(marginals[marginals > 0.1].sum()), np.log1p(len(marginals))])


def fit_toxicity(texts: list[str], toxic: list[bool], toxic_share: float | None = None, passes: int = 80) -> ToxicityModel:
    """Fit the field on tokens labelled through covering words, then the document score.

    ``toxic_share`` is the share of toxic documents where the sample comes
    from, if the sample has another.
    """
    model = ToxicityModel()
    tokens = [lower_words(text) for text in texts]
    if not any(toxic) or all(toxic):
        return model
    forms = covering_forms([w for w, y in zip(tokens, toxic, strict=True) if y], [w for w, y in zip(tokens, toxic, strict=True) if not y])
    known: dict[str, int] = {"": 0}
    words = [known.setdefault(word, len(known)) for own in tokens for word in (*own, "")]
    offensive = {word for word in known if any(form in forms for _, form in with_stems([word]))}
    label = [y and word in offensive for own, y in zip(tokens, toxic, strict=True) for word in (*own, "")]
    pad = -len(words) % WINDOW
    ids = np.array(words + [0] * pad)
    truth = np.array(label + [False] * pad, float).reshape(-1, WINDOW)
    features = word_features(list(known))
    # Columns: the token's own three features, then its neighbours' as seen from here.
    own = features[ids, :3]
    left, right = features[np.roll(ids, 1), 3], features[np.roll(ids, -1), 4]
    # Few distinct rows of features matter: count how often each bucket fires.
    columns = np.column_stack([own, left, right])
    buckets, at = np.unique(columns, return_inverse=True)
    at = at.reshape(columns.shape)
    weights, step_weights, bias, start = np.zeros(len(buckets)), np.zeros((2, 2)), -4.0, -4.0
    lengths = np.full(len(truth), WINDOW)
    spread = np.sqrt(np.bincount(at.ravel(), minlength=len(buckets)) + 1.0)
    pairs_seen = np.array([[((1 - truth[:, :-1]) * (1 - truth[:, 1:])).sum(), ((1 - truth[:, :-1]) * truth[:, 1:]).sum()], [(truth[:, :-1] * (1 - truth[:, 1:])).sum(), (truth[:, :-1] * truth[:, 1:]).sum()]])
    # Steps between states come straight from the labelled tokens, smoothed.
    step_weights = np.log((pairs_seen + 1) / (pairs_seen + 1).sum(1, keepdims=True))
    steps = np.exp(step_weights)
    prior = np.log(steps[0, 1] / steps[0, 0])
    bias -= prior  # the steps already hold the prior
    for _ in range(passes):
        emission = weights[at].sum(1).reshape(truth.shape) + bias
        error = (truth - toxic_marginals(emission, lengths, prior, steps)).ravel()
        gradient = np.bincount(at.ravel(), np.repeat(error, at.shape[1]), len(buckets))
        weights += 2.0 * (gradient / spread) - 1e-3 * weights
        weights = np.clip(weights, -8, 8)
        bias += np.clip(4 * error.sum() / (truth.sum() + 10), -0.2, 0.2)
    model.weights[buckets] = weights
    model.bias, model.start, model.steps = float(bias), float(prior if start else 0.0), steps
    evidence = np.array([_evidence(p) for p in model.marginals(texts)])
    wanted = np.array(toxic, float)
    for _ in range(50):  # Newton steps of a ridge logistic regression, kept short so that they settle
        p = 1 / (1 + np.exp(-np.clip(evidence @ model.score, -30, 30)))
        curve = (evidence.T * (p * (1 - p))) @ evidence + np.eye(4)
        step = np.linalg.solve(curve, evidence.T @ (wanted - p) - model.score)
        model.score = model.score + step / max(1.0, np.abs(step).max())
    if toxic_share:
        model.score[0] += np.log(toxic_share / (1 - toxic_share)) - np.log(wanted.sum() / (len(wanted) - wanted.sum()))
    model.table, model.table_weights = {}, []
    return model


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``training_docs`` documents of each label, picked by a hash of their id."""
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").where(F.length("text") > 0).select("text", "toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1); ``usable`` limits the rows learnt from."""
    usable = F.lit(True) if usable is None else usable
    share = labels.where(usable & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    sample = training_sample(docs, labels, usable, training_docs).collect()
    sample.sort(key=lambda row: (row.toxic, row.text))
    return fit_toxicity([row.text for row in sample], [row.toxic == 1 for row in sample], share)


def _spans(text: str, marginals: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of tokens that are likelier toxic than not."""
    spans: list[dict[str, int]] = []
    before = False
    for match, p in zip(TOKEN.finditer(text), marginals, strict=True):
        if p > 0.5 and before:
            spans[-1]["end"] = match.end()
        elif p > 0.5:
            spans.append({"start": match.start(), "end": match.end()})
        before = p > 0.5
    return spans


def _texts(batch: pa.RecordBatch, column: str, at_once: int = 2000) -> Iterator[tuple[int, list[str | None]]]:
    for at in range(0, batch.num_rows, at_once):
        yield at, batch.column(column).slice(at, at_once).to_pylist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text and give its offending character spans.

    Returns ``doc_id``, ``score`` (0 to 1) and ``spans``, one row per row of
    ``docs``. Null and empty texts get the score of a text without toxic
    tokens and no spans. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("spans", SPANS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for _, texts in _texts(batch, "text"):
                for text, marginals in zip(texts, shared.value.marginals(texts), strict=True):
                    scores.append(shared.value.document_score(marginals))
                    spans.append(_spans(text, marginals) if (marginals > 0.5).any() else [])
            kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, kinds)], schema.names)

    return rows.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [shared.value.document_score(p) < threshold for _, texts in _texts(batch, "text") for p in shared.value.marginals(texts)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
