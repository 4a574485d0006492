"""Rank all documents for each of a set of short texts, by the terms they share.

The search runs in reverse. The index holds the items' terms, not the
documents': it is small and sent to every task. Each document streams through it
once, its term counts add to the scores of the items that hold the terms, and
every item keeps a bounded heap of its best documents. The tasks' heaps are
merged at the end, so no list of matches is ever written. Item sets too large for
one index are searched in blocks, each against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved

# Item text that one index holds, in bytes. An item longer than this has an index of its own.
INDEX_BYTES = 32_000_000
# Groups that the tasks' heaps are merged in before the last merge.
MERGE_GROUPS = 64

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z count as lower case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


class ItemIndex:
    """For each term, the items that hold it and how often."""

    def __init__(self, texts: list[list[bytes]]):
        counts = [Counter(term for text in item for term in terms(text)) for item in texts]
        self.numbers = {term: n for n, term in enumerate(sorted(set().union(*counts)))}
        entries = sorted((self.numbers[term], item, n) for item, found in enumerate(counts) for term, n in found.items())
        table = np.array(entries, np.int64).reshape(-1, 3)
        self.items, self.weights = table[:, 1], table[:, 2]
        self.starts = np.searchsorted(table[:, 0], np.arange(len(self.numbers) + 1))
        self.size = len(texts)

    def weigh(self, term_weights: np.ndarray) -> None:
        """Multiply each entry by its term's weight."""
        self.weights = self.weights * np.repeat(term_weights, np.diff(self.starts))

    def scores(self, found: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Sum of shares times weights for each item, over the terms with these numbers."""
        lengths = self.starts[found + 1] - self.starts[found]
        at = np.arange(lengths.sum()) + np.repeat(self.starts[found] - np.cumsum(lengths) + lengths, lengths)
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.items[at], self.weights[at] * np.repeat(shares, lengths))
        return total


def _term_statistics(texts: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and documents that hold each of the index's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, holding = index.value.numbers, Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = terms(text.as_py())
                if words:
                    holding[-1] += 1
                    holding[-2] += len(words)
                    holding.update([numbers[term] for term in numbers.keys() & set(words)])
        yield pa.RecordBatch.from_arrays([pa.array(holding.keys(), pa.int64()), pa.array(holding.values(), pa.int64())], ["term", "n"])

    # One row per term of the index at most.
    found = dict(texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(n, 0) for n in range(len(index.value.numbers))], np.int64)


def _best_documents(texts: DataFrame, index, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """``item`` (its place in the index), ``doc_id`` and ``score`` of each task's best documents per item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        heaps: list[list[tuple]] = [[] for _ in range(own.size)]
        least = np.ones(own.size, np.int64)  # the score that an item's next document needs
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = terms(text.as_py())
                counts = Counter(words)
                found = [(own.numbers[term], counts[term]) for term in own.numbers.keys() & counts.keys()]
                if not found:
                    continue
                numbers, often = np.array(found, np.int64).T
                length = 75 + 25 * len(words) * n_docs // n_terms
                score = own.scores(numbers, 1_000_000_000 * often // (1000 * often + 12 * length))
                order = (doc_id is not None, -(doc_id or 0))
                for item in np.flatnonzero(score >= least).tolist():
                    heap, entry = heaps[item], (int(score[item]), order, doc_id)
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == top:
                        least[item] = heap[0][0]
        for item, heap in enumerate(heaps):
            if heap:
                columns = [pa.array([item] * len(heap), pa.int64()), pa.array([x[2] for x in heap], pa.int64()), pa.array([x[0] for x in heap], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return texts.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term in few documents weighs more, one that occurs often in a document
    counts more but ever less so, and long documents count less. Equal scores
    go by ascending ``doc_id``, null last; a document without a common term
    that weighs anything isn't listed. Null and empty texts have no terms.
    Repeated rows of ``items`` count once; other rows that share an id are one
    item with all their terms. Rows of ``docs`` that share an id are documents
    of their own. Without items or documents there are no rows. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    rows = saved(items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").cast("binary").alias("text")).distinct())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES) or 1
    merged = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        texts_of: dict[int | None, list[bytes]] = {}
        for item_id, text in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts_of.setdefault(item_id, []).append(text)
        if not texts_of:
            continue
        index = ItemIndex(list(texts_of.values()))
        n_docs, n_terms, holding = _term_statistics(texts, spark.sparkContext.broadcast(index))
        if not n_terms:
            continue
        index.weigh(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64))
        names = spark.createDataFrame(list(enumerate(texts_of)), "item long, item_id long")
        best = _best_documents(texts, spark.sparkContext.broadcast(index), n_docs, n_terms, top)
        merged = merged.unionByName(best.join(F.broadcast(names), "item").drop("item"))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    first = merged.withColumn("place", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order))).where(F.col("place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
