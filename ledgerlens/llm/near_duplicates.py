"""Find near-duplicate texts with HyperMinHash registers.

A text is its set of word shingles. For each of ``REGISTERS`` hash functions a
register keeps the smallest hash as a floating-point number would: the count of
leading zeros and ten bits after the first one. Texts that agree on a band of
registers are candidates; they are gathered in clusters. For each pair of
candidates that other links don't connect already, the share of equal registers,
corrected for registers that agree by chance, estimates the Jaccard similarity.
Likely pairs are confirmed on their full shingle sets. Large clusters are
compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import connected_components, saved, shuffle_partitions

MANTISSA_BITS = 10
REGISTERS = 180
# Share of pairs right at the threshold that may agree on no band.
MISSED = 1e-6
# Pairs are confirmed when their estimate is less than this many standard errors below the threshold.
DOUBT = 5.0
# Texts of small clusters that one group of comparisons holds, at least.
BLOCK = 250

_odd = np.random.default_rng(11)
FACTORS = _odd.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
BAND_FACTORS = _odd.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def band_rows(percent: int) -> int:
    """Registers in a band: as many as miss at most ``MISSED`` of the pairs at the threshold.

    That is 6 (30 bands) at 85% and 5 (36 bands) at 80%.
    """
    fitting = [rows for rows in range(1, REGISTERS + 1) if REGISTERS % rows == 0 and (1 - (percent / 100) ** rows) ** (REGISTERS // rows) <= MISSED]
    return max(fitting, default=1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a whole text's word shingles.

    A-Z count as lower case and ASCII white space separates words. A text with
    fewer words than a shingle has one shingle, the whole sequence.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in (text or "").encode("utf-8", "replace").lower().split()], np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    shingles = np.full(len(hashes) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = mixed(shingles + hashes[at : len(hashes) - size + 1 + at])
    return np.unique(shingles)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash, for each hash function."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        lowest = np.minimum(lowest, (shingles[at : at + 2048] * FACTORS[:, None]).min(1))
    fraction, exponent = np.frexp(lowest.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).clip(0, (1 << MANTISSA_BITS) - 1)
    return (64 - exponent).clip(0, 63).astype(np.uint16) << MANTISSA_BITS | mantissa.astype(np.uint16)


def band_keys(marks: np.ndarray, percent: int) -> np.ndarray:
    """A key for each band of each text's registers; texts that agree on a band share its key."""
    size = band_rows(percent)
    bands = marks.reshape(len(marks), -1, size).astype(np.uint64)
    return (mixed(bands) * BAND_FACTORS[:size]).sum(2, np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)


def chance_agreement(size: int, sizes: np.ndarray) -> np.ndarray:
    """Probability that a register of two disjoint sets agrees."""
    edges = 2.0 ** -np.arange(0, 65)

    def by_zeros(n: np.ndarray) -> np.ndarray:
        above = np.exp(np.log1p(-edges[1:]) * n[:, None])  # no hash below the edge
        return above - np.concatenate([np.zeros((len(n), 1)), above[:, :-1]], 1)

    return (by_zeros(np.array([size])) * by_zeros(sizes)).sum(1) / (1 << MANTISSA_BITS)


def linked_stars(ids: np.ndarray, sets: list[np.ndarray], marks: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect the texts which links between left and right texts connect.

    A link is a pair with 100 * intersection >= percent * union. Only pairs that
    agree on a band are compared, at the first such band, and only if earlier
    links don't connect them. Returns (id, smallest connected id).
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    everything = np.concatenate(sets)
    _, codes = np.unique(everything, return_inverse=True)
    seen = np.zeros(codes.max() + 1, bool)
    group = np.arange(len(ids))
    least = percent / 100 - DOUBT * np.sqrt(0.25 / REGISTERS)
    keys = band_keys(marks, percent)
    for band, i, members in _agreeing(keys, left, group):
        others = members[right[members] & (group[members] != group[i]) & (members > i if right[i] else True)]
        others = others[~(keys[others, :band] == keys[i, :band]).any(1)]
        others = others[(100 * sizes[others] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[others])]
        if not len(others):
            continue
        by_chance = chance_agreement(sizes[i], sizes[others])
        estimate = ((marks[others] == marks[i]).mean(1) - by_chance) / (1 - by_chance)
        seen[codes[offsets[i] : offsets[i + 1]]] = True
        for j in others[estimate >= least]:
            if group[j] != group[i]:
                common = int(seen[codes[offsets[j] : offsets[j + 1]]].sum())
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    group[group == max(group[i], group[j])] = min(group[i], group[j])
        seen[codes[offsets[i] : offsets[i + 1]]] = False
    order = np.argsort(ids)
    first: dict[int, int] = {}
    for i in order:
        first.setdefault(group[i], ids[i])
    return [(int(ids[i]), int(first[group[i]])) for i in order if ids[i] != first[group[i]]]


def _agreeing(keys: np.ndarray, left: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each band, every left text with all texts that share its key, until ``group`` connects them all."""
    for band in range(keys.shape[1]):
        order = np.argsort(keys[:, band], kind="stable")
        edges = np.concatenate([[0], np.flatnonzero(np.diff(keys[order, band])) + 1, [len(order)]])
        for at in np.flatnonzero(np.diff(edges) > 1):
            members = order[edges[at] : edges[at + 1]]
            for i in members[left[members]]:
                if (group[members] == group[i]).all():
                    break
                yield band, i, members


SIGNATURE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("set_digest", T.BinaryType()),
    T.StructField("marks", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
])


def text_signatures(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: size and digest of its shingle set, its registers and its bands' keys."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                marks = registers(shingles)
                bands = band_keys(marks[None], percent)[0].view(np.int64)
                for column, value in zip(out, (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), marks.tobytes(), bands), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(out, (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())), strict=True))], SIGNATURE.names)

    return rows.mapInArrow(run, SIGNATURE)


def _confirmed_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect what links connect, from rows of ``cluster``, ``doc_id``, ``marks`` and ``text``.

    A cluster of n texts is cut into about sqrt(n) / 4 parts, and each pair of
    parts is compared once; small clusters share a group.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).withColumn("parts", F.when(F.col("n") <= BLOCK, 1).otherwise(F.ceil(F.sqrt("n") / 4)).cast("int"))
    groups = max(shuffle_partitions(members), members.count() // BLOCK + 1)
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part")
    pairs = (
        members.join(sizes, "cluster")
        .select("cluster", "doc_id", "marks", "text", "parts", part)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("cluster", "doc_id", "marks", "text", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    spread = pairs.repartition(groups, "cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in _runs(batches, ("cluster", "low", "high")):
            parts = np.array([row["part"] for row in rows])
            marks = np.array([np.frombuffer(row["marks"], np.uint16) for row in rows])
            links = linked_stars(np.array([row["doc_id"] for row in rows]), [row["text"] for row in rows], marks, parts == low, parts == high, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])

    def _runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[tuple, list[dict]]]:
        """Rows with equal keys that follow one another, texts already as shingle sets."""
        key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                own = tuple(row[k] for k in keys)
                if own != key and rows:
                    yield key, rows
                    rows = []
                key = own
                row["text"] = shingle_set(row["text"], words)
                rows.append(row)
        if rows:
            yield key, rows

    return spread.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose shingle sets are linked, directly or through others.

    Two texts are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``words``-word shingles. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable, itself included) and ``kept``
    (it is that id), one row per row of ``docs``. A text without words, or
    null, has an empty set and is linked with nothing; neither is a row without
    an id. Rows that share an id count as one document. Other columns are ignored.
    """
    signatures = saved(text_signatures(docs, words, percent, id_col, text_col))
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    some = signatures.where(linkable)
    # Texts with the same set count once from here on.
    classes = saved(some.groupBy("set_digest").agg(F.min_by(F.struct("doc_id", "marks", "bands"), "doc_id").alias("first")).select("set_digest", "first.*"))
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1").select("band", "low")
    clusters = saved(connected_components(keys.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(classes.select("doc_id", "marks"), "doc_id")
    links = _confirmed_links(saved(members.join(texts, "doc_id")), words, percent)
    joined = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "joined_id"})
    ends = classes.join(joined, "doc_id", "left").select("set_digest", F.coalesce("joined_id", "doc_id").alias("component_id"))
    found = signatures.join(ends, "set_digest", "left")
    component = F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows without an id all stay; rows that share an id stay if one of them does.
    """
    found = near_duplicates(docs, words, percent, id_col, text_col)
    dropped = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept").select(F.col("doc_id").alias("__dropped_id"))
    return docs.join(dropped, docs[id_col] == F.col("__dropped_id"), "left_anti")
