"""Remove passages that occur earlier in a corpus, by sorting suffixes.

A passage repeats when ``length`` bytes of a text also start earlier, in the same
or another document. A full suffix array would hold an entry for each byte, so
suffixes are first sorted in runs. Every stretch of ``length`` bytes has an
anchor, the ``GRAM`` bytes within it whose hash is lowest; equal stretches have
equal anchors, and neighbouring stretches mostly share theirs. The hash of a
run's anchor is its leading token.

1. Runs are split into ranges of leading tokens, at splitters taken from a
   sample, and sorted within them. A run equal to the one before it is a repeat.
   A run that shares its token with different runs only may hold repeats.
2. The suffixes of such runs are sorted by their bytes, again in ranges of
   leading tokens: eight bytes at a time, and only those that still tie go on.
3. A token too frequent for one range is dealt to several. It is compared across
   their boundaries, with one entry per range for what is equal within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import mixed
from ledgerlens.llm.tables import saved, shuffle_partitions

# Bytes of an anchor.
GRAM = 40
# Suffixes that are hashed at once, and the room for their places in the low bits of a hash.
PART = 1 << 17
PLACES = np.uint64(2 * PART - 1)
# Documents whose tokens give the splitters, about.
SAMPLE_DOCS = 2000
# Ranges that one task sorts, about; a hash deals them to the tasks.
RANGES_PER_TASK = 4
# Runs in one range, about; shared runs in one range, and those whose suffixes are sorted together, at least.
RUNS_PER_RANGE = 500_000
SHARED_PER_RANGE = 20_000
SHARED_PER_SORT = 4_000
# Rows handed on at once.
ROWS = 50_000
# A place in a text is its byte times CHECKS plus a checksum of the text, so that texts with one id stay apart.
CHECKS = 1 << 16

_random = np.random.default_rng(29)
LETTERS = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_step = int(_random.integers(0, 2**62)) * 2 + 1
POWERS = np.cumprod(np.full(2 * PART, _step, np.uint64))
INVERSE_POWERS = np.cumprod(np.full(2 * PART, pow(_step, -1, 2**64), np.uint64))


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First starts, numbers of starts and tokens of the runs of a text's ``length``-byte stretches."""
    gram = min(GRAM, length)
    parts: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    begin = 0
    while begin + length <= len(data):
        part = np.frombuffer(data, np.uint8, min(len(data) - begin, PART + length), begin)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[part] * POWERS[: len(part)])])
        hashes = mixed((sums[gram:] - sums[:-gram]) * INVERSE_POWERS[: len(part) - gram + 1])
        lowest = hashes & ~PLACES | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < length - gram + 1:
            step = min(span, length - gram + 1 - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        anchors = (lowest & PLACES).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        counts = np.diff(np.append(first, len(anchors)))
        if begin + len(part) < len(data) and len(first) > 1:
            first, counts = first[:-1], counts[:-1]  # the last run may go on in the next part
        parts.append((first + begin, counts, hashes[anchors[first]].view(np.int64)))
        begin += int(first[-1] + counts[-1])
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def checksum(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) % CHECKS


def _runs(docs: DataFrame, length: int, splitters: np.ndarray) -> DataFrame:
    """The runs of all documents, each with its range of tokens (``bucket``).

    A run that repeats an earlier one of its own document has a negative
    ``n``. The rows of a token that is a splitter are dealt to all ranges that
    it bounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[list[np.ndarray]] = []
        for batch in batches:
            for doc, value in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                data = value.as_py() or b""
                starts, counts, tokens = anchored_runs(data, length)
                if not len(starts):
                    continue
                view, ends = memoryview(data), starts + counts + length - 1
                digests = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64).view(np.int64)
                _, first, same = np.unique(digests, return_index=True, return_inverse=True)
                again = first[same] != np.arange(len(same))
                # Repeats that follow each other become one.
                heads = np.flatnonzero(~again | np.concatenate([[True], ~again[:-1]]))
                counts = np.where(again[heads], -1, 1) * np.add.reduceat(counts, heads)
                low, high = np.searchsorted(splitters, tokens[heads], "left"), np.searchsorted(splitters, tokens[heads], "right")
                buckets = low + xxhash.xxh3_64_intdigest(doc.to_bytes(8, "little", signed=True)) % 2**31 % (high - low + 1)
                pending.append([buckets, tokens[heads], digests[heads], np.full(len(heads), doc), starts[heads] * CHECKS + checksum(data), counts])
                if sum(len(rows[0]) for rows in pending) > ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*pending, strict=True)], names)
                    pending = []
        if pending:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*pending, strict=True)], names)

    names = ["bucket", "token", "digest", "id", "at", "n"]
    return docs.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _splitters(docs: DataFrame, length: int) -> list[int]:
    """Tokens that split the runs into ranges of about equal size, from a sample of documents."""
    shares = -(-docs.count() // SAMPLE_DOCS) or 1
    sample = saved(_runs(docs.where(F.pmod(F.xxhash64("id"), F.lit(shares)) == 0), length, np.zeros(0, np.int64)).select("token"))
    ranges = max(RANGES_PER_TASK * shuffle_partitions(docs), sample.count() * shares // RUNS_PER_RANGE)
    return sorted(sample.agg(F.percentile_approx("token", [i / ranges for i in range(1, ranges)] or [0.5], 20_000)).first()[0] or [])


def sorted_runs(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat an earlier one, and those that share only their token with others."""
    splitters = _splitters(docs, length)
    tasks = len(splitters) // RANGES_PER_TASK + 1
    rows = _runs(docs, length, np.array(splitters, np.int64)).repartition(tasks, "bucket")
    in_order = Window.partitionBy("bucket", "token").orderBy("digest", "id", "at")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_place = (F.lag("id").over(in_order) == F.col("id")) & (F.lag("at").over(in_order) == F.col("at"))
    compared = rows.select(
        "token", "digest", "id", "at", F.abs("n").alias("n"), F.coalesce(same_place, F.lit(False)).alias("copy"),
        ((F.col("n") < 0) | F.coalesce(F.lag("digest").over(in_order) == F.col("digest"), F.lit(False))).alias("repeats"),
        (F.first("digest").over(everything) != F.last("digest").over(everything)).alias("shared"),
        F.col("token").isin(splitters).alias("bounds"),
    )
    # Repeated rows of the table have one place each, which counts once.
    compared = saved(compared.where("NOT copy AND (repeats OR shared OR bounds)").drop("copy"))
    # Across boundaries: at most one row of each range is left per token and digest.
    edges = compared.where("bounds AND NOT repeats")
    place = F.row_number().over(Window.partitionBy("token", "digest").orderBy("id", "at"))
    tokens = edges.groupBy("token").agg((F.min("digest") != F.max("digest")).alias("shared"))
    edges = edges.drop("shared", "repeats").withColumn("repeats", place > 1).join(F.broadcast(tokens), "token")
    inner = compared.where("repeats OR NOT bounds")
    everywhere = inner.unionByName(edges)
    return everywhere.where("repeats").select("id", "at", "n"), everywhere.where("shared AND NOT repeats").select("id", "at", "n", "token")


def dealt_tokens(shared: DataFrame) -> DataFrame:
    """Shared runs with their ``part`` of their token: 0, or from 1 on if it has more runs than one range holds."""
    sizes = shared.groupBy("token").agg(F.ceil(F.count("*") / SHARED_PER_RANGE).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts")) + 1
    return shared.join(sizes, "token", "left").select("id", "at", "n", "token", F.coalesce(part, F.lit(0)).alias("part"))


def with_marks(docs: DataFrame, marks: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with the ``marks`` of each text as a list, null without any.

    Texts come compressed (``packed``), since all of them cross the network.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([pack(value.as_py() or b"") for value in batch.column("text")], pa.binary())], ["id", "packed"])

    lists = marks.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("marks"))
    return docs.mapInArrow(run, "id long, packed binary").join(lists.hint("shuffle_hash"), "id", "left")


def _run_texts(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """The bytes of each shared run: ``token``, ``part``, ``id``, ``at``, ``n`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, value, marks in zip(batch.column("id").to_pylist(), batch.column("packed"), batch.column("marks"), strict=True):
                data = unpack(value.as_py())
                check = checksum(data)
                own = [m for m in marks.as_py() if m["at"] % CHECKS == check]
                for at in range(0, len(own), ROWS):
                    some = own[at : at + ROWS]
                    texts = [data[m["at"] // CHECKS : m["at"] // CHECKS + m["n"] + length - 1] for m in some]
                    columns = [pa.array([m[name] for m in some], pa.int64()) for name in ("token", "part", "at", "n")]
                    yield pa.RecordBatch.from_arrays([pa.array([doc] * len(some), pa.int64()), *columns, pa.array(texts, pa.binary())], ["id", "token", "part", "at", "n", "text"])

    marked = with_marks(docs, shared, "token", "part", "at", "n").where("marks IS NOT NULL")
    return marked.mapInArrow(run, "id long, token long, part long, at long, n long, text binary")


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each start equal those at an earlier one in the list.

    A multikey quicksort: suffixes are sorted by eight bytes at a time, and only
    groups that still tie are sorted by the next eight.
    """
    words = np.ndarray((max(len(data) - 7, 0),), np.uint64, data, strides=(1,))
    members, groups = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, length - 7, 8), length - 8]:
        keys = words[starts[members] + at]
        order = np.lexsort((keys, groups))
        members, keys, groups = members[order], keys[order], groups[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])])[: len(members)]
        tied = ~new | ~np.append(new[1:], True)[: len(members)]
        members, groups = members[tied], np.cumsum(new)[tied]
    repeats = np.zeros(len(starts), bool)
    repeats[members[np.concatenate([[False], groups[1:] == groups[:-1]])[: len(members)]]] = True
    return repeats


def _whole_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in pieces that don't cut a token."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) > SHARED_PER_SORT:
            table = pa.Table.from_batches(pending)
            changes = np.flatnonzero(np.diff(table.column("token").to_numpy()))
            if len(changes):
                yield table.slice(0, changes[-1] + 1)
                pending = table.slice(changes[-1] + 1).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def sorted_suffixes(texts: DataFrame, ranges: int, length: int) -> DataFrame:
    """Stretches within the shared runs ``texts`` that also start earlier: ``id``, ``at`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tokens(batches):
            places, ids = table.column("at").to_numpy(), table.column("id").to_numpy()
            table = table.filter(np.concatenate([[True], (np.diff(places) != 0) | (np.diff(ids) != 0)]))
            parts, ids, places, counts = (table.column(name).to_numpy() for name in ("part", "id", "at", "n"))
            values = table.column("text").to_pylist()
            offsets = np.cumsum([0, *map(len, values)])[:-1]
            data = np.frombuffer(b"".join(values), np.uint8)
            owner = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[owner] + within
            repeats = repeated_suffixes(data, starts, length)
            found = np.flatnonzero(repeats)
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(owner[found]) != 0)])[: len(found)])
            sizes = np.diff(np.append(heads, len(found)))
            found = found[heads]
            ends = np.flatnonzero(~repeats & (parts[owner] > 0))
            raw = data.tobytes() if len(ends) else b""
            digests = [xxhash.xxh3_128_digest(raw[s : s + length]) for s in starts[ends].tolist()]
            both = np.concatenate([found, ends])
            columns = [pa.array(x, pa.int64()) for x in (ids[owner[both]], places[owner[both]] + within[both] * CHECKS, np.concatenate([sizes, np.ones(len(ends), np.int64)]))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([None] * len(found) + digests, pa.binary())], ["id", "at", "n", "digest"])

    in_order = texts.repartitionByRange(ranges, "token", "part").sortWithinPartitions("token", "id", "at")
    found = saved(in_order.mapInArrow(run, "id long, at long, n long, digest binary"))
    # Across boundaries: at most one row of each range is left per stretch.
    place = F.row_number().over(Window.partitionBy("digest").orderBy("id", "at"))
    later = found.where("digest IS NOT NULL").withColumn("place", place).where("place > 1")
    return found.where("digest IS NULL").drop("digest").unionByName(later.select("id", "at", "n"))


def spans(marks: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that stretches with these first starts and numbers of starts cover."""
    merged: list[list[int]] = []
    for start, n in sorted(marks):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + n + length - 1)
        else:
            merged.append([start, start + n + length - 1])
    return [(a, b) for a, b in merged]


def without_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of passages that start earlier in the corpus.

    A byte goes when ``length`` bytes around it (8 at least) also start earlier:
    in a document with a smaller id, or before it in the same one. Stretches may
    overlap and are judged on the texts as given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs), ``removed``
    (their first bytes and ends) and ``kept`` (the remaining bytes), one row per
    row of ``docs``.

    A null text counts as empty; texts shorter than ``length`` stay whole. A
    null id counts as the largest. Rows that share id and text are one document;
    texts that share only an id go by their bytes' places. An empty table gives
    no rows. Other columns are ignored.
    """
    if length < 8:
        raise ValueError("a passage has 8 bytes at least")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    repeated, shared = sorted_runs(texts, length)
    ranges = max(shuffle_partitions(docs), shared.count() // SHARED_PER_RANGE)
    within = sorted_suffixes(_run_texts(texts, dealt_tokens(shared), length), ranges, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, value, marks in zip(batch.column("id").to_pylist(), batch.column("packed"), batch.column("marks"), strict=True):
                data = unpack(value.as_py())
                check = checksum(data)
                gone = spans([(m["at"] // CHECKS, m["n"]) for m in marks.as_py() or [] if m["at"] % CHECKS == check], length)
                edges = [0, *(edge for span in gone for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed = [{"first": a, "end": b} for a, b in gone]
                yield pa.RecordBatch.from_pylist([{"doc_id": None if doc == 2**63 - 1 else doc, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(gone), "removed": removed, "kept": kept}], schema)

    span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([*[(name, pa.int64()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")], ("removed", span), ("kept", pa.binary())])
    marked = with_marks(texts, repeated.unionByName(within), "at", "n")
    return marked.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, removed array<struct<first: long, end: long>>, kept binary")
