"""Find equal texts through a cuckoo-filter index of live digests.

The index is a table with one row per distinct text: its SHA-256 digest, the
document that stays and the number of copies. Inside a task a cuckoo filter of
short fingerprints answers most lookups of new digests; a hit is verified
against the digests stored in the same bucket. The filter supports deletion,
and doubles from the stored digests when an insertion finds no room.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import saved, shuffle_partitions

SLOTS = 4
MAX_MOVES = 200
# Digests that one task's index should hold, and at which the combining pass
# before the shuffle hands on what it has.
DIGESTS_PER_TASK = 200_000

INDEX_SCHEMA = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("keep_id", T.LongType()), T.StructField("n_docs", T.LongType())])


class CuckooIndex:
    """Digests with a value each, behind a cuckoo filter with buckets of four slots.

    A digest's fingerprint may lie in two buckets: one from its first bytes,
    the other from that bucket and the fingerprint alone, so entries can move
    without their digest. ``buckets[i]`` holds [fingerprint, digest, value]
    entries; digests are spread evenly, being hashes.
    """

    def __init__(self, n_buckets: int = 1024):
        self.clear(n_buckets)

    def clear(self, n_buckets: int = 1024) -> None:
        self.mask = n_buckets - 1
        self.buckets: list[list[list]] = [[] for _ in range(n_buckets)]
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = digest[0] << 8 | digest[1]
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ ((mark + 1) * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> list | None:
        """The digest's entry; equal fingerprints are verified on whole digests."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for entry in self.buckets[bucket]:
                if entry[0] == mark and entry[1] == digest:
                    return entry
        return None

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that ``find`` doesn't know."""
        mark, first, second = self._places(digest)
        entry = [mark, digest, value]
        bucket = first if len(self.buckets[first]) <= len(self.buckets[second]) else second
        self.size += 1
        for move in range(MAX_MOVES):
            slots = self.buckets[bucket]
            if len(slots) < SLOTS:
                slots.append(entry)
                return
            slots[move % SLOTS], entry = entry, slots[move % SLOTS]
            bucket = self._other(bucket, entry[0])
        stored = [*self.entries(), entry]
        self.clear(2 * (self.mask + 1))
        for _, stored_digest, stored_value in stored:
            self.insert(stored_digest, stored_value)

    def delete(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for at, entry in enumerate(self.buckets[bucket]):
                if entry[0] == mark and entry[1] == digest:
                    del self.buckets[bucket][at]
                    self.size -= 1
                    return True
        return False

    def entries(self) -> Iterator[list]:
        for slots in self.buckets:
            yield from slots


def _index_rows(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    entries = list(index.entries())
    for at in range(0, len(entries), 10_000):
        part = entries[at : at + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array([e[1] for e in part], pa.binary()), pa.array([e[2][0] for e in part], pa.int64()), pa.array([e[2][1] for e in part], pa.int64())], INDEX_SCHEMA.names)


def _merge(flush_at: int | None):
    """Merge rows of equal digests: largest id, summed copies. No copies withdraws a digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, withdrawn = CuckooIndex(), set()
        for batch in batches:
            for digest, keep_id, n_docs in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if n_docs == 0:
                    withdrawn.add(digest)
                elif entry := index.find(digest):
                    kept, n = entry[2]
                    if kept is None or (keep_id is not None and keep_id > kept):
                        kept = keep_id
                    entry[2] = (kept, n + n_docs)
                else:
                    index.insert(digest, (keep_id, n_docs))
            if flush_at and index.size >= flush_at:
                yield from _index_rows(index)
                index.clear()
        for digest in withdrawn:
            index.delete(digest)
        yield from _index_rows(index)

    return run


def _combined(rows: DataFrame, n_rows: int) -> DataFrame:
    tasks = max(shuffle_partitions(rows), n_rows // DIGESTS_PER_TASK + 1)
    return rows.repartition(tasks, "digest").mapInArrow(_merge(None), INDEX_SCHEMA)


def text_digest(text: Column) -> Column:
    """The 32-byte SHA-256 of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``digest`` of each text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))


def index_digests(digests: DataFrame) -> DataFrame:
    """The index of live digests: ``digest``, ``keep_id`` (largest id), ``n_docs``.

    Each input task merges its own copies first, so a text that fills a third
    of the table still sends only a few rows per task.
    """
    digests = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n_docs"))
    return _combined(digests.mapInArrow(_merge(DIGESTS_PER_TASK), INDEX_SCHEMA), digests.count())


def update_index(index: DataFrame, added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Add digests of new documents to an index and delete withdrawn ones.

    ``added`` and ``withdrawn`` are ``text_digests`` tables. A withdrawn digest
    leaves the index with all its copies, those just added included.
    """
    rows = index.select(*INDEX_SCHEMA.names)
    if added is not None:
        rows = rows.unionByName(index_digests(added))
    if withdrawn is not None:
        rows = rows.unionByName(withdrawn.select("digest", F.lit(0).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("n_docs")))
    rows = saved(rows)
    return _combined(rows, rows.count())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of identical texts stays.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256``, one row per row of ``docs``. Null and empty
    texts are one group; other columns are ignored. A null id counts as lower
    than any other; rows that repeat both id and text are kept or not together.
    """
    digests = saved(text_digests(docs, id_col, text_col))
    return digests.join(index_digests(digests), "digest").select(
        "doc_id", "keep_id", F.col("n_docs").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each distinct text, the one with the largest id.

    Of rows that repeat both id and text, any one stays.
    """
    index = index_digests(saved(text_digests(docs, id_col, text_col)))
    # A struct is one key, and equal with a null inside, so that the join's partitions serve the last step too.
    own = docs.withColumn("__document", F.struct(F.col(id_col).cast("long").alias("keep_id"), text_digest(F.col(text_col)).alias("digest")))
    kept = index.select(F.struct("keep_id", "digest").alias("__document"))
    return own.join(kept, "__document", "left_semi").dropDuplicates(["__document"]).select(*docs.columns)
