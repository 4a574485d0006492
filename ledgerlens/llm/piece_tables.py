"""SentencePiece encoding and decoding through a table of distinct words.

SentencePiece turns a space into the marker ``▁``. When no piece of a model has
a marker after another character, no piece crosses from one marked word to the
next, so a text's ids are its words' ids in a row. Each task then segments a
marked word once, however often it occurs, and joins ids back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
# Distinct words that a task's table holds before it starts anew.
TABLE_WORDS = 300_000
# Texts whose words a task looks up together.
TEXTS_AT_ONCE = 100


def load_processor(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def local_copy(df: DataFrame, model_path: str) -> str:
    """Ship the model file with the job; returns the name tasks ask for.

    The name holds the file's digest, so another model may follow under the
    same path.
    """
    context = df.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        name = f"{hashlib.sha256(file.read()).hexdigest()[:16]}.model"
    if name not in {os.path.basename(path) for path in context.listFiles}:
        copy = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-model-"), name)
        shutil.copyfile(model_path, copy)
        context.addFile(copy)
    return name


def marked_words(text: str | None) -> list[str]:
    """The words of a text as SentencePiece marks them, each without its first marker.

    The text counts as preceded by a space, so "a  b" has the words "a", "" and
    "b" once split at spaces, but the marked words "▁a" and "▁▁b": a run of
    markers belongs to the word after it.
    """
    if not text:
        return []
    if MARKER in text or "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))]
    return text.split(" ")


class WordEncoder:
    """Encodes whole texts as packed ids: little-endian unsigned 32-bit integers."""

    def __init__(self, processor, table_words: int = TABLE_WORDS):
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        crossing = any(MARKER in p.lstrip(MARKER) for p in pieces)
        if crossing or processor.normalize("a  ﬁ ") != f"{MARKER}a{MARKER}{MARKER}ﬁ{MARKER}":
            raise ValueError("the model's pieces cross white space, or it rewrites texts before it splits them")
        self.processor, self.table_words = processor, table_words
        self.begin, self.end = self.pack([processor.bos_id()]), self.pack([processor.eos_id()])
        # The library gives no ids for an empty text, but a lone marker has one.
        self.lone_marker = {"": self.pack([processor.piece_to_id(MARKER)])}
        self.table = dict(self.lone_marker)

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids with begin and end of each text; a null text counts as empty."""
        if len(self.table) > self.table_words:
            self.table = dict(self.lone_marker)
        table, words = self.table, [marked_words(text) for text in texts]
        missing = list(set().union(*words).difference(table))
        # The library itself puts a marker before each text it gets.
        table.update(zip(missing, map(self.pack, self.processor.encode(missing, num_threads=1)), strict=True))
        return [b"".join([self.begin, *map(table.__getitem__, own), self.end]) for own in words]


class PieceDecoder:
    """Turns packed ids into the text that the library's ``decode(ids)`` gives."""

    def __init__(self, processor):
        self.pieces = []
        for i in range(processor.get_piece_size()):
            if processor.is_byte(i):
                self.pieces.append(bytes([int(processor.id_to_piece(i)[3:-1], 16)]))
            elif processor.is_control(i):
                self.pieces.append(b"")
            elif processor.is_unknown(i):
                self.pieces.append(" ⁇ ".encode())
            else:
                self.pieces.append(processor.id_to_piece(i).replace(MARKER, " ").encode())

    def decode(self, ids: bytes | None) -> str | None:
        if ids is None:
            return None
        text = b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _encoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(load_processor(SparkFiles.get(name)))
    for batch in batches:
        texts = batch.column("text")
        ids = [x for at in range(0, len(texts), TEXTS_AT_ONCE) for x in encoder.encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    decoder = PieceDecoder(load_processor(SparkFiles.get(name)))
    for batch in batches:
        texts = pa.array([decoder.decode(ids.as_py()) for ids in batch.column("ids")], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


def _encoded_schema(rows: DataFrame) -> T.StructType:
    return T.StructType([rows.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])


def _texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with begin and end ids, as the library would.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (packed as little-endian
    unsigned 32-bit integers), one row per row of ``docs``; a null text counts
    as empty and other columns are ignored. Models whose pieces cross white
    space, or that normalise texts, are refused with a ValueError.
    """
    name = local_copy(docs, model_path)
    rows = _texts_by_id(docs, id_col, text_col)
    return rows.mapInArrow(lambda batches: _encoded(batches, name), _encoded_schema(rows))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of each row's packed ``ids`` (null for null)."""
    name = local_copy(encoded, model_path)
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(lambda batches: _decoded(batches, name), T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def round_trip(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of :func:`encode_documents` with the text that their ids decode to.

    One Python worker per task does both, where separate steps would each hold
    a worker, a model and a batch at the same time.
    """
    name = local_copy(docs, model_path)
    rows = _texts_by_id(docs, id_col, text_col)
    return rows.mapInArrow(lambda batches: _decoded(_encoded(batches, name), name), _encoded_schema(rows).add("decoded", T.StringType()))
