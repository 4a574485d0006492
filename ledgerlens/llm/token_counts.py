"""Count the tokens of texts under a unigram vocabulary, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic
programming over end positions carries only the best score and its number of
pieces. Ties follow the unigram tokenizers' rule: among equal scores, the piece
that starts first (the longest) stays. Pieces don't cross white-space markers,
so each task solves a distinct marked word once and adds up counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.piece_tables import MARKER, TABLE_WORDS, load_processor, local_copy, marked_words

# Score below the lowest piece's that a character outside the vocabulary gets.
UNKNOWN_PENALTY = 10.0
LOWEST = float("-inf")


class PieceCounter:
    """Piece counts of texts under (piece, score) pairs of a unigram vocabulary.

    A character that no piece covers costs its UTF-8 length in byte pieces, or
    one unknown piece for each run of such characters when the vocabulary has
    no byte pieces.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool, table_words: int = TABLE_WORDS):
        import ahocorasick

        if any(MARKER in piece.lstrip(MARKER) for piece, _ in vocabulary):
            raise ValueError("the vocabulary has pieces that cross white space")
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback, self.table_words = byte_fallback, table_words
        self.table: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation: position 0 is the word's start."""
        best, pieces, unknown = [0.0], [0], False
        at, top, count, alone = 1, LOWEST, 0, True
        # Matches come by end position, the longest first: among equal scores the first stays.
        for end, (length, score) in chain(self.matches.iter(word), [(len(word), (0, 0.0))]):
            while end >= at:  # close every position before this match's end
                if alone and best[at - 1] + self.unknown > top:
                    top = best[at - 1] + self.unknown
                    count = pieces[at - 1] + (len(word[at - 1].encode()) if self.byte_fallback else int(not unknown))
                    unknown = True
                else:
                    unknown = False
                best.append(top)
                pieces.append(count)
                at, top, count, alone = at + 1, LOWEST, 0, True
            if length == 0:
                break
            if length == 1:
                alone = False
            total = best[at - length] + score
            if total > top:
                top, count = total, pieces[at - length] + 1
        return pieces[-1]

    def count(self, text: str | None) -> int:
        if len(self.table) > self.table_words:
            self.table.clear()
        table, words = self.table, marked_words(text)
        for word in set(words).difference(table):
            table[word] = self.count_word(MARKER + word)
        return sum(map(table.__getitem__, words))


def piece_counter(processor) -> PieceCounter:
    """A counter over the normal pieces and scores of a SentencePiece model."""
    special = (processor.is_byte, processor.is_control, processor.is_unknown, processor.is_unused)
    normal = [i for i in range(processor.get_piece_size()) if not any(kind(i) for kind in special)]
    has_bytes = any(processor.is_byte(i) for i in range(processor.get_piece_size()))
    return PieceCounter([(processor.id_to_piece(i), processor.get_score(i)) for i in normal], has_bytes)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text when the model's pieces are read as unigrams.

    Returns ``doc_id`` and ``n_tokens`` (without begin and end), one row per row
    of ``docs``; null and empty texts have 0, and other columns are ignored.
    Scores are added up within a word, in double precision.
    """
    name = local_copy(docs, model_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(load_processor(SparkFiles.get(name)))
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("n_tokens", T.LongType())]))
