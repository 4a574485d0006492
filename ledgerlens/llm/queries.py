"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``embeddings``, ``benchmark`` and ``conversations`` as
Parquet. Most return one row per row of their table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    conversation_trie,
    embedding_duplicates,
    exact_duplicates,
    language_id,
    lexical_search,
    near_duplicates,
    page_text,
    piece_tables,
    repeated_passages,
    source_mixing,
    token_counts,
    toxicity,
    url_filter,
)

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    found = language_id.identify_languages(read_table(spark, data_dir, "documents"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.learn_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones, with offending spans."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "spans")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with identical texts stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the model's pieces, read as a unigram vocabulary."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_model())


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95 to another."""
    return embedding_duplicates.embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"))


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    decoded = piece_tables.round_trip(docs, tokenizer_model())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return piece_round_trip(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 100 bytes that occur earlier."""
    cut = repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of beginnings that rebuilt conversations share."""
    return conversation_trie.conversation_tree(read_table(spark, data_dir, "conversations"))
