"""The operators of this package applied to the tables of a folder, each job a function ``(spark, folder) -> DataFrame``.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text) are Parquet tables of the folder. Every job reads its whole table
and returns one row per document, page, piece or search result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import (
    adaptive_rules,
    exact_copies,
    example_packing,
    lexical_search,
    multiset_hash,
    near_copies,
    page_text,
    quality_network,
    repeated_passages,
    secret_scan,
    source_mixing,
    token_matrix,
)
from cardwatch.sources.tables import read_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network trained on labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return quality_network.score_documents(docs, quality_network.learn(spark, docs, read_table(spark, folder, "labels")))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.find_exact_copies(read_table(spark, folder, "documents"))


def repeated_passages_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return repeated_passages.cut_repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that keeps all sources at their target weights."""
    return source_mixing.mix_sources(spark, read_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited text's and to the next document's."""
    return multiset_hash.compare_with_edited(spark, read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_matrix.token_matrix(spark, read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2048."""
    return example_packing.pack_documents(spark, read_table(spark, folder, "documents"))


def packed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every conversation in sequences with limits on tokens, conversations and the assistant's tokens."""
    limits = example_packing.Limits(tokens=2048, segments=8, loss_tokens=1024)
    return example_packing.pack_conversations(spark, read_table(spark, folder, "conversations"), limits=limits)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents, and the one of each group that stays."""
    return near_copies.find_near_copies(read_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to find leaks into the corpus."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return adaptive_rules.judge_documents(read_table(spark, folder, "documents"))
