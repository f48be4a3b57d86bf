"""Ready-to-run queries over a folder of training data: ``documents``, ``labels``, ``pages``,
``conversations``, ``benchmark`` and ``embeddings``, each a Parquet table. Each query takes
``(spark, root)`` and returns one row per document, page, conversation or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.llm.chat import format_conversations, read_back
from lakemirror.llm.decontaminate import find_contamination
from lakemirror.llm.hard_negatives import mine_hard_negatives
from lakemirror.llm.language import fit_languages, identify_language
from lakemirror.llm.language_model import score_texts
from lakemirror.llm.lexical_search import rank_documents
from lakemirror.llm.licenses import scan_licenses
from lakemirror.llm.mixing import mix_sources
from lakemirror.llm.near_duplicates import find_near_duplicates
from lakemirror.llm.quality import fit_quality, score_quality
from lakemirror.llm.text_rules import check_texts, language_references
from lakemirror.llm.url_filter import fit_urls, judge_urls, labelled_urls
from lakemirror.llm.vector_search import nearest_vectors
from lakemirror.sources.tables import read_table

#: Hosts (with their subdomains) and paths that are decided beforehand.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def _held_out(folds: int) -> Column:
    """Rows that models don't learn from: one part in ``folds``, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word",
                                      "base_labels", "labels", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of each document, and whether it is the one to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~_held_out(3)))
    return score_quality(docs, model).select("doc_id", _held_out(3).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by rules and else by the look of its URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, fit_urls(labelled_urls(spark)), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in a mix that favours small sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "position", "in_mix")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of each document under models learned from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(~_held_out(5)))
    return scored.select("doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five best matches of every fiftieth embedding among all others."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(rows, F.col("vec_id") % 50 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and sum up what the result decodes to."""
    return read_back(format_conversations(turns)).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~_held_out(3)))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(3).alias("held_out"), "lang_pred", "score", "lang_rejected")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, root, "documents").select("doc_id", "text"),
                          read_table(spark, root, "benchmark"))


def text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents look like proper texts of their language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return check_texts(docs, language_references(docs)).drop("text", "lang")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
