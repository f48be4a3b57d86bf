"""Turn raw documents into a training corpus, one stage after the other.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the input tables, and
returns the documents it keeps, with the columns it was given, whatever their names; the last one adds each
document's place in the corpus. What a stage returns is written as Parquet and read again before the next one
starts, so a lost executor repeats one stage at most. No documents give an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.llm.decontaminate import find_contamination
from lakemirror.llm.language import UNDETERMINED, fit_languages, identify_language
from lakemirror.llm.mixing import mix_sources
from lakemirror.llm.near_duplicates import find_near_duplicates
from lakemirror.llm.quality import fit_quality, score_quality
from lakemirror.llm.text import stored
from lakemirror.sources.tables import read_table


def _apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``text`` and other ``needed`` columns, and all but the text in one column, so that what an operator adds
    can't replace anything."""
    own = [c for c in docs.columns if c != "text"]
    return docs.select("text", *needed, F.struct(F.lit(0).alias("_"), *own).alias("_own"))


def _together(found: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, out of those of :func:`_apart`."""
    return [found[c] if c == "text" else found["_own"][c].alias(c) for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages; fill in missing labels."""
    found = identify_language(_apart(docs), fit_languages(docs)).where("not lang_rejected")
    lang = F.coalesce("_own.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    found = found.withColumn("_own", F.col("_own").withField("lang", lang))
    return found.select(*_together(found, docs))


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that rank below the threshold learned from ``labels``."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    found = score_quality(_apart(docs), model).where("predicted = 1")
    return found.select(*_together(found, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Groups are told apart by their links, as ids may be missing or repeated. Documents without words
    have no duplicates and all stay.
    """
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    worded = docs.where(has_words)
    groups = find_near_duplicates(worded.select("doc_id", "text"))
    chosen = groups.where("kept").groupBy("group_key").agg(F.min("row_key").alias("_row"))
    keyed = _apart(worded, "doc_id").withColumn("_row", F.xxhash64("doc_id", "text"))
    found = keyed.join(chosen.select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return found.select(*_together(found, docs)).union(docs.where(~has_words))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    found = find_contamination(_apart(docs), read_table(spark, root, "benchmark")).where("not contaminated")
    return found.select(*_together(found, docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give documents places in an order in which each source has its target share throughout: a last column
    ``position``, with underscores before it if documents have one."""
    place = "position"
    while place in docs.columns:
        place = f"_{place}"
    found = mix_sources(_apart(docs, "doc_id", "source"))
    return found.select(*_together(found, docs), found["position"].alias(place))


STAGES = [
    ("language", identify_languages),
    ("quality", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the corpus in training order, that of its last column.
    Stored files are read back in any order, so sort by that column after storing the corpus, too."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs.orderBy(docs.columns[-1])
