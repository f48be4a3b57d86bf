"""The corpus pipeline on small tables."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.support import prose

# Names that the operators use themselves.
OWN = ("score", "n_words", "row_key", "kept", "component", "set_id", "position", "contaminated", "_text")


def write_tables(spark, root, docs):
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(40)], "doc_id bigint, quality int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([("a", prose(3, 30))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")


def documents(spark):
    rows = []
    for i in range(120):
        text = prose(i % 100, 60) if i % 4 else " ".join(["BUY!!"] * 40 + [str(i)])  # made up; every fourth is bad
        rows.append((i, text, "xx" if i % 3 else None, f"s{i % 5}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in OWN})


def test_columns_and_order_stay(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark))
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    rows = corpus.collect()
    assert corpus.columns == [*documents(spark).columns, "_position"]
    assert [r["_position"] for r in rows] == sorted(r["_position"] for r in rows)
    assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in OWN)
    # The bad ones, the copies from 100 on, and the one with a benchmark passage are gone.
    assert sorted(r.doc_id for r in rows) == [i for i in range(100) if i % 4 and i != 3]
    assert {r.lang for r in rows} == {"xx"}


def test_no_documents_give_an_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark).limit(0))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_without_labels_nothing_is_judged(spark, tmp_path):
    docs = documents(spark).withColumns({"lang": F.lit(None).cast("string"), "doc_id": F.col("doc_id") + 1000})
    write_tables(spark, tmp_path, docs)
    kept = corpus_pipeline.keep_good_documents(
        spark, corpus_pipeline.identify_languages(spark, docs, str(tmp_path)), str(tmp_path))
    assert kept.count() == docs.count() and kept.where("lang is not null").count() == 0
