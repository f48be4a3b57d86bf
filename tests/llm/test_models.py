"""Models on held-out rows, and their arithmetic against direct computation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemirror.llm import language_model as LM
from lakemirror.llm.language import LanguageModel, fit_languages, identify_language
from lakemirror.llm.language_model import score_texts
from lakemirror.llm.quality import fit_quality, score_quality
from lakemirror.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.support import documents, odd_texts, prose


@pytest.fixture(scope="module")
def docs(spark):
    return read_table(spark, data_dir("sf0.01"), "documents").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def test_languages_of_held_out_texts(spark, docs):
    model = fit_languages(docs.where("not held"), texts_per_language=60)
    found = identify_language(docs.where("held"), model)
    right, kept, n = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                                  F.sum((~F.col("lang_rejected")).cast("int")), F.count("*")).first()
    assert right / n > 0.97 and kept / n > 0.97
    odd = {r.doc_id: r for r in identify_language(documents(spark, odd_texts()), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 6)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values()) and odd[3].lang_pred == odd[4].lang_pred != "und"


@pytest.mark.parametrize("n", [1, 3])
def test_junk_is_rejected_beside_languages_of_few_texts(docs, n):
    rows = [(r.lang, r.text.encode()) for r in docs.where("text is not null and lang is not null").collect()]
    texts = {lang: sorted(t for of, t in rows if of == lang) for lang in ("de", "en", "es")}
    few, unseen = texts["es"][:n], texts["es"][n:]
    train = [("de", t) for t in texts["de"][:60]] + [("en", t) for t in texts["en"][:60]] + [("es", t) for t in few]
    train += [("tiny", b"abc"), ("none", b"123")]
    model = LanguageModel.fit([t for _, t in train], [lang for lang, _ in train])
    # Made up for the test: random letters, and a language that no text is labelled with.
    r = random.Random(1)
    junk = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz    ", k=size)) for size in (100, 300, 3000)]
    junk.append("każdy człowiek ma prawo do życia wolności i bezpieczeństwa swojej osoby " * 3)
    assert model.identify([t.encode() for t in junk])[2].all()
    best, _, rejected = model.identify(unseen)
    assert np.mean((best == model.languages.index("es")) & ~rejected) > 0.9


def test_quality_of_held_out_texts(spark, docs):
    labels = read_table(spark, data_dir("sf0.01"), "labels")
    model = fit_quality(docs.where("not held"), labels)
    scored = score_quality(docs.where("held"), model).join(labels, "doc_id")
    assert scored.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    odd = score_quality(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)


def test_quality_counts_every_label(spark):
    # Made up for the test: a few bad texts, whose ids come last in order of their hashes.
    ids = spark.range(20_500).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash"))
    last = ids.orderBy(F.desc("hash")).limit(100).select("doc_id", F.lit(0).alias("bad"))
    labels = ids.join(last, "doc_id", "left").select("doc_id", F.coalesce("bad", F.lit(1)).alias("quality"))
    good, bad = (F.concat(F.lit(t), F.col("doc_id").cast("string")) for t in ("A plain sentence of words. ", "BUY!! ||| BUY!! "))
    docs = labels.select("doc_id", F.when(F.col("quality") == 1, good).otherwise(bad).alias("text"))
    scored = score_quality(docs, fit_quality(docs, labels)).join(labels, "doc_id")
    assert scored.where("predicted <> quality").count() == 0


def test_word_model(spark):
    texts = [*odd_texts(), "a b a c", "A zzz"]
    train = documents(spark, texts).where("doc_id <> 9")
    got = {r.doc_id: r for r in score_texts(documents(spark, texts), train, states=2).collect()}
    tokens = [[*(t or "").encode().lower().split(), "end"] for t in texts]
    counts = {}
    for i, ws in enumerate(tokens):
        for w in ws if i != 9 else ():
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in enumerate(tokens):
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0


def test_rare_words_are_joined(spark, monkeypatch):
    texts = ["a a a b b c", "b c d", None, *(" ".join(f"w{k}" for k in range(i, 200, i)) for i in (1, 2, 7))]
    want = {r.doc_id: r for r in score_texts(documents(spark, texts), documents(spark, texts), 2).collect()}
    monkeypatch.setattr(LM, "COMMON_WORDS", 128)
    got = {r.doc_id: r for r in score_texts(documents(spark, texts), documents(spark, texts), 2).collect()}
    for i, row in want.items():
        assert got[i].n_known == row.n_known
        assert (got[i].base_score, got[i].score) == pytest.approx((row.base_score, row.score))


def small_model(states=3):
    """A random model, and two texts as symbols: one of several segments, and an empty one."""
    rng = np.random.default_rng(4)
    symbols = LM.Symbols.of(np.zeros(0, np.uint64), 0)
    data = np.frombuffer(prose(5, 130).encode(), np.uint8)
    _, bounds, rows = symbols.segments(data, np.array([0, len(data), len(data)]))
    model = LM.HiddenStates.from_counts(rng.uniform(1, 9, states * (states + 1 + symbols.pad)), states)
    return model, symbols, -(-np.diff(bounds) // LM.SEGMENT), rows


def test_segments_give_the_plain_forward_likelihood():
    model, symbols, sizes, rows = small_model()
    assert sizes.tolist() == [3, 1]
    got = LM.log_likelihoods(rows, sizes, model)
    for part, value in zip(np.split(rows, np.cumsum(sizes)[:-1]), got):
        seen = part[part != symbols.pad]
        state = model.start * model.emit[seen[0]]
        for x in seen[1:]:
            state = (state @ model.step) * model.emit[x]
        assert np.isclose(value, np.log(state.sum()))


def test_expected_counts_are_those_of_whole_texts():
    model, symbols, sizes, rows = small_model()
    k, starts, steps, emits, whole = 3, 0, 0, np.zeros((symbols.pad, 3)), 0.0
    for part in np.split(rows, np.cumsum(sizes)[:-1]):
        seen = part[part != symbols.pad]
        forward, backward = [model.start * model.emit[seen[0]]], [np.ones(k)]
        for x in seen[1:]:
            forward.append((forward[-1] @ model.step) * model.emit[x])
        for x in seen[:0:-1]:
            backward.insert(0, model.step @ (model.emit[x] * backward[0]))
        chance = forward[-1].sum()
        whole += np.log(chance)
        starts = starts + forward[0] * backward[0] / chance
        for t, x in enumerate(seen):
            emits[x] += forward[t] * backward[t] / chance
            if t:
                steps = steps + forward[t - 1][:, None] * model.step * model.emit[x] * backward[t] / chance
    got = LM.expected_counts(rows, sizes, model)
    assert np.allclose(got, np.concatenate([starts, steps.ravel(), emits.ravel(), [whole]]))


def test_tables_without_rows_or_labels(spark):
    docs = documents(spark, odd_texts(), lang=[None] * 8)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for some in (docs, docs.limit(0)):
        found = identify_language(some, fit_languages(some)).collect()
        assert len(found) == some.count() and all(r.lang_pred == "und" and r.score == 0 for r in found)
        assert [r.lang_rejected for r in found] == [not any(map(str.isalpha, r.text or "")) for r in found]
        assert all(r.predicted == 1 for r in score_quality(some, fit_quality(some, labels)).collect())
    assert score_texts(docs.limit(0), docs.limit(0)).count() == 0
    assert score_texts(docs, docs.limit(0)).where("n_known = 0 and train_tokens = 0").count() == 8
