"""Counts and distances of the text rules against plain Python."""

import math
import random
import re

from pyspark.sql import functions as F

from lakemirror.llm.text_rules import check_texts, language_references
from tests.llm.support import odd_texts, prose

# Made-up text with common words between others, as real prose has them.
COMMON = "the of and to in is".split()


def proper(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(COMMON) if r.random() < 0.5 else w for w in prose(seed, n).split())


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else set()
    inside = {i + j for i, w in enumerate(windows) if w in seen for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_counts_and_verdicts(spark):
    line = prose(9, 11)
    good = [proper(k, 90) for k in range(60)]
    bad = [" ".join(f"{w}***" for w in good[0].split()), good[1].upper(), prose(70, 300), good[2] * 3]
    texts = [*odd_texts(), f"{line}\n{line}\n \n\n{line}", f"{line} x {line} y {prose(8, 30)} {line}", "a " * 25, "a " * 7,
             "<b> 😀|😀 é̀ ß\r\n#", *good, *bad]
    rows = [(i, t, None if i % 20 == 3 else "xx" if i != 15 else "rare", "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kept string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # The references come from proper texts, as they do where most of a corpus is proper.
    references = language_references(docs.where(F.col("doc_id").between(13, 72)))
    got = {r.doc_id: r for r in check_texts(docs, references).collect()}
    assert {i: tuple(got[i][c] for c in names) for i in got} == {i: counts(t) for i, t in enumerate(texts)}
    for r in got.values():
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    first = len(texts) - len(good) - len(bad)
    assert all(got[i].kept for i in range(first, first + len(good)))
    assert not any(got[i].kept for i in range(first + len(good), len(texts)))
    assert all(got[i].word_distance is None for i in got if rows[i][2] is None or got[i].n_words < 60)


def test_distance_is_that_of_jensen_and_shannon(spark):
    text = " ".join(["the"] * 30 + ["of"] * 10 + ["stone"] * 40)
    other = " ".join(["the"] * 10 + ["of"] * 30 + ["stone"] * 60)
    docs = spark.createDataFrame([(text, "xx")], "text string, lang string")
    # With three distinct words all of them are common, and none is left over.
    got = check_texts(spark.createDataFrame([(other, "xx")], docs.schema), language_references(docs)).first()
    p, q = (0.1, 0.3, 0.6), (30 / 80, 10 / 80, 40 / 80)
    want = sum(a * math.log2(a / ((a + b) / 2)) for x, y in ((p, q), (q, p)) for a, b in zip(x, y)) / 2
    assert math.isclose(got.word_distance, math.sqrt(want), rel_tol=1e-9)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert check_texts(docs, language_references(docs)).count() == 0
