"""Ranked search and hard negatives against plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakemirror.llm.hard_negatives import mine_hard_negatives, scores, strassen
from lakemirror.llm.lexical_search import DocumentTree, rank_documents
from tests.llm.support import documents, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def ranked(docs, questions, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [c for c in counts if c[1]]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in questions:
        found = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if t in c)
            if score:
                found.append((-score, doc is None, doc))
        yield from ((item, i, doc, -score) for i, (score, _, doc) in enumerate(sorted(found)[:k], 1))


def test_ranked_documents_equal_scoring_all(spark):
    texts = [*odd_texts(), *(prose(k % 70, 5 + k) for k in range(150))]  # some begin alike
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(3, "word")] * 12
    asked = [(1, prose(3, 20)), (1, "WORD, word"), (2, None), (3, "missing"), (None, "été stone1 stone2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("mine"))
    got = rank_documents(docs, spark.createDataFrame(asked, "item_id bigint, text string"), 7)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(ranked(rows, asked, 7), key=repr)
    assert rank_documents(docs.limit(0), spark.createDataFrame(asked, "item_id bigint, text string")).count() == 0
    assert rank_documents(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id")).count() == 0


def test_tree_leaves_out_only_what_scores_less():
    r = np.random.default_rng(5)
    size = r.integers(0, 40, 6000)
    size[1000:3000] = 12
    terms = [np.sort(r.choice(60, n, replace=False)) for n in size]
    terms[1000:3000] = [terms[1000]] * 2000  # copies, more than one leaf takes
    tf, m = r.integers(1, 9, size.sum()), r.integers(10, 500, len(size))
    bounds = np.append(0, np.cumsum(size))
    tree = DocumentTree(np.arange(len(size)), m, bounds, np.concatenate(terms), tf)
    assert len(tree.nodes) > 12
    wanted, weights = np.array([0, 5, 17, 30, 59]), np.array([10, 900, 4000, 3, 7000])
    by_term = dict(zip(wanted.tolist(), weights.tolist()))
    scored = [(-sum(by_term.get(t, 0) * (10**9 * int(n) // (1000 * int(n) + 8 * int(m[i])))
                    for t, n in zip(terms[i].tolist(), tf[bounds[i]:bounds[i + 1]])), i) for i in range(len(size))]
    assert tree.search(wanted, weights, 9, []) == sorted(scored)[:9]
    assert tree.search(wanted, weights, 3, [(-10**12, 1)]) == [(-10**12, 1), *sorted(scored)[:2]]


def test_strassen_is_exact():
    r = np.random.default_rng(3)
    for m, k, n in ((1, 1, 1), (70, 65, 131), (33, 200, 64), (90, 0, 90)):
        a, b = r.integers(-2**28, 2**28, (m, k)), r.integers(-2**27, 2**27, (k, n))
        assert (strassen(a, b) == a @ b).all()
    big = np.full((2, 3), 2**62)
    assert scores(big, big).tolist() == [[2**63 - 1] * 2] * 2
    assert scores(big, -big).tolist() == [[-2**63] * 2] * 2


def test_hard_negatives_equal_sorting_all(spark):
    r = random.Random(11)
    rows = [(i % 130 if i % 31 else None, r.randrange(3) if i % 29 else None,
             [r.choice((-0.5, 0.25, 1.0, 0.3)) for _ in range(3 + (i % 50 == 0))]) for i in range(400)]
    rows += [(1, 0, None), (2, 0, []), (3, 1, [None, 1.0, 1.0]), (4, 1, [float("nan"), 1.0, 1.0]),
             (10, 1, [float("inf"), 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    got = mine_hard_negatives(vectors.withColumn("row", F.lit("mine")), F.col("vec_id") % 10 == 0, 3, 4)
    fine = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None
            and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for a, anchor in enumerate(fine):
        if anchor[0] % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(anchor[2], v)), i, label) for b, (i, label, v) in enumerate(fine)
                  if b != a and len(v) == len(anchor[2])]
        for p, i, _ in sorted(x for x in scored if x[2] == anchor[1])[:3]:
            fits = sorted(x for x in scored if x[2] != anchor[1] and -80 * p <= -100 * x[0] <= -100 * p)[:4]
            want += [(anchor[0], i, k, n, -p, -s) for k, (s, n, _) in enumerate(fits, 1)]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
