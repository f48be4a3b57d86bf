"""Near-duplicates, vector search, mixing and chat formatting against plain Python."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from lakemirror.llm.chat import MARKS, escape, format_conversations, read_back, unescape
from lakemirror.llm.mixing import mix_sources, schedule, shares
from lakemirror.llm.near_duplicates import find_near_duplicates
from lakemirror.llm.vector_search import nearest_vectors
from tests.llm.support import documents, odd_texts, prose


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w)} - {()} if len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_near_duplicates_equal_all_pairs(spark):
    base, passage, r = prose(2, 120).split(), prose(3, 60), random.Random(4)
    texts = odd_texts()
    for k in range(40):  # copies of one text, some of them linked only through others
        copy = list(base)
        for _ in range(k % 5):
            copy[r.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [f"{passage} {prose(100 + k, 12 + k)}" for k in range(30)]  # one passage, different texts
    got = {x.doc_id: x for x in find_near_duplicates(documents(spark, texts)).collect()}
    sets, low = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                low[y] = x
    assert {i: (x.n_shingles, x.component_id, x.kept) for i, x in got.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}
    assert find_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicates_keep_other_columns(spark):
    texts = [prose(1, 20), prose(1, 20), prose(2, 20), None]
    names = ("component", "set_id", "_doc", "_s", "size")
    got = find_near_duplicates(documents(spark, texts, **{c: [f"{c} {i}" for i in range(4)] for c in names})).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 2, 3: 3}
    assert all(r[c] == f"{c} {r.doc_id}" for r in got for c in names)


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e = (prose(200 + k, 60) for k in range(5))
    rows = [(None, a), (None, a + " more"), (None, b), (None, b), (7, c), (7, d), (7, d), (8, d), (9, e), (None, e),
            (None, None), (None, " "), (None, " "), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    first = [t for t in kept if t[1] in (a, a + " more")]
    assert len(first) == 1
    want = [*first, (None, b), (7, c), (7, d), (9, e), (None, None), (None, " "), (None, " "), (7, "")]
    assert sorted(kept, key=repr) == sorted(want, key=repr)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(120, 9)).astype(np.float32)]
    rows = [*enumerate(vectors), (120, vectors[0]), (121, vectors[0]), (122, None), (123, []), (124, [None] * 9),
            (125, [float("nan")] * 9), (126, [1e30] * 9), (127, [float("inf")] + [0.0] * 8), (None, vectors[1])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0).collect()
    whole = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and i != 126}
    for q in range(0, 121, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        got = [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q and r.vec_id != 126]
        assert got == scores[:len(got)] and len(got) >= 4


def test_schedule_stays_within_a_block():
    slots = shares({"a": 5.0, "b": 3.0, "c": 1.3, "d": 0.001}, 97)
    plan = schedule(slots)
    assert sorted(x for s in plan.values() for x in s) == list(range(97))
    for source, own in plan.items():
        for now in range(98):
            assert abs(sum(x < now for x in own) - slots[source] * now / 97) < 1


def test_mix_keeps_all_rows_at_their_weights(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "if(id < 600, 'big', if(id < 890, 'small', null)) as source",
                                       "'mine' as position")
    rows = mix_sources(docs, {"big": 3, "small": 1}, block=10, period=8).collect()
    assert len(rows) == len({r.position for r in rows}) == 900
    order = [r.source for r in sorted(rows, key=lambda r: r.position) if r.in_mix]
    assert len(order) > 700
    for n in range(0, len(order), 10):
        assert abs(order[:n].count("big") - 0.75 * n) <= 10
    assert {r.source for r in sorted(rows, key=lambda r: r.position)[-10:]} == {None}


def test_many_small_sources_leave_a_large_one_its_share(spark):
    docs = spark.range(1500).selectExpr("id as doc_id", "if(id < 900, 'big', concat('s', id % 300)) as source")
    weights = {"big": 60.0} | {f"s{k}": 40 / 300 for k in range(290)}
    rows = sorted(mix_sources(docs, weights, block=5, period=20).collect(), key=lambda r: r.position)
    assert len({r.position for r in rows}) == len(rows) == 1500
    order = [r.source for r in rows if r.in_mix]
    assert len(order) > 1300
    for n in range(0, len(order), 10):
        assert abs(order[:n].count("big") - 60 / (60 + 40 * 290 / 300) * n) <= 0.02 * n + 5
    half = order[:len(order) // 2]
    assert all(1 <= half.count(f"s{k}") <= 2 for k in range(290) if f"s{k}" in half)
    assert {r.source for r in rows[-20:]} == {f"s{k}" for k in range(290, 300)}


# Made up for the tests: texts full of the marks that the format uses.
MARKED = [r"\### Assistant: </turn> ok", "<turn><says></turn>", "<\\turn>\\\\", "\\", "</turn\\>"]


def test_escaping_is_reversible():
    for text in [*MARKED, *map(escape, MARKED)]:
        assert unescape(escape(text)) == text
        assert not any(m in escape(text) for m in MARKS)


def test_conversations_read_back(spark):
    said = [*MARKED, *[t for t in odd_texts() if t is None or len(t) < 1000]]
    rows = [(c, i, ("user", "assistant", None)[(c + i) % 3], t) for c in (1, 2) for i, t in enumerate(said)]
    rows += [(3, None, "assistant", "x"), (3, 1, "assistant", "y"), (3, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns.orderBy(F.rand(1)))).collect()}
    for c in (1, 2, 3):
        own = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert format_conversations(turns.limit(0)).count() == 0
