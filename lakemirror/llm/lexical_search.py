"""Ranked search for the documents that share the most telling words with each of a set of questions.

Documents are reduced to the words that occur in questions, most frequent first, and each task hangs its
documents into a tree in which equal beginnings share a path. A node knows how often each word occurs at most in
a document below it, and the smallest length penalty there. That bounds what any document below can score for a
question, so a search goes down the most promising branches first and leaves out all that can't reach the best
scores found so far. Documents that are left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.llm.text import ALNUM, HashArray, chunks, small_batches, stored, text_bytes, words

#: Distinct words of questions searched for at once; more questions are searched in several rounds.
ROUND_TERMS = 1 << 20
#: Words (of questions, in documents) in one tree, the longest path, and the most documents scored at once.
TREE_TERMS, DEPTH, LEAVES = 1 << 20, 32, 512
#: Stands for a missing id, behind all others.
_NO_ID = 2**63 - 1


def _terms_of(texts: DataFrame) -> DataFrame:
    """``id`` and distinct ``terms`` (hashes) of each text that has any."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in chunks(batch["text"]):
                w = words(data, at, ALNUM)
                terms = [np.unique(w.hashes[a:b]).view(np.int64) for a, b in zip(w.bounds, w.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][first:end], pa.array(terms, pa.list_(pa.int64()))], ["id", "terms"])

    return (texts.select("id", text_bytes().alias("text")).mapInArrow(split, "id bigint, terms array<bigint>")
            .where(F.size("terms") > 0))


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id, n`` and the known ``terms`` (places in ``terms``) of each document that has any term, with how often
    each occurs (``tf``)."""
    shared = docs.sparkSession.sparkContext.broadcast(HashArray(terms, np.arange(len(terms))[:, None]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n_terms = shared.value, len(terms_of := shared.value.values)
        for batch in batches:
            for first, end, data, at in chunks(batch["text"]):
                w = words(data, at, ALNUM)
                place, found = table.find(w.hashes)
                doc = np.repeat(np.arange(end - first), w.counts)[found]
                keys, tf = np.unique(doc * n_terms + terms_of[place[found], 0], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(end - first + 1) * n_terms), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][first:end], pa.array(w.counts, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(keys % n_terms, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int32()))], ["id", "n", "terms", "tf"])

    return (docs.select("id", text_bytes().alias("text"))
            .mapInArrow(count, "id bigint, n bigint, terms array<int>, tf array<int>").where("n > 0"))


def _gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, but for its weight; it grows with ``tf`` and falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


class _ByTerm:
    """Gains by term, of documents or of nodes. Sums of gains times weights are exact as doubles: both are small."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, gains: np.ndarray, n_places: int):
        order = np.argsort(terms * n_places + places)
        self.n, self.places, self.gains = n_places, places[order], gains[order].astype(float)
        self.keys = (terms * n_places + places)[order]

    def sums(self, terms: np.ndarray, weights: np.ndarray, first: int, end: int) -> np.ndarray:
        """For each place from ``first`` to ``end`` the gains of ``terms`` times their weights."""
        low, high = np.searchsorted(self.keys, np.stack([terms * self.n + first, terms * self.n + end]))
        taken = _ranges(low, high - low)
        return np.bincount(self.places[taken] - first, self.gains[taken] * np.repeat(weights, high - low), end - first)


@dataclass
class Node:
    """A branch: a range of documents, the largest ``tf`` of each term among them, the smallest ``m``, and the
    branches below. Without any, its documents are leaves."""
    first: int
    end: int
    terms: np.ndarray
    tf: np.ndarray
    m: int
    below: list[int]


class DocumentTree:
    """Documents in the order of their terms, and the tree over their beginnings."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, bounds: np.ndarray, terms: np.ndarray, tf: np.ndarray):
        """Document ``i`` has ``terms[bounds[i]:bounds[i + 1]]``, ascending."""
        size = np.diff(bounds)
        places = bounds[:-1, None] + np.arange(DEPTH)
        starts = np.append(terms, -1)[np.where(np.arange(DEPTH) < size[:, None], places, -1)]
        order = np.lexsort(starts.T[::-1])
        self.ids, self.m, self.starts = ids[order], m[order], starts[order]
        self.bounds = np.append(0, np.cumsum(size[order]))
        taken = _ranges(bounds[:-1][order], size[order])
        self.terms, self.tf = terms[taken], tf[taken]
        doc = np.repeat(np.arange(len(ids)), size[order])
        self.docs = _ByTerm(self.terms, doc, _gain(self.tf, self.m[doc]), len(ids))
        self.nodes: list[Node] = []
        self.top = self._branch(0, len(ids), 0)
        node = np.repeat(np.arange(len(self.nodes)), [len(n.terms) for n in self.nodes])
        self.bounds_by_term = _ByTerm(
            np.concatenate([n.terms for n in self.nodes]), node,
            _gain(np.concatenate([n.tf for n in self.nodes]), np.array([n.m for n in self.nodes])[node]), len(self.nodes))

    def _branch(self, first: int, end: int, depth: int) -> int:
        """Add the node of documents that share the first ``depth`` terms; small branches side by side are one."""
        below, start = [], first
        if end - first > LEAVES:
            here = self.starts[first:end, depth] if depth < DEPTH else np.arange(end - first) // LEAVES
            edges = [first, *(first + 1 + np.flatnonzero(np.diff(here))).tolist(), end]
            for a, b in zip(edges, edges[1:]):
                if b - start > LEAVES and a > start:
                    below.append(self._node(start, a, []))
                    start = a
                if b - a > LEAVES:
                    below.append(self._branch(a, b, depth + 1))
                    start = b
            if below and start < end:
                below.append(self._node(start, end, []))
        return self._node(first, end, below)

    def _node(self, first: int, end: int, below: list[int]) -> int:
        if below:
            terms, tf = (np.concatenate([getattr(self.nodes[i], c) for i in below]) for c in ("terms", "tf"))
        else:
            part = slice(self.bounds[first], self.bounds[end])
            terms, tf = self.terms[part], self.tf[part]
        order = np.argsort(terms)
        terms, at = np.unique(terms[order], return_index=True)
        most = np.maximum.reduceat(tf[order], at) if len(at) else tf
        self.nodes.append(Node(first, end, terms, most, int(self.m[first:end].min()), below))
        return len(self.nodes) - 1

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]
               ) -> list[tuple[int, int]]:
        """The ``k`` best ``(-score, id)`` among ``best`` and this tree's documents."""
        bound = self.bounds_by_term.sums(terms, weights, 0, len(self.nodes)).tolist()
        least = -best[-1][0] if len(best) == k else 1
        stack = [self.top]
        while stack:
            at = stack.pop()
            if bound[at] < least:
                continue
            node = self.nodes[at]
            if node.below:
                stack += sorted(node.below, key=bound.__getitem__)  # the most promising branch comes next
                continue
            score = self.docs.sums(terms, weights, node.first, node.end)
            good = np.flatnonzero(score >= least)
            if len(good):
                score, ids = score[good], self.ids[node.first + good]
                first = np.lexsort((ids, -score))[:k]
                best = sorted([*best, *zip((-score[first]).astype(int).tolist(), ids[first].tolist())])[:k]
                least = -best[-1][0] if len(best) == k else 1
        return best


def _trees(batches: Iterator[pa.RecordBatch], rank: np.ndarray) -> Iterator[DocumentTree]:
    """Trees over the documents of a task; ``rank`` is each term's place, the most frequent first."""
    held, n = [], 0

    def tree() -> DocumentTree:
        ids, m, size, terms, tf = (np.concatenate(c) for c in zip(*held))
        terms = rank[terms]
        order = np.lexsort((terms, np.repeat(np.arange(len(ids)), size)))
        return DocumentTree(ids, m, np.append(0, np.cumsum(size)), terms[order], tf[order])

    for batch in batches:
        size = np.diff(batch["terms"].offsets.to_numpy())
        held.append((batch["id"].to_numpy(), batch["m"].to_numpy(), size,
                     *(batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))))
        n += size.sum()
        if n >= TREE_TERMS:
            yield tree()
            held, n = [], 0
    if held:
        yield tree()


def rank_documents(docs: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores for each question.

    ``docs`` has ``doc_id`` and ``text``, ``questions`` has ``item_id`` and ``text``. Terms are runs of ASCII letters,
    digits and non-ASCII characters, without regard to the case of A-Z. Of ``N`` documents with terms, ``df`` hold a
    term; it weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document with ``n`` terms has the length penalty
    ``m = 10 + 90n div (mean n)`` and scores the sum over the question's distinct terms, occurring ``tf`` times, of
    ``w * (10**9 tf div (1000 tf + 8m))``. Only scores above 0 count; equal scores rank by ``doc_id``, missing ones last.

    Repeated rows are documents and questions of their own. NULL text has no terms. A question without terms, or
    whose terms no document has, has no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = stored(questions.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()), "questions")
    terms = stored(_terms_of(items.select(F.col("_item").alias("id"), "text")), "question-terms")
    rounds = 1 + (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // ROUND_TERMS
    found = [_search(docs.select(F.col("doc_id").cast("long").alias("id"), "text"),
                     terms.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == i), k) for i in range(rounds)]
    order = Window.partitionBy("_item").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(items.select("_item", "item_id"), "_item")
            .select("item_id", "rank", F.when(F.col("id") < _NO_ID, F.col("id")).alias("doc_id"), "score"))


def _search(docs: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """``_item, id, score``: for each question the ``k`` best documents of each task."""
    asked = questions.toArrow()
    known = np.unique(asked["terms"].combine_chunks().flatten().to_numpy().view(np.uint64))
    vectors = stored(_vectors(docs, known), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(len(known), np.int64)
    df[counts["term"].to_numpy()] = counts["df"].to_numpy()
    rank = np.empty_like(df)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    wanted = []
    for item, hashes in zip(asked["id"].to_pylist(), asked["terms"].to_pylist()):
        place = np.searchsorted(known, np.array(hashes, np.int64).view(np.uint64))
        place = place[df[place] > 0]
        wanted.append((item, rank[place], weight[place]))
    shared = docs.sparkSession.sparkContext.broadcast((rank, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, wanted = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for tree in _trees(batches, rank):
            for i, (_, terms, weights) in enumerate(wanted):
                best[i] = tree.search(terms, weights, k, best[i])
        rows = [(item, doc, -score) for (item, _, _), found in zip(wanted, best) for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["_item", "id", "score"])

    penalty = 10 + F.floor(F.expr(f"(90 * cast(n as decimal(20)) * {n_docs}) div {max(1, n_terms)}"))
    return (vectors.where(F.size("terms") > 0)
            .select(F.coalesce("id", F.lit(_NO_ID)).alias("id"), penalty.cast("long").alias("m"), "terms", "tf")
            .mapInArrow(search, "_item bigint, id bigint, score bigint"))
