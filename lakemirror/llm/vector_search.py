"""Exact nearest vectors by inner product, with bounds that rule most candidates out early.

A vector is summed up at several resolutions: it is cut into segments, each described by its mean
and deviation. For two segments of n components the inner product is at most
``n * (mean_a * mean_b + deviation_a * deviation_b)``, which is the same as a lower bound on their
distance. Candidates whose bound stays below the k-th score found so far are dropped, coarse
segments first; only the survivors' exact scores are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.llm.text import stored

#: Queries and candidates compared at once; a block of each is one task's memory.
QUERY_BLOCK, VECTOR_BLOCK = 2048, 8192
SEGMENTS = (4, 16)
_RESULT = "query_id bigint, query_row bigint, vec_id bigint, score bigint, row bigint"


def _summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the inner product of two
    summaries is the upper bound on the vectors' inner product."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = []
    for a, b in zip(edges, edges[1:]):
        mean = x[:, a:b].mean(1)
        parts += [mean * np.sqrt(b - a), np.sqrt(((x[:, a:b] - mean[:, None]) ** 2).sum(1))]
    return np.array(parts).T


def _exact(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integer inner products of rows; beyond 2**53 with Python's own integers."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * max(1, q.shape[1]) < 2**53:
        return np.einsum("ij,ij->i", q, x)
    return np.array([sum(int(a) * int(b) for a, b in zip(*r)) for r in zip(q, x)], object)


def best_matches(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 rows: np.ndarray, k: int, least: np.ndarray | None = None) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """For each query ``k`` best ``(score, id, row)`` of a block, ties to the smaller id; a query's
    own row is left out. ``least`` holds per query the k-th best score of the blocks before, and is
    raised here: what stays below it is left out."""
    least = np.full(len(queries), -np.inf) if least is None else least
    q_parts = [_summary(queries, s) for s in SEGMENTS]
    x_parts = [_summary(vectors, s) for s in SEGMENTS]
    slack = 1e-9 * (1 + np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
                    * queries.shape[1])
    for first in range(0, len(queries), 256):
        coarse = q_parts[0][first:first + 256] @ x_parts[0].T
        for i, bound in enumerate(coarse, first):
            own = rows == query_rows[i]
            bound[own] = -np.inf
            n = min(k, int(len(rows) - own.sum()))
            if not n:
                continue
            if least[i] == -np.inf:
                seeds = np.argpartition(-bound, n - 1)[:n]
                enough = float(_exact(np.broadcast_to(queries[i], (n, queries.shape[1])), vectors[seeds]).min())
            else:
                enough = least[i]
            left = np.flatnonzero((bound >= enough - slack) & ~own)
            for q, x in zip(q_parts[1:], x_parts[1:]):
                left = left[x[left] @ q[i] >= enough - slack]
            if not len(left):
                continue
            scores = _exact(np.broadcast_to(queries[i], (len(left), queries.shape[1])), vectors[left])
            if len(left) > 4 * k:  # keep what reaches the k-th score, ties included
                keep = scores >= np.partition(scores, len(scores) - n)[len(scores) - n]
                left, scores = left[keep], scores[keep]
            order = np.lexsort((rows[left], ids[left], -scores))[:n]
            if len(order) == k:
                least[i] = max(least[i], float(scores[order[-1]]) - slack)
            yield i, [(min(max(int(scores[j]), -2**63), 2**63 - 1), int(ids[left[j]]), int(rows[left[j]])) for j in order]


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of equal dimension, packed into blocks of at most ``size`` vectors."""
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}

    def blocks(dim: int, least: int) -> Iterator[pa.RecordBatch]:
        """Blocks of what is held, as long as ``least`` vectors are left."""
        ids, rows, values = (np.concatenate(c) for c in zip(*held.pop(dim)))
        first = 0
        while len(ids) - first >= least:
            part = slice(first, first + size)
            yield pa.RecordBatch.from_pydict({
                "dim": pa.array([dim], pa.int32()), "ids": [ids[part].tobytes()],
                "rows": [rows[part].tobytes()], "vectors": [values[part].tobytes()]})
            first += size
        if first < len(ids):
            held[dim] = [(ids[first:], rows[first:], values[first:])]

    for batch in batches:
        sizes = pc.list_value_length(batch["_v"]).to_numpy()
        for dim in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == dim))
            held.setdefault(dim, []).append((
                part["vec_id"].to_numpy(), part["_row"].to_numpy(),
                part["_v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)))
            if sum(len(h[0]) for h in held[dim]) >= size:
                yield from blocks(dim, size)
    for dim in list(held):
        yield from blocks(dim, 1)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    least: dict[bytes, np.ndarray] = {}  # by block of queries
    for batch in batches:
        for pair in batch.to_pylist():
            shape = (-1, pair["dim"])
            q_ids, q_rows, ids, rows = (np.frombuffer(pair[c], np.int64)
                                        for c in ("q_ids", "q_rows", "ids", "rows"))
            found = [(q_ids[i], q_rows[i], vec, score, row)
                     for i, best in best_matches(np.frombuffer(pair["q_vectors"]).reshape(shape), q_rows,
                                                 np.frombuffer(pair["vectors"]).reshape(shape), ids,
                                                 rows, k, least.setdefault(
                                                     pair["q_rows"], np.full(len(q_rows), -np.inf)))
                     for score, vec, row in best]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 ["query_id", "query_row", "vec_id", "score", "row"])


def _grid(n_vectors: int, n_asked: int, least: int) -> tuple[int, int]:
    """Columns and rows of the grid of tasks in which blocks of queries (one column each) meet blocks of
    vectors (one row each). A task compares up to 16 pairs of blocks, and the shape is the one for
    which copying blocks to their tasks moves the least data."""
    pairs = (1 + n_asked // QUERY_BLOCK) * (1 + n_vectors // VECTOR_BLOCK)
    tasks = max(4 * least, pairs // 16)
    across = max(1, min(round(sqrt(tasks * n_asked / max(1, n_vectors))), 1 + n_asked // QUERY_BLOCK))
    return across, -(-tasks // across)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row that ``is_query``
    marks, by the inner product of ``floor(scale * x)``; all, if there are fewer.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are NULL, empty, or hold NULL or
    non-finite components take no part, nor do rows without id; only vectors of the same dimension
    are compared. Scores end at the limits of a long. Equal scores rank by ``vec_id``. Repeated rows are candidates of their own.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(
        vectors.where(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)
                      & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("_query"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("_v"))
        .withColumn("_row", F.monotonically_increasing_id()), "vectors")
    asked = rows.where("_query").drop("_query")
    n_vectors, n_asked = rows.count(), asked.count()
    across, down = _grid(n_vectors, n_asked, rows.sparkSession.sparkContext.defaultParallelism)
    packed = "dim int, ids binary, rows binary, vectors binary"
    queries = (asked.repartition(1 + n_asked // QUERY_BLOCK).mapInArrow(lambda b: _packed(b, QUERY_BLOCK), packed)
               .toDF("dim", "q_ids", "q_rows", "q_vectors")
               .withColumn("column", F.pmod(F.xxhash64("q_rows"), F.lit(across)).cast("int"))
               .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    blocks = (rows.drop("_query").mapInArrow(lambda b: _packed(b, VECTOR_BLOCK), packed)
              .withColumn("row", F.pmod(F.xxhash64("rows"), F.lit(down)).cast("int"))
              .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    # Merged, not broadcast: each side repeats, so its size before that says little.
    found = (blocks.join(queries.hint("merge"), ["dim", "row", "column"]).drop("row", "column")
             .mapInArrow(lambda b: _search(b, k), _RESULT))
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
