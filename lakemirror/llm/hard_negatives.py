"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Anchors and candidates meet in tiles. A tile of scores is one integer matrix product, worked out by
Strassen's recursion: seven products of half the size instead of eight. Two rounds go over all tiles:
the first finds each anchor's best rows of its own label, the second the best rows of other labels in
the window of scores below each of them. Best rows found in different tiles are merged, so that no task
sees all candidates of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.llm.text import stored

#: Rows of a tile of anchors and of a tile of candidates.
ANCHORS, CANDIDATES = 512, 4096
#: Matrices with a side no longer than this are multiplied directly.
DIRECT = 32
_LONG = np.iinfo(np.int64)


def _largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``; as doubles, which is faster, if no partial sum can reach 2**53."""
    if a.dtype != object and _largest(a) * _largest(b) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices. Odd sides are padded with zeros. Sums of 64-bit integers may wrap
    around on the way; the result is exact if it fits."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return _direct(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, cut off at the limits of a long."""
    if _largest(a) * _largest(b) * a.shape[1] <= _LONG.max:
        return strassen(a, b.T)
    return np.clip(strassen(a.astype(object), b.T.astype(object)), _LONG.min, _LONG.max).astype(np.int64)


class Best:
    """The ``k`` best candidates of each of ``n`` places, as far as seen: higher scores first, then smaller
    ids, then smaller row numbers."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, _LONG.min)
        self.held = np.zeros((4, 0), np.int64)  # place, id, row, score

    def add(self, score: np.ndarray, fits: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in a tile: ``score`` and ``fits`` (which candidates count) have one row per place."""
        fits = fits & (score >= self.least[:, None])
        if score.shape[1] > self.k:  # what ties with the k-th best stays until ids decide
            low = np.where(fits, score, _LONG.min)
            fits &= score >= -np.partition(-(low + 1), self.k - 1, 1)[:, self.k - 1, None] - 1
        place, at = np.nonzero(fits)
        self.merge(np.stack([place, ids[at], rows[at], score[place, at]]))

    def merge(self, found: np.ndarray) -> None:
        held = np.concatenate([self.held, found], 1)
        held = held[:, np.lexsort((held[2], held[1], -(held[3] + 1), held[0]))]
        first = np.searchsorted(held[0], held[0])
        rank = np.arange(held.shape[1]) - first
        self.held = held[:, rank < self.k]
        last = held[:, rank == self.k - 1]
        self.least[last[0]] = last[3]


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Rows of equal dimension packed into tiles: ``dim``, and each column of ``rows`` as bytes of 64-bit integers."""
    names = rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["v"]).to_numpy()
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                for first in range(0, len(part), size):
                    tile = [c.flatten() if pa.types.is_list(c.type) else c for c in part.slice(first, size).columns]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dim], pa.int32()), *(pa.array([c.to_numpy().tobytes()], pa.binary()) for c in tile)],
                        ["dim", *names])

    return rows.mapInArrow(pack, ", ".join(["dim int", *(f"{c} binary" for c in names)]))


def _best(batches: Iterator[pa.RecordBatch], k: int, least_percent: int | None) -> Iterator[pa.RecordBatch]:
    """The ``k`` best positives of each anchor or, given ``least_percent``, the best negatives for each of its
    positives, over all pairs of tiles that a task gets."""
    best: dict[bytes, list[Best]] = {}
    for batch in batches:
        for pair in batch.to_pylist():
            column = {c: np.frombuffer(v, np.int64) for c, v in pair.items() if c != "dim"}
            a_rows, rows, ids = column["a_row"], column["row"], column["vec_id"]
            score = scores(column["a_v"].reshape(-1, pair["dim"]), column["v"].reshape(-1, pair["dim"]))
            same = column["a_label"][:, None] == column["label"]
            if least_percent is None:
                windows = [same & (a_rows[:, None] != rows)]
            else:
                top = column["a_tops"].reshape(len(a_rows), -1, 1)
                whole, rest = np.divmod(top, 100)
                low = whole * least_percent - (-rest * least_percent) // 100
                windows = [~same & (score >= low[:, i]) & (score <= top[:, i]) for i in range(top.shape[1])]
            held = best.setdefault(pair["a_row"], [Best(len(a_rows), k) for _ in windows])
            for one, fits in zip(held, windows):
                one.add(score, fits, ids, rows)
    for key, held in best.items():
        for slot, one in enumerate(held):
            place, ids, rows, score = one.held
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(key, np.int64)[place]), pa.array(np.full(len(place), slot, np.int32)),
                 pa.array(ids), pa.array(rows), pa.array(score)], ["anchor_row", "slot", "vec_id", "row", "score"])


def _meet(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int], k: int,
          least_percent: int | None = None) -> DataFrame:
    """:func:`_best` over all pairs of a tile of anchors and a tile of candidates, merged.

    Tasks form a grid: a tile of anchors goes to one column of it, a tile of candidates to one row, and a
    task takes about 16 pairs. ``sizes`` are the numbers of anchors and candidates."""
    wide, high = (1 + n // tile for n, tile in zip(sizes, (ANCHORS, CANDIDATES)))
    tasks = max(2 * anchors.sparkSession.sparkContext.defaultParallelism, wide * high // 16)
    across = min(wide, max(1, round(sqrt(tasks * sizes[0] / max(1, sizes[1])))))
    down = ceil(tasks / across)

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tiles = _tiles(anchors.repartition(wide), ANCHORS)
    left = (tiles.toDF("dim", *("a_" + c for c in anchors.columns))
            .withColumn("_x", dealt("a_row", across)).withColumn("_y", copies(down)))
    right = _tiles(candidates, CANDIDATES).withColumn("_y", dealt("row", down)).withColumn("_x", copies(across))
    # Merged, not broadcast: both sides grow with the input.
    found = (right.join(left.hint("merge"), ["dim", "_x", "_y"]).drop("_x", "_y").mapInArrow(
        lambda b: _best(b, k, least_percent),
        "anchor_row bigint, slot int, vec_id bigint, row bigint, score bigint"))
    order = Window.partitionBy("anchor_row", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for each row that
    ``is_anchor`` marks and each of its best ``positives`` (other rows of the same label), the best ``negatives``
    (rows of other labels) that score at most as high as the positive and at least ``least_percent`` of it.

    ``vectors`` has ``vec_id``, ``label`` (an integer) and ``embedding``. The score of two rows is the inner product
    of ``floor(scale * x)``, at most a long; equal scores rank by ``vec_id``. Rows with NULL as id, label or vector,
    an empty vector, or NULL or non-finite components take no part; only vectors of the same dimension are
    compared. Repeated rows are rows of their own, as anchors too. Anchors without positives, and positives
    without negatives in their window, have no rows; a positive with a score below 0 has none either.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                F.coalesce(is_anchor, F.lit(False)).alias("_anchor"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
        .withColumn("row", F.monotonically_increasing_id()), "labelled-vectors")
    anchors = rows.where("_anchor").drop("_anchor")
    candidates = rows.drop("_anchor")
    sizes = anchors.count(), rows.count()
    found = stored(
        _meet(anchors, candidates, sizes, positives)
        .select(F.col("anchor_row").alias("row"), (F.col("rank") - 1).alias("slot"),
                F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row"), "best-positives")
    # Places without a positive get a score whose window is empty.
    tops = found.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("slot", "positive_score"))).alias("_tops"))
    tops = tops.select("row", F.array(*(F.coalesce(F.col("_tops")[i], F.lit(-1)).cast("long")
                                        for i in range(positives))).alias("tops"))
    return (_meet(anchors.join(tops, "row"), candidates, sizes, negatives, least_percent)
            .select(F.col("anchor_row").alias("row"), "slot", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("score").alias("negative_score"))
            .join(found, ["row", "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
