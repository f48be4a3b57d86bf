"""Document quality by pairwise ranking.

Documents labelled good are preferred over documents labelled bad. A Bradley-Terry model learns one
score per document from such pairs: the logistic loss on the difference of the two feature vectors.
The threshold between good and bad is the quantile of the scores that matches the share of bad
documents among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemirror.llm.text import SPACED, chunks, small_batches, stored, text_bytes, words

_KINDS = {  # classes of bytes whose share of the text is a feature
    "upper": [*range(65, 91)], "lower": [*range(97, 123)], "digit": [*range(48, 58)],
    "blank": [9, 11, 12, 13, 32], "line": [10], "stop": [*b".,;:'\"-"], "call": [*b"!?"],
    "bar": [*b"|/\\_=<>{}[]"], "sign": [*b"#$%&*+@^~`()"], "other": [*range(128, 256)],
}
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[_bytes] = _i
_MARK = np.isin(_KIND, [list(_KINDS).index(k) for k in ("call", "bar", "sign")])
_UPPER = _KIND == 0
N_FEATURES = 2 * len(_KINDS) + 14
#: Scores are summed up by ranges of 1/16 point while a model is fitted; the outermost ones take all beyond.
_PER_POINT, _RANGES = 16, 1024


def _features(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row per text: shares of byte classes, and how words repeat, end and are written."""
    size = np.diff(at)
    kinds = _KIND[data]
    shares = []
    for k in range(len(_KINDS)):
        total = np.append(0, np.cumsum(kinds == k, dtype=np.int32))
        shares.append(np.diff(total[at]) / np.maximum(size, 1))
    w = words(data, at, SPACED)
    n = np.maximum(w.counts, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int32))[w.bounds]) / n

    last, before = data[w.ends - 1], data[np.maximum(w.ends - 2, w.starts)]
    again = np.append(False, w.hashes[1:] == w.hashes[:-1])[:len(w.hashes)]
    distinct = np.array([len(np.unique(w.hashes[a:b])) for a, b in zip(w.bounds, w.bounds[1:])]) / n
    length = np.diff(np.append(0, np.cumsum(w.ends - w.starts))[w.bounds]) / n
    words_ = [share(_MARK[last]), share(_MARK[last] & _MARK[before]), share(again), distinct,
              share(_UPPER[last] & _UPPER[before] | _UPPER[data[w.starts]] & _UPPER[before]),
              share(w.ends - w.starts == 1), np.log1p(length), np.log1p(w.counts)]
    shares, words_ = np.array(shares), np.array(words_)
    few = np.minimum(words_[:6], 0.05)
    return np.concatenate([shares, np.minimum(shares, 0.02), words_, few]).T


@F.arrow_udf(T.ArrayType(T.FloatType()))
def document_features(texts: pa.Array) -> pa.Array:
    """Feature vector of each text, given as bytes; an empty text has one too."""
    rows = [_features(data, at) for _, _, data, at in chunks(texts)]
    x = np.concatenate(rows) if rows else np.zeros((0, N_FEATURES))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, N_FEATURES, dtype=np.int32)),
                                    pa.array(x.astype(np.float32).ravel()))


@dataclass
class QualityModel:
    """A document's score is ``features @ weights - threshold``; above 0 counts as good."""
    weights: np.ndarray
    threshold: float


def _summed(rows: DataFrame, size: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up what ``sums(features, good)`` returns, ``size`` numbers, over all batches of ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)
            total += sums(x, batch["good"].to_numpy(zero_copy_only=False))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["at", "value"])

    found = rows.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total


def _score(weights: np.ndarray, features: str) -> Column:
    return reduce(add, (F.col(features)[i] * F.lit(float(w)) for i, w in enumerate(weights)))


def fit_preferences(rows: DataFrame, penalty: float = 1e-3, steps: int = 30) -> QualityModel:
    """Learn scores from all pairs of a good and a bad document of ``rows`` (``features, good``) by Newton's
    method on the pairwise logistic loss, then set the threshold. With labels of one kind only, every
    document gets score 0, or -1 if all are bad.

    Pairs are never listed: how likely a document is to lose depends on its own score and on how the
    scores of the other kind are spread, so sums by narrow ranges of the score stand for all pairs.
    """
    n_good, n, *moments = _summed(rows, 2 + 2 * N_FEATURES, lambda x, good: np.concatenate(
        [[good.sum(), len(x)], x.sum(0), (x * x).sum(0)]))
    n_bad = n - n_good
    if not n_good or not n_bad:
        return QualityModel(np.zeros(N_FEATURES), 1.0 if n_bad else 0.0)
    mean, square = np.reshape(moments, (2, N_FEATURES)) / n
    scale = np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-6
    weights = np.zeros(N_FEATURES)

    def ranges(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        place = np.clip(np.floor(x @ weights * _PER_POINT) + _RANGES // 2, 0, _RANGES - 1)
        return place.astype(np.int64) + _RANGES * good

    def by_range(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        x = (x - mean) / scale
        at, out = ranges(x, good), np.zeros((2 * _RANGES, 1 + N_FEATURES))
        np.add.at(out, at, np.column_stack([np.ones(len(x)), x]))
        return out.ravel()

    for _ in range(steps):
        sums = _summed(rows, 2 * _RANGES * (1 + N_FEATURES), by_range).reshape(2, _RANGES, -1)
        (bad_n, bad_x), (good_n, good_x) = ((s[:, 0], s[:, 1:]) for s in sums)
        bad_score, good_score = bad_x @ weights / np.maximum(bad_n, 1), good_x @ weights / np.maximum(good_n, 1)
        lost = 1 / (1 + np.exp(np.clip(good_score[:, None] - bad_score, -30, 30)))  # chance of the wrong order
        unsure = lost * (1 - lost)
        heavy = np.concatenate([good_n @ unsure, unsure @ bad_n])

        def curvature(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = (x - mean) / scale
            return ((x * heavy[ranges(x, good)][:, None]).T @ x).ravel()

        mixed = good_x.T @ unsure @ bad_x
        curve = _summed(rows, N_FEATURES ** 2, curvature).reshape(N_FEATURES, -1) - mixed - mixed.T
        slope = penalty * weights - ((lost @ bad_n) @ good_x - (good_n @ lost) @ bad_x) / (n_good * n_bad)
        step = np.linalg.solve(curve / (n_good * n_bad) + penalty * np.eye(N_FEATURES), slope)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break
    # Rounded, as sums differ in their last digits with the order in which tasks end.
    weights = np.round(weights / scale, 6)
    around = [float((n_bad - 0.5) / n), float((n_bad + 0.5) / n)]  # the last score below the threshold, the first above
    below, above = rows.select(F.percentile_approx(_score(weights, "features"), around, 1_000_000)).first()[0]
    return QualityModel(weights, float(below + (above - below) * n_good / n))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the whole texts of all ``docs`` that ``labels`` (``doc_id, quality``: 1 good, 0 bad) covers.

    Labels that are NULL or without a document are left out, repeated ones count once. Without any
    label every document counts as good. Features are stored once, as each step of the fit reads them.
    """
    small_batches(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    rows = (docs.select("doc_id", document_features(text_bytes()).alias("features")).join(known, "doc_id")
            .select("features", (F.col("quality") > 0).alias("good")))
    return fit_preferences(stored(rows, "quality-features"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1; 0.5 is the threshold) and ``predicted`` (1 good, 0 bad) for each whole
    ``text``. NULL text is an empty one, which has a score too. Columns of these names are replaced;
    equal documents get equal scores."""
    small_batches(docs.sparkSession)
    total = _score(model.weights, "_features") - F.lit(model.threshold)
    return (docs.withColumn("_features", document_features(text_bytes()))
            .withColumn("score", 1 / (1 + F.exp(-total)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("_features"))
