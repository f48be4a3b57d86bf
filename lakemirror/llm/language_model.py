"""Text likelihood under a hidden Markov language model.

Hidden states emit frequent words, and classes of the others (by hash), which emit their words by counts
in the training texts. There are more of both the more different words there are. Baum-Welch steps run over all
training texts until they gain little: each task adds up expected counts, Spark sums them. Texts are cut into
segments that are worked on side by side; transfer matrices carry the states' chances from each segment to the
next and back, so the results are those of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemirror.llm.text import SPACED, HashArray, chunks, small_batches, stored, text_bytes, words

#: Stands for the end of a text among word hashes.
END_HASH = np.uint64(0x656E64206F662074)
SEGMENT = 64
#: Most frequent words, whose counts every executor holds; the others' are joined.
COMMON_WORDS = 1 << 17


@dataclass
class Symbols:
    """What states emit: ``2 ** bits`` frequent words (their hashes in ``frequent``), as many classes of other
    words, the end of a text, and a filling that every state emits."""
    bits: int
    frequent: HashArray

    @classmethod
    def of(cls, words: np.ndarray, n_words: int) -> Symbols:
        """Given the most frequent words, in order, and the number of all different ones."""
        bits = min(max(6, ceil(log2(8 * sqrt(n_words + 1)))), COMMON_WORDS.bit_length() - 1)
        words = words[:1 << bits]
        return cls(bits, HashArray(words, np.arange(len(words))[:, None]))

    @property
    def end(self) -> int:
        return 2 << self.bits

    @property
    def pad(self) -> int:
        return self.end + 1

    def segments(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes with an end after each text, the number of tokens before each text, and the
        tokens' symbols in rows of :data:`SEGMENT`; a new text starts a new row."""
        w = words(data, at, SPACED)
        hashes = np.insert(w.hashes, w.bounds[1:], END_HASH)
        bounds = w.bounds + np.arange(len(w.bounds))
        place, known = self.frequent.find(hashes)
        others = (1 << self.bits) + (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        symbols = np.where(known, self.frequent.values[place, 0], others)
        symbols[bounds[1:] - 1] = self.end
        counts = np.diff(bounds)
        first = np.append(0, np.cumsum(-(-counts // SEGMENT))) * SEGMENT
        padded = np.full(first[-1], self.pad)
        padded[np.arange(len(symbols)) + np.repeat(first[:-1] - bounds[:-1], counts)] = symbols
        return hashes, bounds, padded.reshape(-1, SEGMENT)


@dataclass
class HiddenStates:
    """Chances of the first state, of the next state, and of each symbol (rows) by state."""
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, flat: np.ndarray, states: int) -> HiddenStates:
        """The most likely chances given expected counts, all of them slightly smoothed."""
        start, step, emit = (flat[:states], flat[states:states * (states + 1)].reshape(states, -1),
                             flat[states * (states + 1):].reshape(-1, states))
        whole = emit.sum(1, keepdims=True)
        emit = emit + 1e-3 * (whole + 1)
        return cls((start + 1) / (start + 1).sum(), (step + 1) / (step + 1).sum(1, keepdims=True),
                   np.append(emit / emit.sum(0), np.ones((1, states)), 0))


def _transfers(symbols: np.ndarray, model: HiddenStates) -> tuple[np.ndarray, np.ndarray]:
    """Per row the chance of its symbols and each last state, from each first state, scaled; and the log scale."""
    states = len(model.start)
    transfer = np.broadcast_to(np.eye(states), (len(symbols), states, states)).copy()
    log_scale = np.zeros(len(symbols))
    for t in range(symbols.shape[1]):
        transfer *= model.emit[symbols[:, t]][:, None, :]
        if t + 1 < symbols.shape[1]:
            transfer = (transfer.reshape(-1, states) @ model.step).reshape(transfer.shape)
        if t % 8 == 7:
            top = transfer.max((1, 2))
            transfer /= top[:, None, None]
            log_scale += np.log(top)
    return transfer, log_scale


def _entered(transfer: np.ndarray, rows: np.ndarray, model: HiddenStates) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each row's first state given the rows of its text before it, and the log chance of its symbols
    given those, but for the row's scale. ``rows[i]`` consecutive rows are a text."""
    first = np.append(0, np.cumsum(rows))[:-1]
    enter, log_chance = np.empty(transfer.shape[:2]), np.zeros(len(transfer))
    state = np.tile(model.start, (len(rows), 1))
    for k in range(rows.max(initial=0)):
        left = np.flatnonzero(rows > k)
        at = first[left] + k
        enter[at] = state[left] if not k else state[left] @ model.step
        now = np.einsum("ni,nij->nj", enter[at], transfer[at])
        total = now.sum(1)
        state[left] = now / total[:, None]
        log_chance[at] = np.log(total)
    return enter, log_chance


def _followed(transfer: np.ndarray, rows: np.ndarray, model: HiddenStates) -> np.ndarray:
    """Chances, up to a factor, of the later rows of each row's text, by the row's last state."""
    last = np.cumsum(rows) - 1
    after = np.ones(transfer.shape[:2])
    for k in range(1, rows.max(initial=0)):
        at = last[rows > k] - k
        ahead = np.einsum("nij,nj->ni", transfer[at + 1], after[at + 1]) @ model.step.T
        after[at] = ahead / ahead.sum(1, keepdims=True)
    return after


def expected_counts(symbols: np.ndarray, rows: np.ndarray, model: HiddenStates) -> np.ndarray:
    """Expected numbers of starts, steps and emissions in texts of ``rows[i]`` consecutive rows each, and the log
    likelihood of all of them, as one vector."""
    states, pad = len(model.start), len(model.emit) - 1
    transfer, log_scale = _transfers(symbols, model)
    enter, log_chance = _entered(transfer, rows, model)
    after = _followed(transfer, rows, model)
    chance = model.emit[symbols.T]
    forward, scale = np.empty_like(chance), np.empty(chance.shape[:2])
    for t in range(len(chance)):
        now = (forward[t - 1] @ model.step if t else enter) * chance[t]
        scale[t] = now.sum(1)
        forward[t] = now / scale[t][:, None]
    step = np.zeros((states, states))
    behind = after / (forward[-1] * after).sum(1, keepdims=True)
    state = forward.copy()
    state[-1] *= behind
    for t in range(len(chance) - 1, 0, -1):
        ahead = chance[t] * behind / scale[t][:, None]
        step += forward[t - 1].T @ (ahead * (symbols[:, t] != pad)[:, None])
        behind = ahead @ model.step.T
        state[t - 1] *= behind
    starts = np.zeros(len(symbols), bool)
    starts[(np.cumsum(rows) - rows)[rows > 0]] = True
    later = np.flatnonzero(~starts)  # steps from one row to the next
    step += forward[-1][later - 1].T @ (chance[0][later] * behind[later] / scale[0][later][:, None])
    flat = symbols.T.ravel()
    emit = np.stack([np.bincount(flat, state[..., k].ravel(), pad + 1)[:pad] for k in range(states)], 1)
    return np.concatenate([state[0][starts].sum(0), (step * model.step).ravel(), emit.ravel(),
                           [log_chance.sum() + log_scale.sum()]])


def log_likelihoods(symbols: np.ndarray, rows: np.ndarray, model: HiddenStates) -> np.ndarray:
    """Natural log likelihood of texts whose segments are ``rows[i]`` consecutive rows."""
    transfer, log_scale = _transfers(symbols, model)
    each = _entered(transfer, rows, model)[1] + log_scale
    return np.diff(np.append(0, np.cumsum(each))[np.append(0, np.cumsum(rows))])


def _segmented(docs: DataFrame, symbols: Symbols) -> DataFrame:
    """All texts as ``symbols`` and ``rows``, a chunk of texts in each row, stored for all passes."""
    shared = docs.sparkSession.sparkContext.broadcast(symbols)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in chunks(batch.column(0)):
                _, bounds, found = shared.value.segments(data, at)
                yield pa.RecordBatch.from_pydict({
                    "symbols": [found.astype(np.int32).tobytes()], "rows": [(-(-np.diff(bounds) // SEGMENT)).tobytes()]})

    return stored(docs.select(text_bytes().alias("text")).mapInArrow(cut, "symbols binary, rows binary"), "segments")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for symbols, rows in zip(batch["symbols"], batch["rows"]):
        yield np.frombuffer(symbols.as_buffer(), np.int32).reshape(-1, SEGMENT), np.frombuffer(rows.as_buffer(), np.int64)


def _summed(segments: DataFrame, model: HiddenStates) -> np.ndarray:
    """Expected counts and log likelihood over all texts."""
    shared = segments.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for symbols, rows in _unpacked(batch):
                total = total + expected_counts(symbols, rows, shared.value)
        if np.ndim(total):
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": places.astype(np.int32), "n": total[places]})

    sums = segments.mapInArrow(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    states = len(model.start)
    out = np.zeros(states * (states + len(model.emit)) + 1)
    out[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return out


def fit_states(docs: DataFrame, symbols: Symbols, n_tokens: int, states: int = 4, passes: int = 6,
               least_gain: float = 1e-3, first_texts: int = 1500, first_passes: int = 25) -> HiddenStates:
    """Baum-Welch training over all texts, which have ``n_tokens`` together, until a pass gains less than
    ``least_gain`` in log likelihood a token, or for ``passes`` passes. The first guess comes from
    ``first_texts`` whole texts, chosen by hash."""
    texts = (docs.select(text_bytes().alias("t"), F.xxhash64("doc_id", "text").alias("_order"))
             .orderBy("_order", "t").limit(first_texts).select("t").toArrow())
    parts = [symbols.segments(data, at)[1:] for _, _, data, at in chunks(texts["t"].combine_chunks())]
    rng = np.random.default_rng(7)
    steps = np.eye(states) * 20 * states + 1  # states that last find kinds of text, like languages
    flat = np.concatenate([np.ones(states), steps.ravel(), rng.uniform(0.5, 1.5, symbols.pad * states)])
    model = HiddenStates.from_counts(flat, states)
    for _ in range(first_passes if parts else 0):
        sums = sum(expected_counts(p, -(-np.diff(bounds) // SEGMENT), model) for bounds, p in parts)
        model = HiddenStates.from_counts(sums[:-1], states)
    segments, before = _segmented(docs, symbols), -np.inf
    for _ in range(passes if n_tokens else 0):
        sums = _summed(segments, model)
        model = HiddenStates.from_counts(sums[:-1], states)
        if sums[-1] - before < least_gain * n_tokens:
            break
        before = sums[-1]
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, ends of texts included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in chunks(batch.column(0), 4 << 20):
                found, n = np.unique(words(data, at, SPACED).hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "word": np.append(found, END_HASH).view(np.int64), "n": np.append(n, len(at) - 1)})

    return (docs.select(text_bytes().alias("text")).mapInArrow(count, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


_SCORED = T.StructType([T.StructField("tokens", T.LongType()), T.StructField("known", T.LongType()),
                        T.StructField("base", T.DoubleType()), T.StructField("model", T.DoubleType()),
                        T.StructField("rare", T.ArrayType(T.LongType()))])


def score_texts(docs: DataFrame, training: DataFrame, states: int = 4) -> DataFrame:
    """Learn from ``training`` and add to each row of ``docs``: ``n_tokens`` (words, and one end per
    text), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    likelihood by smoothed word counts) and ``score`` (log10 likelihood by the hidden Markov model).

    NULL text is an empty one: a single end. With no training text all tokens are unknown. Equal
    texts get equal scores; columns of these names are replaced; ``text`` is dropped.
    """
    spark = docs.sparkSession
    small_batches(spark)
    counts = stored(word_counts(training), "word-counts")
    end = int(END_HASH.view(np.int64))
    common = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    keys, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    total, kinds, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    symbols = Symbols.of(keys, kinds)
    classes = counts.where(F.col("word") != end).groupBy(F.shiftrightunsigned("word", 64 - symbols.bits).alias("kind")).agg(
        F.sum(F.col("n") + 0.5).alias("n")).toArrow()
    own = min(len(keys), 1 << symbols.bits)
    weight = np.full(symbols.pad, 0.5)  # of a symbol: what its words' smoothed counts add up to, one unknown included
    weight[(1 << symbols.bits) + classes["kind"].to_numpy()] += classes["n"].to_numpy()
    np.subtract.at(weight, (1 << symbols.bits) + (keys[:own] >> np.uint64(64 - symbols.bits)).astype(np.int64), n[:own] + 0.5)
    weight[:own] = n[:own] + 0.5
    table = HashArray(np.append(keys, END_HASH), np.append(n, ends)[:, None])
    shared = spark.sparkContext.broadcast((fit_states(training, symbols, total, states), symbols, table, np.log10(weight),
                                           np.log10(total + 0.5 * (kinds + 1))))
    unseen = float(np.log10(0.5))

    @F.arrow_udf(_SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, symbols_of, table, weight, whole = shared.value
        for texts in batches:
            parts = []
            for _, _, data, at in chunks(texts):
                hashes, bounds, symbols = symbols_of.segments(data, at)
                tokens = np.diff(bounds)
                place, found = table.find(hashes)
                n = np.where(found, table.values[place, 0], 0)
                each = np.log10(n + 0.5)
                flat = symbols[symbols != symbols_of.pad]

                def per_text(x: np.ndarray) -> np.ndarray:
                    return np.diff(np.append(0, np.cumsum(x))[bounds])

                inside = np.where(flat == symbols_of.end, 0.0, each - weight[flat])
                by_model = log_likelihoods(symbols, -(-tokens // SEGMENT), model) / np.log(10)
                rare = ~found
                parts.append((tokens, per_text(n > 0), per_text(each) - tokens * whole,
                              by_model + per_text(inside), per_text(rare), hashes[rare]))
            tokens, known, base, by_model, size, rare = (
                np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 6
            at = np.append(0, np.cumsum(size)).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(by_model, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(rare.view(np.int64), pa.int64()))],
                _SCORED.names)

    rows = stored(docs.withColumn("_s", score(text_bytes())).drop("text")
                  .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    found = (rows.select("_row", F.explode("_s.rare").alias("word")).join(counts, "word")
             .groupBy("_row").agg(F.count("*").alias("_known"),
                                  F.sum(F.log10(F.col("n") + 0.5) - unseen).alias("_more")))
    known, more = F.coalesce("_known", F.lit(0)), F.coalesce("_more", F.lit(0.0))
    return (rows.join(found, "_row", "left")
            .withColumns({"n_tokens": F.col("_s.tokens"), "n_known": F.col("_s.known") + known,
                          "train_tokens": F.lit(total).cast("long"),
                          "base_score": F.col("_s.base") + more, "score": F.col("_s.model") + more})
            .drop("_row", "_s", "_known", "_more"))
