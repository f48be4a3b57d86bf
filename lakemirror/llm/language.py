"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each letter from the three before it. All
models share sorted hash arrays: an n-gram is found once and yields its log probability in every
language. A text gets the language with the lowest cross-entropy per letter; a text whose
cross-entropy is higher than texts of that length and language have is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.llm.text import HashArray, small_batches, text_bytes

ORDER = 4
#: Text without a single letter, or no text.
UNDETERMINED = "und"
_BITS = np.uint64(16)
_OTHER = 1  # letters that no training text has
#: Languages with fewer texts have none to spare for measuring alone.
FEW = 5
#: How far above the usual cross-entropy per letter any text of a language may be.
TOLERANCE = 0.6


@cache
def _letter_ids(alphabet: str) -> np.ndarray:
    """By code point: 0 for anything but a letter, else the letter's place in ``alphabet``; upper
    case counts as lower case."""
    place = {c: i for i, c in enumerate(alphabet, _OTHER + 1)}
    ids = np.zeros(0x110000, np.uint16)
    for code in range(len(ids)):
        if (c := chr(code)).isalpha():
            ids[code] = place.get(c.lower()[0], _OTHER)
    return ids


def _ngrams(texts: list[bytes], alphabet: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of all texts, and the number of n-grams before each text. Other characters
    between letters count as one blank; each text begins after blanks."""
    ids, parts, bounds = _letter_ids(alphabet), [], [0]
    for text in texts:
        codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        x = ids[codes]
        x = np.concatenate([np.zeros(ORDER - 1, np.uint16), x[(x > 0) | np.append(False, x[:-1] > 0)]])
        x = x.astype(np.uint64)
        grams = x[ORDER - 1:].copy()
        for k in range(1, ORDER):
            grams |= x[ORDER - 1 - k:len(x) - k] << (_BITS * np.uint64(k))
        parts.append(grams)
        bounds.append(bounds[-1] + len(grams))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array(bounds)


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the sum of the rows of ``counts`` for each."""
    kinds, at = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(kinds), counts.shape[1]))
    np.add.at(sums, at, counts)
    return kinds, sums


@dataclass
class LanguageModel:
    """Models of all languages, and how texts of each language usually score."""
    languages: list[str]
    alphabet: str
    ngrams: list[HashArray]     # by order: log probability per language
    contexts: list[HashArray]   # by order: log weight of the next lower order per language
    usual: np.ndarray           # cross-entropy per letter: mean, deviation and limit per language

    @classmethod
    def fit(cls, texts: list[bytes], langs: list[str]) -> LanguageModel:
        """Count n-grams in four fifths of each language's texts; measure the usual cross-entropy on
        the rest. Languages with fewer than :data:`FEW` texts learn from all of them and are measured
        by leaving out half of their words at a time. They never claim a text that they predict worse
        than chance; those that hardly predict their own words are left out."""
        letters = {c.lower()[0] for t in texts for c in set(t.decode("utf-8", "replace")) if c.isalpha()}
        alphabet = "".join(sorted(letters))[:60000]
        own: dict[str, list[bytes]] = {}
        for text, lang in zip(texts, langs):
            if any(map(str.isalpha, text.decode("utf-8", "replace"))):
                own.setdefault(lang, []).append(text)
        if not own:
            return cls([], "", [], [], np.zeros((0, 3)))
        usual = {lang: _left_out(lang, own[lang], alphabet) for lang in own if len(own[lang]) < FEW}
        chance = np.log(len(alphabet) + 2)
        vague = {lang for lang, (mean, _) in usual.items() if mean + TOLERANCE >= chance}
        languages = sorted(own.keys() - vague or own)
        kept = [(t, k) for k, lang in enumerate(languages) for i, t in enumerate(own[lang])
                if i % 5 or lang in usual]
        model = cls._count([t for t, _ in kept], [k for _, k in kept], languages, alphabet)
        for k, lang in enumerate(languages):
            model.usual[k] = ((*usual[lang], chance) if lang in usual else
                              (*_usual(*model._entropies(own[lang][::5], k)), np.inf))
        return model

    @classmethod
    def _count(cls, texts: list[bytes], of_text: list[int], languages: list[str], alphabet: str,
               discount: float = 0.75) -> LanguageModel:
        """Models from the n-grams of all texts, given the place of each text's language."""
        model = cls(languages, alphabet, [], [], np.zeros((len(languages), 3)))
        grams, bounds = _ngrams(texts, alphabet)
        of = np.repeat(np.array(of_text, np.int64), np.diff(bounds))
        keys, at = np.unique(grams, return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        np.add.at(counts, (at, of), 1)
        levels = [(keys, counts)]
        for n in range(ORDER - 1, 0, -1):  # lower orders count the different letters before them
            keys, counts = levels[0]
            levels.insert(0, _totals(keys & np.uint64((1 << 16 * n) - 1), counts > 0))
        lower_keys, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / (len(alphabet) + 2))
        for n, (keys, counts) in enumerate(levels, 1):
            before, sums = _totals(keys >> _BITS, counts)
            _, kinds = _totals(keys >> _BITS, counts > 0)
            weight = np.where(sums > 0, discount * kinds / np.maximum(sums, 1), 1.0)
            c = np.searchsorted(before, keys >> _BITS)
            rest = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * (n - 1)) - 1))]
            lower = np.maximum(counts - discount, 0) / np.maximum(sums[c], 1) + weight[c] * rest
            lower_keys = keys
            model.ngrams.append(HashArray(keys, np.log(lower).astype(np.float32)))
            model.contexts.append(HashArray(before, np.log(weight).astype(np.float32)))
        return model

    def _entropies(self, texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter in language ``k`` of each text with letters, and their lengths."""
        sums, lengths = self.log_likelihoods(texts)
        some = lengths > 0
        return -sums[some, k] / lengths[some], lengths[some]

    def _log_probabilities(self, grams: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.full((len(grams), len(self.languages)), -np.log(len(self.alphabet) + 2), np.float32)
        table = self.ngrams[order - 1]
        at, found = table.find(grams)
        out = table.values[at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = grams[missing]
            at, found = self.contexts[order - 1].find(rest >> _BITS)
            weights = np.where(found[:, None], self.contexts[order - 1].values[at], np.float32(0))
            shorter = rest & np.uint64((1 << 16 * (order - 1)) - 1)
            out[missing] = weights + self._log_probabilities(shorter, order - 1)
        return out

    def log_likelihoods(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: log likelihood in each language, and the number of letters and blanks."""
        sums, lengths = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        first = 0
        while first < len(texts):
            end, size = first + 1, len(texts[first])
            while end < len(texts) and size + len(texts[end]) < 1 << 18:
                size += len(texts[end])
                end += 1
            grams, bounds = _ngrams(texts[first:end], self.alphabet)
            lengths[first:end] = np.diff(bounds)
            for low in range(0, len(grams), 1 << 18):
                part = self._log_probabilities(grams[low:low + (1 << 18)], ORDER)
                total = np.concatenate([np.zeros((1, part.shape[1])), np.cumsum(part, 0, dtype=np.float64)])
                total = total[np.clip(bounds - low, 0, len(part))]
                sums[first:end] += np.diff(total, axis=0)
            first = end
        return sums, lengths

    def identify(self, texts: list[bytes], tolerance: float = TOLERANCE, deviations: float = 6.0
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language (index, -1 without letters), posterior probability, and whether rejected. A model without
        languages rejects only texts without letters."""
        if not self.languages:
            empty = np.array([not any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts], bool)
            return np.full(len(texts), -1), np.zeros(len(texts)), empty
        sums, lengths = self.log_likelihoods(texts)
        best = sums.argmax(1)
        score = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        entropy = -sums[np.arange(len(best)), best] / np.maximum(lengths, 1)
        mean, spread, limit = self.usual[best].T
        highest = mean + tolerance + deviations * spread / np.sqrt(np.maximum(lengths, 1))
        rejected = entropy > np.minimum(highest, limit)
        none = lengths == 0
        return np.where(none, -1, best), np.where(none, 0.0, score), rejected | none


def _usual(each: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Mean cross-entropy per letter, and its deviation for a text of one letter."""
    mean = np.average(each, weights=lengths)
    return mean, np.sqrt(np.mean((each - mean) ** 2 * lengths))


def _left_out(lang: str, texts: list[bytes], alphabet: str) -> tuple[float, float]:
    """Usual cross-entropy of one half of the texts' words under a model of the other half. Each word
    counts once: texts that repeat themselves or each other would look too easy."""
    found = list(dict.fromkeys(w for t in texts for w in t.decode("utf-8", "replace").lower().split()
                               if any(map(str.isalpha, w))))
    if len(found) == 1:
        found = list(found[0])
    halves = [" ".join(found[i::2]).encode("utf-8", "replace") for i in (0, 1)]
    parts = [LanguageModel._count([other], [0], [lang], alphabet)._entropies([half], 0)
             for half, other in (halves, halves[::-1])]
    return _usual(*map(np.concatenate, zip(*parts)))


def fit_languages(labelled: DataFrame, texts_per_language: int = 400) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of at most ``texts_per_language`` whole texts per language (of
    equal chance, chosen by a hash of ``doc_id``). Rows without text or language are left out; rows that repeat
    an id and a language count once. Without any labelled text the model has no languages.

    The sample bounds the model's size; it is what is sent to every executor.
    """
    rows = labelled.where("text is not null and lang is not null")
    key = [F.col("doc_id"), F.xxhash64("doc_id", "lang").alias("_order")]
    first = Window.partitionBy("lang").orderBy("_order", "doc_id")
    chosen = (rows.select("lang", *key).withColumn("_rank", F.row_number().over(first))
              .where(F.col("_rank") <= texts_per_language).select("doc_id").distinct())
    sample = (rows.join(F.broadcast(chosen), "doc_id", "left_semi")
              .groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
              .select("lang", F.col("text").cast("binary").alias("text")).toArrow())
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    return LanguageModel.fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected`` for each whole ``text``.

    Text that is NULL, empty or without letters gives ``und``, score 0, rejected; with a model without
    languages every text gives ``und`` and score 0, but only these are rejected. Rejected texts
    else keep their nearest language. Columns of these names are replaced; equal texts get equal
    results; ties go to the first language in sorted order.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double, lang_rejected boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*shared.value.languages, UNDETERMINED])
        for texts in batches:
            best, score, rejected = shared.value.identify(texts.to_pylist())
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(best % len(names))), pa.array(score), pa.array(rejected)],
                ["lang_pred", "score", "lang_rejected"])

    out = docs.withColumn("_lang", predict(text_bytes()))
    return out.withColumns({c: F.col(f"_lang.{c}") for c in ("lang_pred", "score", "lang_rejected")}
                           ).drop("_lang")
