"""Find passages of benchmark questions and answers in training documents.

Every run of ``window`` words of a benchmark item (or all of a shorter item) is a pattern. One
Aho-Corasick automaton holds all patterns; each document is normalised and scanned once, whatever
the number of patterns, and matches are mapped back to positions in the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.text import ALNUM, small_batches, stored, text_bytes, word_ranges

WINDOW = 10
#: About as many bytes of benchmark text are searched for at once; a larger benchmark takes several rounds.
ROUND_BYTES = 64 << 20

_NORMAL = bytes((b + 32 if 65 <= b <= 90 else b) if ALNUM[b] else 32 for b in range(256))
RESULT = ("struct<n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
          "spans array<struct<first: int, end: int>>, runs array<int>, items array<string>>")


def normal_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters; A-Z in lower case."""
    return text.translate(_NORMAL).split()


@cache
def _automaton(items: tuple[tuple[str | None, bytes], ...], window: int) -> ahocorasick.Automaton:
    """Patterns with their number of words and the items that hold them."""
    found: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            found.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, (size, owners) in found.items():
        automaton.add_word(f" {pattern.decode('latin-1')} ", (size, frozenset(owners)))
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton, before: Sequence[int] = (), known: Sequence[str | None] = ()
         ) -> tuple[int, int, list[str | None], list[tuple], list[int]]:
    """Words, words hit, items found (sorted), spans of hit words in characters of ``text``, and each
    run of hit words as its first one and the one after it. ``before`` and ``known`` are runs and items of an earlier round, which are added to."""
    words = normal_words(text)
    # Latin-1 gives one character per byte, so that positions stay byte positions.
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line)) if len(automaton) else []
    if not matches and not before:
        return len(words), 0, [], [], []
    ends = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)[1:]
    change = np.zeros(len(words) + 1, np.int64)
    items = set(known)
    np.add.at(change, np.array(before[::2], np.int64), 1)
    np.add.at(change, np.array(before[1::2], np.int64), -1)
    for at, (size, owners) in matches:
        last = int(np.searchsorted(ends, at))
        change[last + 1 - size] += 1
        change[last + 1] -= 1
        items |= owners
    hit = np.append(np.cumsum(change[:-1]) > 0, False)
    data = np.frombuffer(text, np.uint8)
    starts, stops = word_ranges(data, np.array([0, len(data)]), ALNUM)
    edges = np.flatnonzero(np.diff(np.append(0, hit.astype(np.int8)))).reshape(-1, 2)
    place = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # characters before each byte
    spans = [(int(place[starts[a]]), int(place[stops[b - 1]])) for a, b in edges]
    return len(words), int(hit.sum()), sorted(items, key=lambda x: (x is None, x)), spans, edges.ravel().tolist()


def _searcher(patterns: Broadcast, window: int) -> Callable[..., Column]:
    """Searches texts for some items, given what earlier rounds found in them."""
    @F.arrow_udf(RESULT)
    def search(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _automaton(patterns.value, window)
        for texts, runs, items in batches:
            rows = []
            for text, before, known in zip(texts, runs.to_pylist(), items.to_pylist()):
                n, hit, found, spans, after = scan(text.as_py(), automaton, before, known)
                named = [x for x in found if x is not None]
                rows.append({"n_words": n, "n_hit": hit, "n_items": len(found),
                             "items_sha256": sha256(",".join(named).encode()).hexdigest(),
                             "spans": [{"first": a, "end": b} for a, b in spans], "runs": after, "items": found})
            yield pa.array(rows, _TYPE)
    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document ``n_words``, ``n_hit`` (words inside a benchmark passage), ``n_items``
    and ``items_sha256`` (the items found: ids as sorted strings, comma-joined, hashed), ``spans``
    (character ranges of hit passages) and ``contaminated``.

    NULL or empty text has no words and no hits; an item without words matches nothing. Items without id are
    found and counted as one, but not listed. Repeated items and documents change nothing. Each executor holds
    about :data:`ROUND_BYTES` of the benchmark; what a larger one finds in several rounds is put together.
    Columns of these names are replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes().alias("text")).distinct()
    rounds = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ROUND_BYTES
    for i in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i).collect()
        search = _searcher(spark.sparkContext.broadcast(tuple(sorted(
            ((r[0], bytes(r[1])) for r in part), key=lambda r: (r[0] is None, r)))), window)
        earlier = (F.col("_found.runs"), F.col("_found.items")) if i else (
            F.array().cast("array<int>"), F.array().cast("array<string>"))
        docs = docs.withColumn("_found", search(text_bytes(), *earlier))
        if i < rounds - 1:
            docs = stored(docs, "benchmark-round")  # so that no worker holds two parts

    names = ("n_words", "n_hit", "n_items", "items_sha256", "spans")
    return (docs.withColumns({c: F.col(f"_found.{c}") for c in names})
            .withColumn("contaminated", F.col("n_hit") > 0).drop("_found"))


_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                   ("items_sha256", pa.string()),
                   ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                   ("runs", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
