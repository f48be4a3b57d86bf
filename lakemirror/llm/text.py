"""Words of whole texts, split and hashed a batch at a time.

Texts travel to Python as UTF-8 bytes (``F.col("text").cast("binary")``), so that a batch of them is
one byte array plus offsets. Word boundaries and 64-bit word hashes then come from a few passes
over that array instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.session import fresh_work_dir

#: Texts are handled in chunks of about this many bytes; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: Longest stretch hashed with one table of powers; stretches end between words.
_STRETCH = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are runs of anything but white space (blank, tab to carriage return).
SPACED = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back: later steps neither
    repeat its work nor depend on executors that may be lost."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Whole texts are long rows. Python gets them in batches of a thousand (a session setting), so
    that a worker holds megabytes of them, not tens or hundreds."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def split_bytes(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow binary array and the offsets of its values, without copying."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    wide = pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type)
    _, offsets, data = arr.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[arr.offset:arr.offset + len(arr) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at.astype(np.int64)


def chunks(arr: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, end, bytes, offsets`` for runs of values of about ``size`` bytes together."""
    if not len(arr):
        return
    data, at = split_bytes(arr)
    first = 0
    while first < len(arr):
        end = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class HashArray:
    """Values by 64-bit key: keys hashed, sorted, and entered through their leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        bits = max(1, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], np.zeros_like(values[:1], shape=(1, values.shape[1])), 0)
        self.first = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.steps = int(np.diff(np.append(self.first, len(keys))).max(initial=0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values``, and which keys are there."""
        hashes = mix(keys)
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        for _ in range(self.steps):
            at += self.hashes[at] < hashes
        return at, (self.hashes[at] == hashes) & (at < len(self.hashes) - 1)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUE = _BYTE_VALUE[_LOWER]
_BASE = 0x5851F42D4C957F2D


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, up to 2**bits of them."""
    def of(base: int) -> np.ndarray:
        out = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            step = np.uint64(pow(base, 1 << k, 1 << 64))
            np.multiply(out[:1 << k], step, out=out[1 << k:2 << k])
        return out
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of a chunk of texts: hash, byte range, and the number of words before each text."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def word_ranges(data: np.ndarray, at: np.ndarray, kind: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; a word never runs over into the next text."""
    inside = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, at: np.ndarray, kind: np.ndarray) -> Words:
    """Split texts into words of a kind (:data:`SPACED`, :data:`ALNUM`); hashes ignore the case
    of A-Z and nothing else."""
    starts, ends = word_ranges(data, at, kind)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _STRETCH, "right")))
        length = int(ends[j - 1] - low)
        up, down = _powers(max(16, (length - 1).bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[low:low + length]] * up[:length], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return Words(hashes, starts, ends, np.searchsorted(starts, at))
