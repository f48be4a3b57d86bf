"""Near-duplicate documents by MinHash over word shingles.

Signatures are circulant: one permutation scatters the shingles, a second one, shifted by one place
more for each coordinate, orders them, and the first shingle in each order is a coordinate. Bands of
coordinates are buckets of candidates; every link is confirmed on the full shingle sets.

Groups of any size take work in proportion to their size:

* Documents with equal shingle sets count as one from the start.
* In each bucket all members are compared with its most central one, which links a whole group of
  copies of one text at once; what stays apart is compared with members chosen at random.
* Pairs that still share a bucket but no component are found exactly, with a prefix filter: two sets
  that overlap enough share one of their rarest shingles. Passages that many documents quote are
  common, so they bring no pairs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemirror.llm.components import connected_components
from lakemirror.llm.text import SPACED, chunks, mix, small_batches, stored, text_bytes, words

SHINGLE = 5
#: Documents are linked where 100 * common shingles >= SIMILARITY * all shingles.
SIMILARITY = 75
#: A pair at the threshold shares no bucket with a chance of (1 - 0.75 ** ROWS) ** BANDS = 5e-6.
BANDS, ROWS = 32, 4
#: Cells in which shingles are counted to order them by rarity; any order gives right results.
RARITY_BITS = 18

_PLACES = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 for i in range(SHINGLE)], np.uint64)


def shingle_sets(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle are one together."""
    w = words(data, at, SPACED)
    n = max(0, len(w.hashes) - SHINGLE + 1)
    rows = np.zeros(n, np.uint64)
    for i, place in enumerate(_PLACES):
        rows += (w.hashes[i:i + n] ^ place) * place
    rows = mix(rows)
    out = []
    for a, b in zip(w.bounds, w.bounds[1:]):
        if b - a >= SHINGLE or a == b:
            out.append(np.unique(rows[a:max(a, b - SHINGLE + 1)]))
        else:
            out.append(mix(((w.hashes[a:b] ^ _PLACES[:b - a]) * _PLACES[:b - a]).sum(keepdims=True)
                           + np.uint64(b - a)))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Circulant MinHash coordinates, one row per set; no set may be empty."""
    first = np.append(0, np.cumsum([len(s) for s in sets]))[:-1]
    scattered = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for k in range(out.shape[1]):
        x = scattered + np.uint32(k)  # the circular shift
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            x ^= x >> np.uint32(shift)
            x *= np.uint32(factor)
        x ^= x >> np.uint32(16)
        out[:, k] = np.minimum.reduceat(x, first)
    return out


_SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()),
                        T.StructField("buckets", T.ArrayType(T.LongType()))])


@F.arrow_udf(_SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Of each text: size of its shingle set, a 128-bit digest of the set, and its buckets."""
    sizes, ids, buckets, lengths = [], [], [], []
    for _, _, data, at in chunks(texts, 1 << 19):
        sets = shingle_sets(data, at)
        sizes += [len(s) for s in sets]
        ids += [np.array([s.sum(), mix(s + np.uint64(len(s))).sum()], np.uint64).tobytes() if len(s) else None
                for s in sets]
        lengths += [BANDS if len(s) else 0 for s in sets]
        if full := [s for s in sets if len(s)]:
            rows = signatures(full).astype(np.uint64).reshape(-1, ROWS)
            keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), len(full))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
            buckets.append(keys)
    at = np.append(0, np.cumsum(lengths)).astype(np.int32)
    values = np.concatenate(buckets) if buckets else np.zeros(0, np.uint64)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
         pa.ListArray.from_arrays(pa.array(at), pa.array(values.view(np.int64), pa.int64()))], _SKETCH.names)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, at in chunks(texts):
        yield from shingle_sets(data, at)


@F.arrow_udf(T.BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets overlap enough. Runs of one left text split it once."""
    out, last, kept = [], None, None
    for a, (b, theirs) in zip(left, zip(right, _sets(right))):
        a = a.as_py()
        if a != last:
            last, kept = a, next(_sets(pa.array([a], pa.binary())))
        common = len(np.intersect1d(kept, theirs, assume_unique=True))
        out.append(100 * common >= SIMILARITY * (len(kept) + len(theirs) - common))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets that are similar."""
    a, b = (texts.select(F.col("set_id").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab")
    return pairs.join(b, "b").join(a, "a").where(similar("a_text", "b_text")).select("a", "b")


def _rarity(texts: DataFrame) -> np.ndarray:
    """How often shingles of each cell occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for s in _sets(batch.column(0)):
                total += 0 if not len(s) else np.bincount(
                    (s >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "n": total[used]})

    cells = texts.select("text").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RARITY_BITS, np.int64)
    out[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return out


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """``set_id, size, left, shingle``: of each set its rarest shingles, as many as guarantee that two
    similar sets share one; ``left`` counts the set's shingles from this one on."""
    shared = texts.sparkSession.sparkContext.broadcast(_rarity(texts))

    def prefix(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for s in _sets(batch):
                often = shared.value[(s >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]
                needed = -(-SIMILARITY * len(s) // 100)
                rows.append(s[np.lexsort((s, often))][:len(s) - needed + 1].view(np.int64))
            yield pa.array(rows, pa.list_(pa.int64()))

    rare = F.arrow_udf(prefix, T.ArrayType(T.LongType()))
    return texts.select("set_id", "size", F.posexplode(rare("text")).alias("at", "shingle")).select(
        "set_id", "size", (F.col("size") - F.col("at")).alias("left"), "shingle")


def _exact_rest(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b`` among ``members`` (``set_id, component``) of different components.

    Per shingle, the sets of its largest component are compared with all others, but not with each
    other; so a large group of copies costs no more than its size times the few sets beside it.
    """
    rows = stored(_rare_shingles(texts.join(members, "set_id", "left_semi")).join(members, "set_id"), "rare-shingles")
    parts = rows.groupBy("shingle", "component").count()
    main = parts.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    rows = rows.join(main, "shingle")
    beside = rows.where("component <> main").select(
        "shingle", F.col("set_id").alias("b"), F.col("size").alias("b_size"), F.col("left").alias("b_left"),
        F.col("component").alias("b_part"))
    # The first shingle that two similar sets share has enough others after it in both.
    close = F.least("left", "b_left") * (100 + SIMILARITY) >= (F.col("size") + F.col("b_size")) * SIMILARITY
    once = (F.col("component") == F.col("main")) | (F.col("set_id") < F.col("b"))
    return (rows.join(beside, "shingle").where((F.col("component") != F.col("b_part")) & close & once)
            .select(F.col("set_id").alias("a"), "b").distinct())


RESULTS = ("n_shingles", "component_id", "kept", "row_key", "group_key")


def find_near_duplicates(docs: DataFrame, random_rounds: int = 1) -> DataFrame:
    """Add to each row of ``doc_id`` and ``text``: ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, itself included) and ``kept`` (whether it has that id).

    Words are split at white space, A-Z in lower case. NULL, empty and blank texts have no shingles
    and are linked with nothing. Repeated rows are copies of each other; where they repeat the
    smallest id too, all of them are kept. ``row_key`` is a hash of id and text; ``group_key`` is the
    same for linked rows only, whatever their ids, and NULL without shingles. Columns of these names are
    replaced; ``text`` is dropped.
    """
    small_batches(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("doc_id", "text", *RESULTS)]
    docs = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *own).alias("_own"))
    rows = stored(docs.withColumn("_s", sketch(text_bytes()))
                  .withColumn("_doc", F.xxhash64("doc_id", "text")).drop("text"), "sketches")
    full = rows.where("_s.n_shingles > 0")
    # One row for each different set, with a document that has it.
    sets = stored(full.groupBy(F.col("_s.set_id").alias("set_id")).agg(
        F.min("_doc").alias("_doc"), F.first("_s.n_shingles").alias("size"),
        F.first("_s.buckets").alias("buckets")), "shingle-sets")
    spread = sets.select("set_id", F.explode("buckets").alias("bucket"))
    crowded = spread.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = spread.join(crowded, "bucket")
    # A set's weight is how many others share its buckets: largest at the centre of a group.
    weight = members.groupBy("set_id").agg(F.sum("crowd").alias("weight"))
    members = stored(members.drop("crowd").join(weight, "set_id"), "bucket-members")
    wanted = weight.join(sets, "set_id").select("set_id", "size", "_doc")
    texts = stored(
        docs.select(text_bytes().alias("text"), F.xxhash64("doc_id", "text").alias("_doc")).join(wanted, "_doc")
        .select("set_id", "size", "text").dropDuplicates(["set_id"]), "candidate-texts")
    return _linked(rows, members, texts, random_rounds).select(
        "doc_id", *(F.col("_own")[c].alias(c) for c in own), *RESULTS)


def _linked(rows: DataFrame, members: DataFrame, texts: DataFrame, random_rounds: int) -> DataFrame:
    """Find the links among bucket members and label the rows with their components."""
    links = None
    parts = members.select("set_id").distinct().withColumn("component", F.col("set_id"))
    for k in range(random_rounds + 2):
        if k:
            links = stored(links, "similar-pairs")
            found = connected_components(links)
            parts = members.select("set_id").distinct().join(
                found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
                "set_id", F.coalesce("component", "set_id").alias("component"))
        placed = members.join(parts, "set_id")
        apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        apart = apart.where("low <> high").select("bucket")
        still = stored(placed.join(apart, "bucket"), "apart")
        if k <= random_rounds:
            rank = F.struct("weight", "set_id") if not k else F.struct(F.xxhash64("set_id", F.lit(k)), "set_id")
            heads = still.groupBy("bucket").agg(F.max_by(F.struct("set_id", "component"), rank).alias("head"))
            pairs = (still.join(heads, "bucket").where("component <> head.component")
                     .select(F.col("head.set_id").alias("a"), F.col("set_id").alias("b")).distinct())
        else:
            pairs = _exact_rest(still.select("set_id", "component").distinct(), texts)
        new = _confirmed(pairs, texts)
        links = new if links is None else links.union(new)
    found = connected_components(links).withColumnRenamed("node", "set_id")
    rows = rows.withColumn("set_id", F.col("_s.set_id")).join(found, "set_id", "left").withColumn(
        "_part", F.coalesce("component", "set_id"))
    lowest = rows.where("_part is not null").groupBy("_part").agg(F.min("doc_id").alias("_low"))
    return (rows.join(lowest, "_part", "left")
            .withColumn("n_shingles", F.col("_s.n_shingles"))
            .withColumn("component_id", F.coalesce("_low", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .withColumns({"row_key": F.col("_doc"), "group_key": F.col("_part")})
            .drop("_doc", "_s", "_part", "_low", "set_id", "component"))
