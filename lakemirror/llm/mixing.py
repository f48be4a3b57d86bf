"""Interleave documents of several sources to target weights.

Each source's documents form blocks. As in proportionate-fair scheduling, a source's i-th block has
a release time and a deadline that follow from its target weight, and the released block with the
earliest deadline comes next. At any point each source is then less than one block away from its
exact share. Weights are rounded to shares of a fixed period, so the order of one period, worked out
once, gives every block its place.

Sources too small for a slot of their own share the slots of one lane, in which their documents are
interleaved one by one. So there may be any number of sources, and none gets more than its weight.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.llm.text import stored

#: The lanes of small sources and of those without a weight; other lanes are "=" and a source.
SMALL, UNWEIGHTED = "small", "unweighted"
#: Documents of a source that are ranked together; a large source is ranked in many such parts.
PART = 20_000


def shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole numbers of slots per source that add up to ``period``; at least one each."""
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * period) for s, w in weights.items()}
    out = {s: int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (out[s] - exact[s], s))
    for i in range(period - sum(out.values())):
        out[by_rest[i % len(by_rest)]] += 1
    while sum(out.values()) > period:
        out[max(out, key=lambda s: (out[s], s))] -= 1
    return out


def schedule(slots: dict[str, int]) -> dict[str, list[int]]:
    """For each source the slots of its blocks within one period, earliest deadline first."""
    period = sum(slots.values())
    later = [(0, -(-period // n), s, 1) for s, n in slots.items()]  # release, deadline, source, block
    later.sort(reverse=True)
    ready: list[tuple[int, str, int]] = []
    out: dict[str, list[int]] = {s: [] for s in slots}
    waiting: dict[int, list] = {}
    for release, deadline, s, i in later:
        waiting.setdefault(release, []).append((deadline, s, i))
    for now in range(period):
        for job in waiting.pop(now, ()):
            heappush(ready, job)
        _, s, i = heappop(ready)
        out[s].append(now)
        if i < slots[s]:
            release, deadline = i * period // slots[s], -(-(i + 1) * period // slots[s])
            if release <= now + 1:
                release = now + 1
            waiting.setdefault(release, []).append((deadline, s, i + 1))
    return out


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 32,
                period: int = 10_000, flatten: float = 0.7) -> DataFrame:
    """Add ``position``, each row's place in the mix, and ``in_mix``: whether it comes before the
    first source runs out of full blocks; up to there the weights hold.

    No row is left out: sources keep their slots after that point, and empty slots are skipped.
    Without ``weights``, a source of n documents weighs ``n ** flatten``, which favours small ones.
    Sources without a weight get none of the period's slots and follow after all others, mixed. NULL is a
    source of its own (``""`` in ``weights``). Within a source the order is a random one by hash of
    ``doc_id``; repeated rows stay apart. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    source = F.coalesce("source", F.lit(""))
    sizes = docs.groupBy(source.alias("_source")).agg(F.count("*").alias("_size"))
    if weights is None:
        sizes = sizes.withColumn("_rate", F.pow("_size", F.lit(flatten)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "_source string, _rate double")
        sizes = sizes.join(given, "_source", "left").withColumn("_rate", F.greatest("_rate", F.lit(0.0)))
    sizes = stored(sizes.fillna(0.0, "_rate").withColumn(
        "_phase", F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) / (1 << 20)), "source-sizes")
    total, n_rows = sizes.agg(F.sum("_rate"), F.sum("_size")).first()
    least = (total or 0.0) / period
    large = {r["_source"]: r for r in sizes.where((F.col("_rate") > 0) & (F.col("_rate") >= least)).collect()}
    rest = sizes.where((F.col("_rate") > 0) & (F.col("_rate") < least)).agg(F.sum("_rate")).first()[0] or 0.0
    for s in sorted(large, key=lambda s: (large[s]["_rate"], s)) if rest else ():
        if rest >= least:
            break
        rest += large.pop(s)["_rate"]  # so that the small ones' lane fills a slot

    names = spark.createDataFrame([(s,) for s in large], "_source string")
    others = sizes.join(F.broadcast(names), "_source", "left_anti")
    lanes = {f"={s}": r["_rate"] for s, r in large.items()} | ({SMALL: rest} if rest else {})
    slots = schedule(shares(lanes, period)) if lanes else {}
    full = {f"={s}": r["_size"] // block for s, r in large.items()}  # blocks until a source runs out
    blocks = dict(full)
    if rest:
        small = others.where("_rate > 0")
        until = small.agg(F.min(F.col("_size") / F.col("_rate"))).first()[0]
        so_far, size = small.agg(F.sum(F.ceil(F.col("_rate") * until - F.col("_phase"))), F.sum("_size")).first()
        full[SMALL], blocks[SMALL] = int(so_far) // block, size // block
    horizon = min((n // len(slots[s]) * period + slots[s][n % len(slots[s])] for s, n in full.items()),
                  default=0)
    last = 1 + max((n // len(slots[s]) + 1) * period for s, n in blocks.items()) if blocks else 0

    rows = docs.withColumns({"_source": source, "_order": F.xxhash64("doc_id")}).withColumn(
        "_part", F.pmod("_order", F.lit(1 + (n_rows or 0) // PART)))
    placed = _ranked(rows.join(F.broadcast(names), "_source", "left_semi"), ["_source"], ["_order", "doc_id"])
    placed = placed.withColumn("_lane", F.concat(F.lit("="), "_source"))
    if not others.isEmpty():
        placed = placed.unionByName(_interleaved(rows.join(F.broadcast(names), "_source", "left_anti"), others, rest))
    plan = spark.createDataFrame([*slots.items(), (UNWEIGHTED, [])], "_lane string, _slots array<int>")
    number = F.expr(f"_rank div {block}")
    slot = F.when(F.size("_slots") == 0, last + number).otherwise(
        F.floor(number / F.size("_slots")) * period
        + F.get("_slots", (number % F.greatest(F.size("_slots"), F.lit(1))).cast("int")))
    return (placed.join(F.broadcast(plan), "_lane").withColumn("_slot", slot.cast("long"))
            .withColumn("position", F.col("_slot") * block + F.col("_rank") % block)
            .withColumn("in_mix", F.col("_slot") < horizon)
            .drop("_source", "_order", "_part", "_lane", "_slots", "_rank", "_slot"))


def _ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``_rank``, each row's place from 0 in its group, by ``_part`` and then ``order``."""
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(*group, "_part").agg(F.count("*").alias("_n"))
             .select(*group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    return (rows.withColumn("_rank", rank).join(sizes, [*group, "_part"])
            .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_before"))


def _interleaved(rows: DataFrame, sources: DataFrame, rate: float) -> DataFrame:
    """Rank the rows of many sources together. Each source's rows come at even times, as often as its
    weight says; those of sources without a weight as often as there are rows."""
    free = F.col("_rate") == 0
    n_free = sources.where(free).agg(F.sum("_size")).first()[0] or 0
    speeds = sources.select("_source", "_phase", F.when(free, F.col("_size")).otherwise(F.col("_rate")).alias("_speed"),
                            F.when(free, UNWEIGHTED).otherwise(SMALL).alias("_lane"))
    whole = F.when(F.col("_lane") == SMALL, rate).otherwise(float(n_free))
    timed = (_ranked(rows, ["_source"], ["_order", "doc_id"]).join(speeds, "_source")
             .withColumn("_time", (F.col("_rank") + F.col("_phase")) / F.col("_speed"))
             .withColumn("_part", F.floor(F.col("_time") * whole / PART)))
    return _ranked(timed, ["_lane"], ["_time", "_source", "_order", "doc_id"]).drop("_phase", "_speed", "_time")
