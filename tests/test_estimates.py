"""Estimates and assignments checked against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from lakemirror.functions import sketch
from lakemirror.plans import copying
from lakemirror.sources.tables import read_table
from tests.conftest import data_dir


def exact_quantile(values, p):
    """Smallest value with at least p of the values at most it."""
    vs = sorted(values)
    k = max(1, math.ceil(p * len(vs)))
    return vs[k - 1]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_file_size_quantiles_within_one_percent(spark, scale):
    root = data_dir(scale)
    got = {(r.account, r.container, r.root_path): r for r in
           copying.file_size_quantiles(spark, root).collect()}
    inv = copying.file_inventory(spark, root).select("account", "container", "root_path",
                                                     "size_bytes").collect()
    per = {}
    for r in inv:
        per.setdefault((r.account, r.container, r.root_path), []).append(r.size_bytes)
    assert set(got) == set(per)
    for key, sizes in per.items():
        row = got[key]
        assert row.files == len(sizes)
        for col, p in (("p50_bytes", 0.5), ("p90_bytes", 0.9), ("p99_bytes", 0.99)):
            want = exact_quantile(sizes, p)
            assert abs(getattr(row, col) - want) <= 0.01 * want + 1e-9, (key, col)


def test_sketch_handles_zeros_and_a_dominant_group(spark):
    # One group holds most values, another holds only zeros; values are made up for the test.
    data = [("hot", float(v)) for v in range(1, 5001)] + [("zero", 0.0)] * 7 + [("one", 3.0)]
    df = spark.createDataFrame(data, "g string, x double")
    got = {r.g: r for r in sketch.quantiles(df, ["g"], "x", {"p50": 0.5, "p99": 0.99}).collect()}
    assert got["zero"].p50 == 0.0 and got["zero"].n == 7
    assert abs(got["hot"].p50 - 2500) <= 25 and abs(got["hot"].p99 - 4950) <= 49.5
    assert abs(got["one"].p99 - 3.0) <= 0.03


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_paths_within_two_percent(spark, scale):
    root = data_dir(scale)
    got = {(r.account, r.container, r.root_path): r for r in
           copying.approx_distinct_paths(spark, root).collect()}
    exact = (read_table(spark, root, "file_listings")
             .groupBy("account", "container", "root_path")
             .agg(F.countDistinct("rel_path").alias("n"), F.countDistinct("listing_id").alias("l"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.account, r.container, r.root_path)]
        assert abs(g.approx_files - r.n) <= 0.02 * r.n
        assert g.listings == r.l


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_task_packing_laws(spark, scale):
    root = data_dir(scale)
    packed = copying.copy_task_packing(spark, root).collect()
    pending = (copying.sync_plan(spark, root)
               .where(F.col("action").isin("copy_new", "copy_newer", "copy_resized"))
               .select("job_id", "rel_path", "source_bytes").collect())
    assert sorted((r.job_id, r.rel_path) for r in packed) == sorted(
        (r.job_id, r.rel_path) for r in pending)
    loads, total, largest = {}, {}, {}
    for r in packed:
        assert 0 <= r.task < 64
        b = r.source_bytes or 0
        loads[(r.job_id, r.task)] = loads.get((r.job_id, r.task), 0) + b
        total[r.job_id] = total.get(r.job_id, 0) + b
        largest[r.job_id] = max(largest.get(r.job_id, 0), b)
    for (job, _task), load in loads.items():
        assert load <= total[job] / 64 + largest[job]


def test_task_packing_splits_one_huge_job(spark):
    from lakemirror.operators.packing import pack
    # A single job with many files of varied sizes; sizes are made up for the test.
    rows = [(1, f"f{i:05d}", (i * 7919) % 10007 + 1) for i in range(20000)]
    df = spark.createDataFrame(rows, "job_id long, rel_path string, source_bytes long")
    out = pack(df, tasks=64, rows_per_chunk=1000).collect()
    total = sum(r[2] for r in rows)
    largest = max(r[2] for r in rows)
    loads = {}
    for r in out:
        loads[r.task] = loads.get(r.task, 0) + r.source_bytes
    assert len(out) == len(rows)
    assert max(loads.values()) <= total / 64 + largest
    assert len(loads) == 64
