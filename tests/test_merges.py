"""Laws of the stored-state merges and of sync planning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemirror.operators import listings as L
from lakemirror.operators import sync as SY
from lakemirror.operators.inventory_store import InventoryStore, TransferStateStore
from lakemirror.plans import copying
from lakemirror.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir
from tests.support import spark_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_inventory_merge_order_does_not_matter(spark, tmp_path, scale):
    listings = read_table(spark, data_dir(scale), "file_listings")
    once = spark_rows(L.inventory(listings))
    store = InventoryStore(spark, str(tmp_path / "inv"))
    # Newest listings first, in three pieces, one of them merged twice.
    ids = sorted({r[0] for r in listings.select("listing_id").distinct().collect()}, reverse=True)
    cuts = [ids[i::3] for i in range(3)]
    for part in cuts + [cuts[0]]:
        store.merge(listings.where(F.col("listing_id").isin(part)))
    assert spark_rows(store.read()) == once
    assert spark_rows(copying.inventory_upsert(spark, data_dir(scale))) == once


def test_late_event_only_replaces_state_when_later(spark, tmp_path):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    row = lambda eid, start_h, outcome: (eid, 1, 7, "a.bin", 1, outcome, 10 if outcome == "copied" else 0,
                                         t + dt.timedelta(hours=start_h),
                                         t + dt.timedelta(hours=start_h, minutes=1),
                                         t + dt.timedelta(hours=start_h + 5), None)
    store = TransferStateStore(spark, str(tmp_path / "s"))
    store.merge(spark.createDataFrame([row(2, 3, "copied")], SCHEMAS["transfer_events"]))
    store.merge(spark.createDataFrame([row(1, 1, "failed")], SCHEMAS["transfer_events"]))
    (state,) = store.read().collect()
    assert state.last_outcome == "copied" and state.attempts == 2


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_second_plan_after_copying_only_skips(spark, scale):
    root = data_dir(scale)
    jobs = read_table(spark, root, "copy_jobs")
    listings = read_table(spark, root, "file_listings")
    plan = SY.plan_jobs(jobs, listings)
    # Apply the plan to the destination listing: every copied file lands with its size and a
    # later modification time, as a copy does.
    valid = SY.J.valid_copy_jobs(jobs)
    dst = valid.select("job_id", F.col("dst_account").alias("account"),
                       F.col("dst_container").alias("container"),
                       F.col("dst_path").alias("root_path"))
    copied = (plan.where(F.col("action").isin(*SY.COPY_ACTIONS)).join(dst, "job_id")
              .select(F.lit(-1).cast("bigint").alias("listing_id"), "account", "container",
                      "root_path", "rel_path", F.col("source_bytes").alias("size_bytes"),
                      (F.col("source_modified_at") + F.expr("INTERVAL 1 HOUR")).alias("modified_at"),
                      F.col("source_md5").alias("content_md5"),
                      F.lit(dt.datetime(2030, 1, 1)).cast("timestamp").alias("listed_at")))
    current = L.current_files(listings)
    kept = current.join(copied.select("account", "container", "root_path", "rel_path"),
                        ["account", "container", "root_path", "rel_path"], "left_anti")
    after = (kept.withColumn("listing_id", F.lit(-1).cast("bigint"))
             .withColumn("listed_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp"))
             .unionByName(copied.select(*kept.columns)))
    # Locations both read and written by jobs can change between jobs; check jobs whose
    # destination is not another job's source.
    srcs = valid.select(F.col("src_account").alias("a"), F.col("src_container").alias("c"),
                        F.col("src_path").alias("p"))
    independent = valid.join(srcs, (valid.dst_account == srcs.a) & (valid.dst_container == srcs.c)
                             & (valid.dst_path == srcs.p), "left_anti").select("job_id")
    second = SY.plan_jobs(jobs, after).join(independent, "job_id", "left_semi")
    actions = {r[0] for r in second.select("action").distinct().collect()}
    assert actions <= {"skip", "destination_only"}


def brute_force_conflicts(jobs):
    """Every pair of jobs compared directly; fine for a handful of jobs."""
    def overlap(a, b):
        if a[:2] != b[:2]:
            return None
        pa, pb = a[2], b[2]
        if pa == pb:
            return "same"
        if pa == "" or pb.startswith(pa + "/"):
            return "above"
        if pb == "" or pa.startswith(pb + "/"):
            return "below"
        return None
    out = {}
    for j in jobs:
        shared = nested = sources = 0
        for k in jobs:
            if k is j:
                continue
            o = overlap(k["dst"], j["dst"])
            shared += o == "same"
            nested += o in ("above", "below")
            sources += overlap(k["src"], j["dst"]) is not None
        if shared or nested or sources:
            out[j["id"]] = (shared, nested, sources)
    return out


def test_destination_conflicts_match_brute_force(spark):
    from lakemirror.operators.sync import destination_conflicts
    # Job locations made up for the test: shared, nested and crossing trees, one container root.
    specs = [(1, "a/x", "m/x"), (2, "b", "m/x"), (3, "c", "m/x/deep"), (4, "m/x/deep/q", "n"),
             (5, "d", "m"), (6, "e", "z"), (7, "z/in", "y"), (8, "f", ""), (9, "w", "w/sub"),
             (10, "v/sub", "v")]
    rows = [(i, "b", i, "s", "s", "c", "c", src, dst) for i, src, dst in specs]
    got = {r.job_id: (r.shared_destination, r.nested_destinations, r.overlapping_sources)
           for r in destination_conflicts(spark.createDataFrame(rows, SCHEMAS["copy_jobs"]))
           .collect()}
    jobs = [{"id": i, "src": ("s", "c", src), "dst": ("s", "c", dst)} for i, src, dst in specs]
    assert got == brute_force_conflicts(jobs)


def test_store_goes_on_after_it_is_opened_again(spark, tmp_path):
    from lakemirror.operators.inventory_store import _Versioned
    path = str(tmp_path / "store")
    first = _Versioned(spark, path, ("numbers",))
    assert first.current("numbers") is None
    first.write({"numbers": spark.range(3)})
    spark.range(9).write.parquet(f"{path}/v000002-half-written/numbers")
    again = _Versioned(spark, path, ("numbers",))
    assert again.current("numbers").count() == 3
    again.write({"numbers": again.current("numbers").union(spark.range(2))})
    assert _Versioned(spark, path, ("numbers",)).current("numbers").count() == 5


def test_merge_writes_only_what_it_brings(spark, tmp_path, monkeypatch):
    from lakemirror.operators import inventory_store as IS
    monkeypatch.setattr(IS, "MOST_PARTS", 3)
    path = str(tmp_path / "store")
    written = []
    for i in range(5):
        store = IS._Versioned(spark, path, ("numbers",))
        store.add({"numbers": spark.range(10 * i, 10 * i + 10)}, {"numbers": lambda rows: rows})
        written.append(spark.read.parquet(f"{path}/{store.folders[-1]}/numbers").count())
        assert store.current("numbers").distinct().count() == store.current("numbers").count() == 10 * i + 10
    assert written == [10, 10, 10, 40, 10]
