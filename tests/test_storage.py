"""Listing, copying and reading Delta tables on real (local) storage."""

import hashlib
import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from lakemirror.operators import copy as CP
from lakemirror.operators import sync_runner as SR
from lakemirror.sources import delta_dir
from lakemirror.sources.storage import StorageLayout, list_tree
from lakemirror.sources.tables import SCHEMAS

# Awkward names a tree can hold; the contents are made up for the test.
ODD_FILES = {
    "_delta_log/00000000000000000000.json": b'{"commitInfo":{}}\n',
    "_SUCCESS": b"",
    ".hidden": b"dot file",
    "empty.bin": b"",
    "a/b/c/d/e/f/g/h/deep.txt": b"deep",
    "with space/file %41 x.txt": b"spaces and percent",
    "données/été.txt": "non-ascii".encode(),
    "Case.txt": b"upper",
    "case.txt": b"lower",
}


def make_tree(root, files, mtime=None):
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        if mtime is not None:
            os.utime(path, (mtime, mtime))


def test_listing_sees_every_file(spark, tmp_path):
    root = str(tmp_path / "tree")
    make_tree(root, ODD_FILES)
    got = {r.rel_path: r.size_bytes for r in list_tree(spark, root).collect()}
    assert got == {k: len(v) for k, v in ODD_FILES.items()}


def test_listing_missing_root_is_empty(spark, tmp_path):
    assert list_tree(spark, str(tmp_path / "nothing")).count() == 0


def test_sync_copies_changes_only_and_twice_is_a_no_op(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    past = time.time() - 86400
    files = dict(ODD_FILES)
    files.update({f"bulk/{i:03d}.dat": os.urandom(1000 + i) for i in range(40)})
    make_tree(src, files, mtime=past)
    # Destination: one identical file (newer), one truncated copy, one stale copy, one extra.
    make_tree(dst, {"bulk/000.dat": files["bulk/000.dat"]}, mtime=past + 3600)
    make_tree(dst, {"bulk/001.dat": b""}, mtime=past + 3600)
    make_tree(dst, {"bulk/002.dat": b"x" * len(files["bulk/002.dat"])}, mtime=past - 3600)
    make_tree(dst, {"orphan.txt": b"keep me"}, mtime=past)
    res = SR.sync_location(spark, src, dst, str(tmp_path / "results1"))
    plan = {r.rel_path: r.action for r in res.plan.collect()}
    assert plan["bulk/000.dat"] == "skip"
    assert plan["bulk/001.dat"] == "copy_resized"
    assert plan["bulk/002.dat"] == "copy_newer"
    assert plan["orphan.txt"] == "destination_only"
    (summary,) = res.summary.collect()
    assert summary.files_failed == 0 and summary.files_copied == len(files) - 1
    for rel, data in files.items():
        with open(os.path.join(dst, rel), "rb") as f:
            assert hashlib.md5(f.read()).digest() == hashlib.md5(data).digest(), rel
    assert os.path.exists(os.path.join(dst, "orphan.txt"))
    assert not [p for p, _d, fs in os.walk(dst) for f in fs if f.endswith(CP.TEMP_SUFFIX)]
    # Stored results: a second action reads them and copies nothing again.
    assert res.results.count() == summary.files_copied
    again = SR.sync_location(spark, src, dst, str(tmp_path / "results2"))
    (s2,) = again.summary.collect()
    assert s2.files_copied == 0 and s2.files_failed == 0


def test_log_is_copied_after_data_in_version_order(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    files = {f"_delta_log/{v:020d}.json": b"{}\n" for v in range(5)}
    files["_delta_log/_last_checkpoint"] = b"{}"
    files.update({f"part-{i}.parquet": b"p" * 10 for i in range(3)})
    make_tree(src, files)
    res = SR.sync_location(spark, src, dst, str(tmp_path / "r"))
    rows = res.results.collect()
    by_phase = {}
    for r in rows:
        by_phase.setdefault(1 if r.rel_path.startswith("part") else
                            3 if r.rel_path.endswith("_last_checkpoint") else 2, []).append(r)
    data_end = max(r.finished_at for r in by_phase[1])
    log = sorted(by_phase[2], key=lambda r: r.started_at)
    assert [r.rel_path for r in log] == sorted(r.rel_path for r in log)
    assert min(r.started_at for r in log) >= data_end
    assert by_phase[3][0].started_at >= max(r.finished_at for r in log)


def test_batch_stops_at_first_failing_job(spark, tmp_path):
    base = str(tmp_path / "lake")
    layout = StorageLayout(template=base + "/{account}/{container}/{path}")
    for job in ("one", "two", "three"):
        make_tree(os.path.join(base, "src", "c", job), {"f.txt": job.encode()})
    # Job two's destination path is occupied by a file, so writing below it fails.
    os.makedirs(os.path.join(base, "dst", "c"), exist_ok=True)
    with open(os.path.join(base, "dst", "c", "two"), "wb") as f:
        f.write(b"not a folder")
    jobs = spark.createDataFrame(
        [(i + 1, "b", i, "src", "dst", "c", "c", job, None)
         for i, job in enumerate(("one", "two", "three"))], SCHEMAS["copy_jobs"])
    with pytest.raises(SR.SyncFailed) as err:
        SR.sync_jobs(spark, jobs, layout, str(tmp_path / "results"))
    assert [r.job_id for r in err.value.report] == [1, 2]
    assert os.path.exists(os.path.join(base, "dst", "c", "one", "f.txt"))
    assert not os.path.exists(os.path.join(base, "dst", "c", "three"))
    report = SR.sync_jobs(spark, jobs, layout, str(tmp_path / "results-b"), fail_fast=False)
    assert {r.job_id: r.files_failed for r in report.collect()} == {1: 0, 2: 1, 3: 0}


def write_delta_table(spark, root, versions):
    """A Delta-layout folder: Parquet data files written by Spark and a JSON log. ``versions``
    is a list of (operation, [(partition_value, rows)], [removed paths])."""
    os.makedirs(os.path.join(root, "_delta_log"))
    schema = {"type": "struct", "fields": [
        {"name": "id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "region", "type": "string", "nullable": True, "metadata": {}}]}
    paths = []
    for v, (op, adds, removes) in enumerate(versions):
        lines = [{"commitInfo": {"timestamp": 1, "operation": op,
                                 "operationParameters": {"mode": "Append"}}}]
        if v == 0:
            lines += [{"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}},
                      {"metaData": {"id": "x", "schemaString": json.dumps(schema),
                                    "partitionColumns": ["region"], "configuration": {}}}]
        for i, (region, ids) in enumerate(adds):
            folder = "__HIVE_DEFAULT_PARTITION__" if region is None else \
                region.replace("%", "%25").replace(" ", "%20").replace("+", "%2B")
            rel = f"region={folder}/part-{v}-{i}.parquet"
            tmp = os.path.join(root, "_tmp", f"{v}-{i}")
            spark.createDataFrame([(x,) for x in ids], "id long").coalesce(1).write.parquet(tmp)
            (data,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
            # On storage the folder holds the decoded value; the log records it URI-encoded.
            on_disk = "__HIVE_DEFAULT_PARTITION__" if region is None else region
            target = os.path.join(root, f"region={on_disk}", f"part-{v}-{i}.parquet")
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.replace(os.path.join(tmp, data), target)
            lines.append({"add": {"path": rel, "partitionValues": {"region": region},
                                  "size": 1, "modificationTime": 1, "dataChange": True}})
            paths.append(rel)
        for rel in removes:
            lines.append({"remove": {"path": rel, "deletionTimestamp": 1, "dataChange": True}})
        with open(os.path.join(root, "_delta_log", f"{v:020d}.json"), "w") as f:
            f.write("\n".join(json.dumps(x) for x in lines) + "\n")
    return paths


def test_delta_snapshot_from_storage(spark, tmp_path):
    root = str(tmp_path / "table")
    paths = write_delta_table(spark, root, [
        ("WRITE", [("007", [1, 2]), ("a b+c", [3]), (None, [4])], []),
        ("WRITE", [("eu", [5, 6])], []),
        ("DELETE", [], ["region=eu/part-1-0.parquet"]),
    ])
    rows = sorted((r.id, r.region) for r in delta_dir.read_snapshot(spark, root).collect())
    assert rows == [(1, "007"), (2, "007"), (3, "a b+c"), (4, None)]
    hist = delta_dir.read_history(spark, root).orderBy("version").collect()
    assert [h.operation for h in hist] == ["WRITE", "WRITE", "DELETE"]
    assert hist[0].operationParameters == {"mode": "Append"}
    os.remove(os.path.join(root, "_delta_log", f"{1:020d}.json"))
    with pytest.raises(delta_dir.UnreadableTable):
        delta_dir.read_snapshot(spark, root)


def test_sync_then_validate_passes(spark, tmp_path):
    from lakemirror.operators import validate as V
    base = str(tmp_path / "lake")
    layout = StorageLayout(template=base + "/{account}/{container}/{path}")
    src = os.path.join(base, "src", "c", "sales")
    write_delta_table(spark, src, [
        ("WRITE", [("007", [1, 2]), ("a b+c", [3])], []),
        ("WRITE", [("eu", [4, 5, 6])], []),
        ("DELETE", [], ["region=eu/part-1-0.parquet"]),
    ])
    import shutil
    shutil.rmtree(os.path.join(src, "_tmp"))
    dst = os.path.join(base, "dst", "c", "sales")
    res = SR.sync_location(spark, src, dst, str(tmp_path / "results"))
    assert res.summary.first().files_failed == 0
    jobs = spark.createDataFrame(
        [(1, "b", 1, "src", "dst", "c", None, "sales", None, "region")], SCHEMAS["check_jobs"])
    report = V.validate_storage(spark, jobs, layout).collect()
    assert {r.check_name for r in report} == {"total_rows", "rows_per_group", "history"}
    assert all(r.passed for r in report), report
    # Removing the replica's newest commit makes it lag: history and counts now fail.
    os.remove(os.path.join(dst, "_delta_log", f"{2:020d}.json"))
    failed = {r.check_name for r in V.validate_storage(spark, jobs, layout).collect()
              if not r.passed}
    assert failed == {"total_rows", "rows_per_group", "history"}


def write_checkpoint(spark, root, version, log_lines):
    """A Parquet checkpoint at ``version`` holding the live state of ``log_lines``."""
    from lakemirror.operators import delta_log as D
    state = D.parse(log_lines)
    live = D.live_files(log_lines, readable_only=False).collect()
    meta = state.where("a.metaData IS NOT NULL").orderBy(F.desc("version")).first()
    proto = state.where("a.protocol IS NOT NULL").orderBy(F.desc("version")).first()
    rows = [(proto.a.protocol.asDict(), None, None)]
    m = meta.a.metaData
    rows.append((None, {"id": m.id, "schemaString": m.schemaString,
                        "partitionColumns": list(m.partitionColumns), "configuration": {}}, None))
    for f in live:
        rows.append((None, None, {"path": f.path, "partitionValues": dict(f.partition_values),
                                  "size": f.size_bytes, "modificationTime": 1,
                                  "dataChange": False}))
    schema = ("protocol struct<minReaderVersion:int,minWriterVersion:int,"
              "readerFeatures:array<string>,writerFeatures:array<string>>, "
              "metaData struct<id:string,schemaString:string,partitionColumns:array<string>,"
              "configuration:map<string,string>>, "
              "add struct<path:string,partitionValues:map<string,string>,size:bigint,"
              "modificationTime:bigint,dataChange:boolean>")
    tmp = os.path.join(root, "_tmp", "checkpoint")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.replace(os.path.join(tmp, part),
               os.path.join(root, "_delta_log", f"{version:020d}.checkpoint.parquet"))


def test_snapshot_starts_from_a_checkpoint(spark, tmp_path):
    root = str(tmp_path / "table")
    write_delta_table(spark, root, [
        ("WRITE", [("007", [1, 2]), ("a b+c", [3])], []),
        ("WRITE", [("eu", [4, 5])], []),
        ("DELETE", [], ["region=eu/part-1-0.parquet"]),
        ("WRITE", [("apac", [6])], []),
    ])
    before = sorted((r.id, r.region) for r in delta_dir.read_snapshot(spark, root).collect())
    write_checkpoint(spark, root, 2, delta_dir.read_log(spark, root).where("version <= 2"))
    for v in (0, 1):
        os.remove(os.path.join(root, "_delta_log", f"{v:020d}.json"))
    after = sorted((r.id, r.region) for r in delta_dir.read_snapshot(spark, root).collect())
    assert after == before == [(1, "007"), (2, "007"), (3, "a b+c"), (6, "apac")]
    versions = sorted(r.version for r in delta_dir.read_history(spark, root).collect())
    assert versions == [2, 3]
    # Without the checkpoint the same log has a gap and cannot be read.
    os.remove(os.path.join(root, "_delta_log", f"{2:020d}.checkpoint.parquet"))
    with pytest.raises(delta_dir.UnreadableTable):
        delta_dir.read_snapshot(spark, root)


def test_file_vanishing_after_planning_is_a_failed_row(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    make_tree(src, {"keep.txt": b"keep", "gone.txt": b"gone"})
    plan = SR.plan_location(spark, src, dst).checkpoint()
    os.remove(os.path.join(src, "gone.txt"))
    rows = {r.rel_path: r for r in CP.copy_files(plan, src, dst).collect()}
    assert rows["keep.txt"].outcome == "copied"
    assert rows["gone.txt"].outcome == "failed" and rows["gone.txt"].error
    assert not os.path.exists(os.path.join(dst, "gone.txt"))


def test_no_commit_is_copied_after_a_failed_one(spark, tmp_path):
    from lakemirror.operators import copy as CP
    src, dst = tmp_path / "src", tmp_path / "dst"
    for table in ("a", "b"):
        (src / table / "_delta_log").mkdir(parents=True)
        for v in (0, 2):
            (src / table / "_delta_log" / f"{v}.json").write_text("{}")
    (src / "b" / "_delta_log" / "1.json").write_text("{}")  # table a lacks its commit 1
    plan = spark.createDataFrame([(f"{t}/_delta_log/{v}.json", "copy_new", 2, v) for t in "ab" for v in range(3)],
                                 "rel_path string, action string, source_bytes bigint, log_version int")
    done = CP.store_results(CP.copy_files(plan, str(src), str(dst), order_by=["log_version"]), str(tmp_path / "r"))
    got = {r.rel_path.replace("/_delta_log/", ""): r.outcome for r in done.collect()}
    assert got == {"a0.json": "copied", "a1.json": "failed", "a2.json": "not_run",
                   "b0.json": "copied", "b1.json": "copied", "b2.json": "copied"}
    assert not [p for p in dst.rglob("*") if p.name.endswith(".partial")]


def test_missing_source_fails_and_own_leftovers_stay_behind(spark, tmp_path):
    from lakemirror.operators.sync_runner import plan_location
    with pytest.raises(Exception, match="FileNotFoundError"):
        plan_location(spark, str(tmp_path / "absent"), str(tmp_path / "dst")).count()
    deep = tmp_path / "src" / "/".join("abcdefg")
    deep.mkdir(parents=True)
    (deep / "x.partial").write_text("of a user")
    (deep / f"x.{'0' * 32}.partial").write_text("of a copy that broke off")
    plan = plan_location(spark, str(tmp_path / "src"), str(tmp_path / "dst")).collect()
    assert [r.rel_path for r in plan] == ["a/b/c/d/e/f/g/x.partial"]


def test_large_file_is_copied_in_ranges(spark, tmp_path, monkeypatch):
    data = random.Random(1).randbytes(50 * 1000 - 7)
    make_tree(tmp_path / "src", {"big/file 1.bin": data, "other.bin": data[:1001], "small.txt": b"x", "empty": b""})
    monkeypatch.setattr(CP, "RANGE_BYTES", 1000)
    plan = SR.plan_location(spark, str(tmp_path / "src"), str(tmp_path / "dst"))
    done = CP.store_results(CP.copy_files(plan, str(tmp_path / "src"), str(tmp_path / "dst")), str(tmp_path / "r"))
    assert {r.rel_path: (r.outcome, r.bytes_copied) for r in done.collect()} == {
        "big/file 1.bin": ("copied", len(data)), "other.bin": ("copied", 1001), "small.txt": ("copied", 1), "empty": ("copied", 0)}
    files = {p.relative_to(tmp_path / "dst").as_posix(): p.read_bytes() for p in (tmp_path / "dst").rglob("*") if p.is_file()}
    assert files == {"big/file 1.bin": data, "other.bin": data[:1001], "small.txt": b"x", "empty": b""}


def test_file_that_shrank_after_planning_is_a_failed_row(spark, tmp_path):
    make_tree(tmp_path / "src", {"a": b"0123456789"})
    files = spark.createDataFrame([("a", "copy_new", 25), ("gone", "copy_new", 12)], "rel_path string, action string, source_bytes bigint")
    rows = CP.copy_in_ranges(files, str(tmp_path / "src"), str(tmp_path / "dst"), 4).collect()
    assert {r.rel_path: r.outcome for r in rows} == {"a": "failed", "gone": "failed"}
    assert not [p for p in (tmp_path / "dst").rglob("*") if p.is_file()]


def test_equal_rows_of_a_file_are_read_as_one(spark, tmp_path):
    from lakemirror.sources import delta_dir
    root = str(tmp_path / "t")
    write_delta_table(spark, root, [("WRITE", [("eu", [1, 2, 2]), (None, [3])], [])])
    tables = [("a", "c", "t", root)]
    rows = delta_dir.read_rows(spark, delta_dir.read_logs(spark, tables), tables, ["region"])
    assert sorted((r.file_path, r.region, r._copies) for r in rows.collect()) == [
        ("region=__HIVE_DEFAULT_PARTITION__/part-0-1.parquet", None, 1), ("region=eu/part-0-0.parquet", "eu", 3)]
