"""Verdicts of the three checks on hand-made table copies, in both modes."""

import pytest
from pyspark.sql import functions as F

from lakemirror.operators import compare as C
from lakemirror.operators import validate as V
from tests.builders import Lake, commit_info, protocol, simple_table

SRC, DST = "stlakesrc01", "stlakedst01"

# (name, source values, destination values, total passes, group passes, compat group passes)
GROUP_CASES = [
    ("identical", ["a", "a", "b"], ["a", "a", "b"], True, True, True),
    ("row_moved", ["a", "a", "b"], ["a", "b", "b"], True, False, False),
    ("group_lost", ["a", "b"], ["a"], False, False, False),
    ("group_added", ["a"], ["a", "b"], False, False, True),
    ("null_key", ["a", None], ["a", None], True, True, False),
    ("both_empty", None, None, True, True, True),
    ("empty_source", None, ["a"], False, False, True),
    ("value_changed", [{"status": "a", "reading": 1.0}], [{"status": "a", "reading": 2.0}],
     True, True, True),
]


def group_lake():
    lake = Lake()
    for i, (name, s, d, *_rest) in enumerate(GROUP_CASES, start=1):
        simple_table(lake, SRC, f"t/{name}", s)
        simple_table(lake, DST, f"t/{name}", d)
        lake.check(i, f"t/{name}", None)
    return lake


def verdicts(report):
    return {(r.job_id, r.check_name): (r.passed, r.discrepancies) for r in report.collect()}


@pytest.mark.parametrize("compat", [False, True])
def test_group_and_total_checks(spark, compat):
    jobs, log, rows = group_lake().frames(spark)
    got = verdicts(V.validate_batch(jobs, log, rows, compat=compat))
    for i, (name, _s, _d, total_ok, group_ok, compat_ok) in enumerate(GROUP_CASES, start=1):
        assert got[(i, "total_rows")][0] is total_ok, name
        assert got[(i, "rows_per_group")][0] is (compat_ok if compat else group_ok), name
        assert got[(i, "history")][0] is True, name


def test_mismatch_rows_and_statuses(spark):
    jobs, log, rows = group_lake().frames(spark)
    mism = C.mismatches(C.group_comparison(jobs, log, rows))
    got = {(r.job_id, r.group_value): (r.source_count, r.destination_count, r.status)
           for r in mism.collect()}
    assert got == {
        (2, "a"): (2, 1, "count_differs"), (2, "b"): (1, 2, "count_differs"),
        (3, "b"): (1, None, "missing_in_destination"),
        (4, "b"): (None, 1, "missing_in_source"),
        (7, "a"): (None, 1, "missing_in_source"),
    }
    compat = C.mismatches(C.group_comparison(jobs, log, rows, compat=True), compat=True)
    got = {(r.job_id, r.group_value): (r.source_count, r.destination_count, r.status)
           for r in compat.collect()}
    assert got == {
        (2, "a"): (2, 1, "count_differs"), (2, "b"): (1, 2, "count_differs"),
        (3, "b"): (1, None, "missing_in_destination"),
        (5, None): (1, None, "missing_in_destination"),
    }


PARAMS = {"mode": "Append", "partitionBy": "[]"}
METRICS = {"numOutputRows": "1", "numFiles": "1"}

# (name, destination commit info, default passes, compat passes)
HISTORY_CASES = [
    ("only_time", commit_info(params=PARAMS, metrics=METRICS), True, True),
    ("metric_changed", commit_info(params=PARAMS, metrics={"numOutputRows": "2", "numFiles": "1"}),
     False, False),
    ("parameter_changed", commit_info(params={"mode": "Overwrite", "partitionBy": "[]"},
                                      metrics=METRICS), False, False),
    ("extra_changed", commit_info(params=PARAMS, metrics=METRICS, isBlindAppend=False),
     False, False),
    ("reordered_map", commit_info(params={"partitionBy": "[]", "mode": "Append"}, metrics=METRICS),
     True, False),
    ("empty_map_for_null", commit_info(params=PARAMS, metrics={}), False, False),
]


def history_lake():
    lake = Lake()
    src_info = commit_info(params=PARAMS, metrics=METRICS)
    for i, (name, dst_info, *_rest) in enumerate(HISTORY_CASES, start=1):
        simple_table(lake, SRC, f"h/{name}", ["a"], info=src_info)
        lake.table(DST, "c", f"h/{name}", [[dst_info, protocol()]], time_shift=5)
        lake.store(DST, "c", f"h/{name}", "part-0.parquet", ["a"])
        lake.check(i, f"h/{name}", None)
    # A commit missing from the destination, and one extra destination commit.
    v1 = [commit_info("OPTIMIZE", params={}, metrics={})]
    simple_table(lake, SRC, "h/missing", ["a"], info=src_info, extra_versions=[v1])
    simple_table(lake, DST, "h/missing", ["a"], info=src_info)
    lake.check(100, "h/missing", None)
    simple_table(lake, SRC, "h/extra", ["a"], info=src_info)
    simple_table(lake, DST, "h/extra", ["a"], info=src_info, extra_versions=[v1])
    lake.check(101, "h/extra", None)
    # NULL metrics on both sides.
    nul = commit_info(params=PARAMS)
    simple_table(lake, SRC, "h/null_maps", ["a"], info=nul)
    simple_table(lake, DST, "h/null_maps", ["a"], info=nul)
    lake.check(102, "h/null_maps", None)
    return lake


@pytest.mark.parametrize("compat", [False, True])
def test_history_check(spark, compat):
    lake = history_lake()
    jobs, log, rows = lake.frames(spark)
    diff = C.history_differences(jobs, log, compat=compat)
    failing = {r.job_id: 0 for r in diff.collect()}
    for r in diff.collect():
        failing[r.job_id] += 1
    for i, (name, _info, ok, compat_ok) in enumerate(HISTORY_CASES, start=1):
        assert (i not in failing) is (compat_ok if compat else ok), name
        if i in failing:
            assert failing[i] == 1
    assert failing.get(100) == 1
    assert 101 not in failing
    assert 102 not in failing
    reverse = {r.job_id for r in C.history_differences(jobs, log, reverse=True).collect()}
    assert 101 in reverse and 100 not in reverse


def test_unreadable_copy_gets_a_failing_readable_row(spark):
    lake = Lake()
    simple_table(lake, SRC, "u/gap", ["a"])
    lake.table(DST, "c", "u/gap", [(1, [commit_info(), protocol()])])
    simple_table(lake, SRC, "u/reader3", ["a"])
    lake.table(DST, "c", "u/reader3", [[commit_info(), protocol(3)]])
    lake.check(1, "u/gap", None, batch="b1", seq=1)
    lake.check(2, "u/reader3", None, batch="b1", seq=2)
    simple_table(lake, SRC, "u/ok", ["a"])
    simple_table(lake, DST, "u/ok", ["a"])
    lake.check(3, "u/ok", None, batch="b1", seq=0)
    jobs, log, rows = lake.frames(spark)
    report = V.validate_batch(jobs, log, rows)
    got = verdicts(report)
    assert got[(1, "read")] == (False, None)
    assert got[(2, "read")] == (False, None)
    assert {k for k in got if k[0] == 3} == {(3, "total_rows"), (3, "rows_per_group"),
                                             (3, "history")}
    stops = {r.job_id: (r.ran, r.failed) for r in V.validate_stopping(report).collect()}
    assert stops == {3: (True, False), 1: (True, True), 2: (False, True)}
    roll = V.batch_rollup(report).collect()
    assert [tuple(r) for r in roll] == [("b1", 3, 1, 0, 2)]


def test_run_stops_at_the_first_failing_copy_and_keeps_its_report(spark, tmp_path):
    lake = Lake()
    for name, copied in (("r/ok", ["a"]), ("r/short", []), ("r/later", ["a"])):
        simple_table(lake, SRC, name, ["a"])
        simple_table(lake, DST, name, copied)
    for seq, name in enumerate(("r/ok", "r/short", "r/later")):
        lake.check(seq + 1, name, None, "status", batch="b1", seq=seq)
    path = str(tmp_path / "report")
    with pytest.raises(V.ValidationFailed, match="table copy 2 failed") as err:
        V.run_in_order(*lake.frames(spark), path)
    assert {"total_rows", "rows_per_group"} <= set(err.value.samples)
    assert all(0 < len(rows) <= V.SHOWN for rows in err.value.samples.values())
    assert {r.job_id for r in spark.read.parquet(path).collect()} == {1, 2}


def test_invalid_job_and_unknown_group_column_fail(spark):
    lake = Lake()
    simple_table(lake, SRC, "g/t", ["a"])
    simple_table(lake, DST, "g/t", ["a"])
    lake.check(1, "g/t", None, "no_such_column")
    lake.check(2, "g/t", None, "status")
    jobs, log, rows = lake.frames(spark)
    empty = jobs.withColumn("source_account", F.when(F.col("job_id") == 2, "").otherwise(F.col("source_account")))
    got = verdicts(V.validate_batch(empty, log, rows))
    assert got[(1, "rows_per_group")] == (False, None)
    assert got[(1, "total_rows")] == (True, 0)
    assert got[(2, "read")] == (False, None)


def test_pinned_check_compares_at_the_copy_version(spark):
    lake = Lake()
    info = commit_info(params={}, metrics={})
    from tests.builders import add, metadata
    lake.table(SRC, "c", "p/t", [[info, protocol(), metadata(), add("f0")], [info, add("f1")]])
    lake.store(SRC, "c", "p/t", "f0", ["a", "a"])
    lake.store(SRC, "c", "p/t", "f1", ["b"])
    lake.table(DST, "c", "p/t", [[info, protocol(), metadata(), add("f0")]])
    lake.store(DST, "c", "p/t", "f0", ["a", "a"])
    lake.check(1, "p/t", None)
    jobs, log, rows = lake.frames(spark)
    assert C.mismatches(C.pinned_comparison(jobs, log, rows)).count() == 0
    assert C.mismatches(C.group_comparison(jobs, log, rows)).count() == 1
