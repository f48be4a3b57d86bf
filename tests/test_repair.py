"""Repair plans and consistent moments of hand-made table copies."""

import datetime as dt

from lakemirror.operators.delta_log import materialize
from lakemirror.operators.repair import consistent_snapshot, repair_plan
from tests.builders import Lake, add, commit_info, metadata, protocol

SRC, DST = "stlakesrc01", "stlakedst01"


def grown_table(lake, path, times, copied):
    """A table with one file per commit, and a copy that has the first ``copied`` commits."""
    commits = [[commit_info(timestamp=t), *([protocol(), metadata()] if not i else []), add(f"f{i}")]
               for i, t in enumerate(times)]
    lake.table(SRC, "c", path, commits)
    lake.table(DST, "c", path, commits[:copied])
    for i in range(len(times)):
        lake.store(SRC, "c", path, f"f{i}", [{"status": "a", "row_id": i}])


def test_plan_names_files_that_are_missing_or_differ(spark):
    lake = Lake()
    grown_table(lake, "t", (1000, 2000, 3000), 2)
    lake.store(DST, "c", "t", "f0", [{"status": "a", "row_id": 0}])
    lake.store(DST, "c", "t", "f1", [{"status": None, "note": "a", "row_id": 1}])
    grown_table(lake, "whole", (1000,), 1)
    lake.store(DST, "c", "whole", "f0", [{"status": "a", "row_id": 0}])
    lake.check(1, "t", None)
    lake.check(2, "whole", None)
    jobs, log, rows = lake.frames(spark)
    got = {(r.job_id, r.rel_path): r.action for r in repair_plan(jobs, materialize(log), rows).collect()}
    assert got == {(1, f"_delta_log/{2:020d}.json"): "copy_missing", (1, "f1"): "copy_changed",
                   (1, "f2"): "copy_missing"}


def test_copies_go_back_to_before_the_first_missing_commit(spark):
    lake = Lake()
    grown_table(lake, "behind", (1000, 2000), 1)
    grown_table(lake, "ahead", (1500, 2000, 2500), 3)
    grown_table(lake, "late", (5000,), 1)
    grown_table(lake, "other", (1000, 9000), 2)
    lake.store(DST, "c", "ahead", "f0", ["a", "a"])
    for i, path in enumerate(("behind", "ahead", "late", "other"), 1):
        lake.check(i, path, None, batch="wave-2" if path == "other" else "wave-1")
    got = {r.job_id: tuple(r)[2:] for r in consistent_snapshot(*lake.frames(spark)).collect()}
    moment = got[1][0]
    assert moment.replace(tzinfo=dt.timezone.utc).timestamp() == 2
    assert got == {1: (moment, 0, 0, 1), 2: (moment, 0, 2, 0), 3: (moment, None, 0, 0), 4: (None, 1, 0, 2)}
