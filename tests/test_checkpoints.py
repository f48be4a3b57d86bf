"""Tables read from a checkpoint and later commits. All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from lakemirror.operators import checkpoints as CK

DAY = dt.date(2026, 1, 5)


def action(kind, path, vector=None):
    body = {"path": path, "partitionValues": {"region": "a b"}}
    if vector:
        body["deletionVector"] = {"storageType": "u", "pathOrInlineDv": vector}
    return json.dumps({kind: body})


def info(**fields):
    return json.dumps({"commitInfo": fields})


@pytest.fixture
def tables(spark):
    """Table ``t`` and its copy: a checkpoint at version 5, an incomplete one at 6, commits 5 to 7."""
    def build(accounts=("stlakesrc01", "stlakedst01"), versions=(5, 6, 7), vectors=("v2",), lost_rows=()):
        log, checkpoints, rows, stored, files = [], [], [], [], []
        for account in accounts:
            key = (account, "c", "t")
            checkpoints += [(*key, 5, 1, 2, 0, action("add", "region=a%20b/x")),
                            (*key, 5, 2, 2, 0, action("add", "old", "v1")),
                            (*key, 5, 2, 2, 1, action("remove", "gone")),
                            (*key, 6, 1, 2, 0, action("add", "never"))]
            commits = {5: [action("add", "early")], 6: [action("add", "y+z"), action("remove", "old", "v1")],
                       # The order of a new vector and the removal of the old entry is free.
                       7: [action("add", "region=a%20b/x", "v2"), action("remove", "region=a%20b/x")]}
            for v in versions:
                lines = [info(version=v, a=1) if account == accounts[0] else
                         json.dumps({"commitInfo": {"a": 1, "version": v}}), *commits[v]]
                log += [(*key, v, n, line) for n, line in enumerate(lines)]
            for name in ("region=a b/x", "y+z", "old", "never", "early"):
                rows += [(*key, name, p, DAY if p else None, 1, 0.5) for p in range(3)
                         if (account, name, p) not in lost_rows]
                files.append((*key, name, 10))
            stored += [(*key, v, [1]) for v in vectors]
        table = "account string, container string, table_path string, "
        def frame(data, columns):
            return spark.createDataFrame(data + data[:1], table + columns)  # one row repeats
        return (frame(log, "version long, line_no int, action string"),
                frame(checkpoints, "version long, part int, parts int, row_no int, action string"),
                frame(rows, "file_path string, position long, date date, device_id long, reading double"),
                frame(stored, "vector_id string, deleted_positions array<long>") if stored else
                spark.createDataFrame([], table + "vector_id string, deleted_positions array<long>"),
                frame(files, "rel_path string, size_bytes long"))
    return build


def test_rows_come_from_the_newest_whole_checkpoint_and_later_commits(tables):
    got = CK.current_rows(*tables(accounts=("stlakesrc01",))[:4]).collect()
    assert sorted((r.file_path, r.position) for r in got) == [
        ("region=a b/x", 0), ("region=a b/x", 2), ("y+z", 0), ("y+z", 1), ("y+z", 2)]
    assert {r.region for r in got} == {"a b"}


@pytest.mark.parametrize("change, reason", [({"versions": (5, 7)}, "missing_commit"),
                                            ({"vectors": ()}, "missing_vector"), ({}, None)])
def test_unreadable_tables_are_refused_with_a_reason(tables, change, reason):
    log, checkpoints, rows, vectors, _ = tables(accounts=("stlakesrc01",), **change)
    assert [r.reason for r in CK.refusals(log, checkpoints, vectors).collect()] == [reason]
    assert CK.current_rows(log, checkpoints, rows, vectors).isEmpty() == (reason is not None)


def test_copies_are_compared_by_rows_dates_and_history(tables):
    def report(**change):
        got = CK.compare_copies(*tables(**change)[:4]).collect()
        return {r.check_name: (r.passed, r.discrepancies) for r in got}
    assert report() == {"total_rows": (True, 0), "rows_per_group": (True, 0), "history": (True, 0)}
    lost = report(lost_rows={("stlakedst01", "y+z", 0), ("stlakedst01", "old", 0)})
    assert lost == {"total_rows": (False, 1), "rows_per_group": (False, 1), "history": (True, 0)}
    assert report(accounts=("stlakesrc01",)) == {"read": (False, None)}


def test_copy_plan_lists_needed_missing_and_dead_files(tables):
    log, checkpoints, _, _, files = tables(accounts=("stlakesrc01",))
    got = {r.rel_path: (r.status, r.size_bytes) for r in CK.copy_plan(log, checkpoints, files).collect()}
    assert got == {"region=a b/x": ("copy", 10), "y+z": ("copy", 10), "old": ("leave", 10),
                   "never": ("leave", 10), "early": ("leave", 10), "deletion_vector_v2.bin": ("missing", None)}
