"""Row changes, left-over rows and merges of one table whose source and copy both changed. The rows are made up."""

import pytest

from lakemirror.operators.merge_copy import merge_copies
from lakemirror.operators.row_changes import deleted_rows_in_copies, row_changes
from tests.builders import Lake, add, commit_info, metadata, protocol, remove

SRC, DST = "stlakesrc01", "stlakedst01"


def rows(**status):
    return [{"row_id": int(k[1:]), "status": v} for k, v in status.items()]


@pytest.fixture
def lake():
    lake = Lake()
    first = [commit_info(params={"mode": "Append"}), protocol(), metadata(), add("f0")]
    both = rows(r1="a", r2="a", r3="a", r4="a", r5="a", r6="a")
    lake.table(SRC, "c", "t", [first, [commit_info("MERGE"), remove("f0"), add("f1")]])
    lake.table(DST, "c", "t", [first, [commit_info("UPDATE"), remove("f0"), add("g1")]])
    lake.store(SRC, "c", "t", "f0", both)
    lake.store(DST, "c", "t", "f0", both)
    lake.store(SRC, "c", "t", "f1", rows(r1="a", r2="s", r4="s", r5="same", r6="a", r7="s"))
    lake.store(DST, "c", "t", "g1", rows(r1="a", r2="a", r3="a", r4="c", r5="same", r6="c", r8="c") + rows(r8="c"))
    lake.check(1, "t", None)
    return lake


def test_changes_of_one_side_win_and_conflicts_keep_the_copy(spark, lake):
    merged, conflicts = merge_copies(*lake.frames(spark))
    assert sorted((r.row_id, r.status, r.conflict) for r in merged.collect()) == [
        (1, "a", False), (2, "s", False), (4, "c", True), (5, "same", False), (6, "c", False), (7, "s", False),
        (8, "c", False), (8, "c", False)]
    assert sorted((r.side, r.row_id, r.status, r.copies) for r in conflicts.collect()) == [
        ("copy", 4, "c", 1), ("source", 4, "s", 1)]


def test_moved_rows_are_no_changes(spark, lake):
    _, log, stored = lake.frames(spark)
    got = row_changes(log, stored).where(f"account = '{SRC}' and version = 1").collect()
    assert sorted((r.row_id, r.status, r.change) for r in got) == [
        (2, "a", -1), (2, "s", 1), (3, "a", -1), (4, "a", -1), (4, "s", 1), (5, "a", -1), (5, "same", 1), (7, "s", 1)]


def test_rows_left_over_in_live_and_dead_files(spark, lake):
    got = deleted_rows_in_copies(*lake.frames(spark)).collect()
    assert sorted(map(tuple, got)) == [(1, "f0", False, 1), (1, "g1", True, 3)]
