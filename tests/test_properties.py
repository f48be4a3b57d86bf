"""Properties over generated table copies."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakemirror.operators import compare as C
from lakemirror.operators import validate as V
from tests.builders import Lake, add, commit_info, metadata, protocol

SRC, DST = "stlakesrc01", "stlakedst01"
statuses = st.lists(st.sampled_from(["ok", "OK", "ok ", "err", None]), max_size=12)
files = st.lists(statuses, min_size=0, max_size=3)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def table_with(lake, account, path, file_values, info):
    lines = [info, protocol(), metadata()]
    for i, values in enumerate(file_values):
        lines.append(add(f"part-{i}.parquet"))
        lake.store(account, "c", path, f"part-{i}.parquet", values)
    lake.table(account, "c", path, [lines])


@SETTINGS
@given(file_values=files)
def test_a_copy_matches_itself_and_groups_sum_to_total(spark, file_values):
    lake = Lake()
    info = commit_info(params={"b": "2", "a": "1"}, metrics={"numOutputRows": "3"})
    table_with(lake, SRC, "t", file_values, info)
    table_with(lake, DST, "t", file_values, info)
    lake.check(1, "t", None)
    jobs, log, rows = lake.frames(spark)
    report = V.validate_batch(jobs, log, rows).collect()
    assert {r.check_name for r in report} == {"total_rows", "rows_per_group", "history"}
    assert all(r.passed for r in report)
    total = sum(len(v) for v in file_values)
    compared = C.group_comparison(jobs, log, rows).collect()
    assert sum(r.source_count for r in compared) == total
    assert sum(r.destination_count for r in compared) == total


@SETTINGS
@given(keys=st.lists(st.text("abcxyz", min_size=1, max_size=3), min_size=1, max_size=5,
                     unique=True), data=st.data())
def test_map_entry_order_does_not_matter(spark, keys, data):
    params = {k: str(i) for i, k in enumerate(keys)}
    shuffled = data.draw(st.permutations(keys))
    lake = Lake()
    table_with(lake, SRC, "t", [["ok"]], commit_info(params=params, metrics={}))
    table_with(lake, DST, "t", [["ok"]],
               commit_info(params={k: params[k] for k in shuffled}, metrics={}))
    lake.check(1, "t", None)
    jobs, log, _rows = lake.frames(spark)
    assert C.history_differences(jobs, log).count() == 0
    compat_differs = C.history_differences(jobs, log, compat=True).count() == 1
    assert compat_differs == (list(shuffled) != list(keys))
