"""The checks on two plain DataFrames: group edge cases, expression keys and samples."""

import pytest
from pyspark.sql import functions as F

from lakemirror.operators import frames

# (name, source keys, destination keys, total passes, group passes, compat group passes)
CASES = [
    ("identical", ["a", "a", "b"], ["a", "a", "b"], True, True, True),
    ("row_moved", ["a", "a", "b"], ["a", "b", "b"], True, False, False),
    ("group_lost", ["a", "b"], ["a"], False, False, False),
    ("group_added", ["a"], ["a", "b"], False, False, True),
    ("null_key", ["a", None], ["a", None], True, True, False),
    ("both_empty", [], [], True, True, True),
    ("empty_source", [], ["a"], False, False, True),
]


def frame(spark, keys):
    return spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v long")


@pytest.mark.parametrize("name,src,dst,total_ok,group_ok,compat_ok", CASES)
def test_group_edge_cases(spark, name, src, dst, total_ok, group_ok, compat_ok):
    s, d = frame(spark, src), frame(spark, dst)
    (tot,) = frames.compare_totals(s, d).collect()
    assert tot.passed is total_ok
    assert (frames.group_mismatches(s, d, "k").count() == 0) is group_ok
    assert (frames.group_mismatches(s, d, "k", compat=True).count() == 0) is compat_ok


def test_only_values_changed_passes_the_count_checks(spark):
    s = spark.createDataFrame([("a", 1)], "k string, v long")
    d = spark.createDataFrame([("a", 2)], "k string, v long")
    assert frames.compare_totals(s, d).first().passed
    assert frames.group_mismatches(s, d, "k").count() == 0


def test_expression_key_is_aliased_once(spark):
    s = spark.createDataFrame([("2026-01-05",), ("2026-01-20",), ("2026-02-01",)], "d string")
    d = spark.createDataFrame([("2026-01-07",), ("2026-02-02",), ("2026-02-03",)], "d string")
    month = F.substring("d", 1, 7).alias("month")
    got = {r.month: (r.source_count, r.destination_count)
           for r in frames.compare_groups(s, d, month).collect()}
    assert got == {"2026-01": (2, 1), "2026-02": (1, 2)}
    counts = {r.month: r.row_count for r in frames.group_counts(s, month).collect()}
    assert counts == {"2026-01": 2, "2026-02": 1}


def test_sample_is_repeatable_and_untruncated(spark):
    long_value = "x" * 5000
    rows = [(f"k{i:03d}", long_value) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, note string")
    first = frames.sample_mismatches(df, ["k"]).collect()
    again = frames.sample_mismatches(df.repartition(7), ["k"]).collect()
    assert [r.k for r in first] == [f"k{i:03d}" for i in range(20)] == [r.k for r in again]
    assert all(len(r.note) == 5000 for r in first)


def test_history_diff_on_frames(spark):
    schema = ("version long, timestamp timestamp, operation string, "
              "operationParameters map<string,string>, operationMetrics map<string,string>, "
              "extra map<string,string>")
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    src = spark.createDataFrame([(0, t, "WRITE", {"a": "1", "b": "2"}, {"n": "1"}, {}),
                                 (1, t, "DELETE", {}, {"n": "2"}, {})], schema)
    dst = spark.createDataFrame([(0, t + dt.timedelta(hours=1), "WRITE", {"b": "2", "a": "1"},
                                  {"n": "1"}, {})], schema)
    assert [r.version for r in frames.diff_history(src, dst).collect()] == [1]
