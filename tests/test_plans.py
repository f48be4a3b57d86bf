"""Physical plans: narrow scans, no Python in comparisons, one shuffle of file rows."""

import re

from lakemirror.operators import compare as C
from lakemirror.operators import sync as SY
from lakemirror.operators import validate as V
from lakemirror.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def physical(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan, table):
    return re.findall(rf"Location: [^\n]*{table}\.parquet[^\n]*ReadSchema: (struct<[^\n]*>)", plan)


def test_group_check_scans_only_keys_and_runs_no_python(spark):
    root = data_dir("sf0.01")
    jobs, log, rows = (read_table(spark, root, n) for n in ("check_jobs", "delta_log", "table_rows"))
    plan = physical(C.mismatches(C.group_comparison(jobs, log, rows)))
    schemas = read_schemas(plan, "table_rows")
    assert schemas, plan
    for s in schemas:
        for col in ("row_id", "device_id", "reading", "note"):
            assert f"{col}:" not in s, s
    assert not any(node in plan for node in PYTHON_NODES)


def test_validation_and_history_run_no_python(spark):
    root = data_dir("sf0.01")
    jobs, log, rows = (read_table(spark, root, n) for n in ("check_jobs", "delta_log", "table_rows"))
    for df in (V.validate_batch(jobs, log, rows), C.history_differences(jobs, log),
               C.total_rows(jobs, log, rows)):
        plan = physical(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_sync_plan_shuffles_file_rows_once(spark):
    root = data_dir("sf0.01")
    plan = physical(SY.sync_plan(read_table(spark, root, "copy_jobs"),
                                 read_table(spark, root, "file_listings")))
    keyed = re.findall(r"Exchange hashpartitioning\(job_id#\d+L?, rel_path#\d+", plan)
    assert len(keyed) == 1, plan
    assert not re.search(r"Exchange hashpartitioning\(account#\d+, container#\d+, root_path#\d+, "
                         r"rel_path", plan)


def test_only_listings_of_tables_are_read(spark, tmp_path):
    from datetime import datetime

    from lakemirror.plans import tables
    from lakemirror.sources.tables import SCHEMAS
    day = datetime(2026, 1, 1)
    spark.createDataFrame([(i, "a", "c", root, "f", 1, day, None, day) for i, root in enumerate(["table", "other"])],
                          SCHEMAS["file_listings"]).write.parquet(f"{tmp_path}/file_listings.parquet")
    some = spark.createDataFrame([("a", "c", "table")], "account string, container string, table_path string")
    assert [r.table_path for r in tables._table_listing(spark, str(tmp_path), some).collect()] == ["table"]
