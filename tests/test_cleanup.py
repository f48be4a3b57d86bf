"""Source files that can be deleted after a migration."""

import datetime as dt

from lakemirror.operators.cleanup import cleanup_plan
from lakemirror.operators.listings import current_files
from lakemirror.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 1, 1)


def listed(spark, *files):
    return spark.createDataFrame([(side == "dst", side, "c", "data", path, size, NOW, md5, NOW) for side, path, size, md5 in files],
                                 SCHEMAS["file_listings"].replace("listing_id bigint", "listing_id boolean")
                                 ).selectExpr("cast(listing_id AS bigint) AS listing_id", "* EXCEPT (listing_id)")


def test_only_proven_files_are_deleted(spark):
    listings = listed(spark, ("src", "same", 1, "aB"), ("dst", "same", 1, "Ab"), ("src", "twice", 2, "c"), ("src", "twice", 2, "c"),
                      ("dst", "twice", 2, "c"), ("src", "unknown", 3, None), ("dst", "unknown", 3, None), ("src", "size", 4, "d"),
                      ("dst", "size", 5, "d"), ("src", "absent", 6, "e"), ("dst", "more", 7, "f"))
    jobs = spark.createDataFrame([(1, "b", 1, "src", "dst", "c", "c", "data", "data")], SCHEMAS["copy_jobs"])
    none = [spark.createDataFrame([], SCHEMAS[t]) for t in ("check_jobs", "delta_log", "table_rows")]
    got = cleanup_plan(jobs, none[0], listings, none[1], none[2]).collect()
    assert sorted((r.path, r.size_bytes, r.action) for r in got) == [
        ("data/absent", 6, "keep_unproven"), ("data/same", 1, "delete"), ("data/size", 4, "keep_unproven"),
        ("data/twice", 2, "delete"), ("data/unknown", 3, "keep_unproven")]


def test_listed_files_are_not_shuffled_to_find_the_current_ones(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the number of listings were unknown
    try:
        plan = current_files(listed(spark, ("src", "a", 1, None)), dedupe=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
