"""Which rows the commits of a table inserted or deleted, and which deleted rows its copies still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.operators import delta_log as D
from lakemirror.operators import jobs as J
from lakemirror.operators import snapshot as S

TABLE = D.TABLE


def file_changes(log: DataFrame) -> DataFrame:
    """Files of readable tables that a version made live (``change`` 1) or dropped (-1)."""
    actions = D.file_actions(D.parse(log)).join(D.readable_tables(log).select(*TABLE), TABLE, "left_semi")
    after = actions.groupBy(*TABLE, F.col("path").alias("file_path"), "version").agg(
        F.max_by("is_add", "line_no").alias("live"))
    before = F.lag("live", 1, False).over(Window.partitionBy(*TABLE, "file_path").orderBy("version"))
    return (after.withColumn("before", before).where(F.col("live") != F.col("before"))
            .select(*TABLE, "file_path", "version", F.when(F.col("live"), 1).otherwise(-1).alias("change")))


def row_changes(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Row values whose number of copies a version changed, with the difference.

    Only files that a version added or dropped are read for it. Rows that it merely moved to another
    file cancel out, and an updated row appears with its old and its new values.
    """
    return (rows.join(file_changes(log), [*TABLE, "file_path"])
            .groupBy(*TABLE, "version", *S.value_columns(rows)).agg(F.sum("change").alias("change"))
            .where(F.col("change") != 0))


def deleted_rows_in_copies(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                           defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Per job and file of the copy: stored rows whose ``row_id`` the source no longer has.

    All stored files count, as a sync deletes nothing. ``live`` says whether the copy's current version
    still reads the file; it is NULL where the copy can't be read. Jobs that compare the same two tables
    share the work.
    """
    source, copy = [f"s_{c}" for c in TABLE], [f"d_{c}" for c in TABLE]
    readable = D.readable_tables(log).select(*TABLE)
    jobs = J.valid_check_jobs(check_jobs, defaults).select(
        "job_id", F.col("source_account").alias("s_account"), F.col("source_container").alias("s_container"),
        F.col("source_directory").alias("s_table_path"), F.col("destination_account").alias("d_account"),
        F.col("destination_container").alias("d_container"), F.col("destination_directory").alias("d_table_path")
    ).join(readable.toDF(*source), source, "left_semi")
    current = S.snapshot_rows(log, rows).select(*TABLE, "row_id").distinct().toDF(*source, "row_id")
    stored = rows.select(*TABLE, "file_path", "row_id").toDF(*copy, "file_path", "row_id")
    left_over = (stored.join(jobs.select(*source, *copy).distinct(), copy)
                 .join(current, [*source, "row_id"], "left_anti")
                 .groupBy(*source, *copy, "file_path").agg(F.count("*").alias("row_count")))
    live = S.live_file_keys(log).withColumn("_live", F.lit(True)).toDF(*copy, "file_path", "_live")
    return (left_over.join(readable.withColumn("_readable", F.lit(True)).toDF(*copy, "_readable"), copy, "left")
            .join(live, [*copy, "file_path"], "left").join(jobs, [*source, *copy])
            .select("job_id", "file_path",
                    F.when(F.col("_readable"), F.coalesce("_live", F.lit(False))).alias("live"), "row_count"))
