"""Current rows of Delta tables and counts over them.

The snapshot of a table is every stored row whose file is live, repeated rows included. Counting
queries aggregate stored rows per (file, key) first and only then filter by the live file set:
the map-side partial aggregate shrinks the rows to a few per file before any shuffle, so a table
with a large share of all rows, or a key with a large share of a table, costs no more than the
number of files it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.operators import delta_log as D

TABLE = D.TABLE
#: Columns of the stored-rows table that are not data: the table location and the file.
ROW_LOCATION = TABLE + ["file_path"]


def value_columns(rows: DataFrame) -> list[str]:
    """The data columns of stored rows: every column but the table location and file."""
    return [c for c in rows.columns if c not in ROW_LOCATION]


def live_file_keys(log: DataFrame, as_of: DataFrame | None = None) -> DataFrame:
    return D.live_files(log, as_of=as_of).select(*TABLE, F.col("path").alias("file_path"))


def snapshot_rows(log: DataFrame, rows: DataFrame, as_of: DataFrame | None = None) -> DataFrame:
    """Every stored row of each readable table whose file is live."""
    return rows.join(live_file_keys(log, as_of), TABLE + ["file_path"], "left_semi")


def file_counts(rows: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Stored rows per (table, file, *keys) with count ``n``."""
    return rows.groupBy(*TABLE, "file_path", *keys).agg(F.count(F.lit(1)).alias("n"))


def snapshot_counts(log: DataFrame, rows: DataFrame, keys: list[str] | tuple = (),
                    as_of: DataFrame | None = None) -> DataFrame:
    """Snapshot rows per (table, *keys) as ``row_count``, pre-aggregated per file. ``keys`` are
    columns of ``rows`` (add computed keys with ``withColumn`` first)."""
    live = file_counts(rows, keys).join(live_file_keys(log, as_of), TABLE + ["file_path"],
                                        "left_semi")
    return live.groupBy(*TABLE, *keys).agg(F.sum("n").cast("bigint").alias("row_count"))


def group_row_counts(log: DataFrame, rows: DataFrame, key: str = "date") -> DataFrame:
    """Snapshot rows per (table, key value); NULL is a group of its own."""
    return snapshot_counts(log, rows, [key]).select(*TABLE, key, "row_count")


def duplicate_rows(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Row values stored more than once in a readable table's snapshot, with their copies."""
    snap = snapshot_rows(log, rows)
    return (snap.groupBy(*TABLE, *value_columns(rows)).agg(F.count(F.lit(1)).alias("copies"))
            .where("copies >= 2"))


def partition_summary(log: DataFrame, rows: DataFrame, partition_column: str = "region"
                      ) -> DataFrame:
    """Per partitioned readable table and partition value: live files, bytes and rows."""
    meta = D.latest_metadata(log).where(F.size("partition_columns") > 0).select(*TABLE)
    live = D.live_files(log, partition_column).join(meta, TABLE, "left_semi")
    per_file_rows = file_counts(rows).withColumnRenamed("file_path", "path")
    j = live.join(per_file_rows, TABLE + ["path"], "left")
    return j.groupBy(*TABLE, "partition_value").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("live_bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"))


def commit_metrics_check(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Per commit reporting ``numOutputRows``: that number against the rows stored in the files
    the commit added."""
    hist = D.history(log)
    metric = F.col("operationMetrics").getItem("numOutputRows")
    commits = hist.where(metric.isNotNull()).select(
        *TABLE, "version", "operation", metric.try_cast("bigint").alias("metric_rows"))
    parsed = D.parse(log)
    added = parsed.where(F.col("a.add").isNotNull()).select(
        *TABLE, "version", F.col("a.add.path").alias("file_path")).distinct()
    per_file = file_counts(rows)
    added_rows = (added.join(per_file, TABLE + ["file_path"])
                  .groupBy(*TABLE, "version").agg(F.sum("n").alias("file_rows")))
    j = commits.join(added_rows, TABLE + ["version"], "left")
    file_rows = F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint")
    return j.select(*TABLE, "version", "operation", "metric_rows", file_rows.alias("file_rows"),
                    (F.col("metric_rows") == file_rows).alias("agrees"))
