"""Queries over Delta commit logs and stored data rows: snapshots, history, files, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.operators import delta_log as D
from lakemirror.operators import listings as L
from lakemirror.operators import row_changes as RC
from lakemirror.operators import snapshot as S
from lakemirror.sources.tables import read_table

TABLE = D.TABLE


def _log(spark, root):
    return read_table(spark, root, "delta_log")


def _rows(spark, root):
    return read_table(spark, root, "table_rows")


def delta_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every readable table: rows of live files only, repeats included."""
    rows = _rows(spark, root)
    return S.snapshot_rows(_log(spark, root), rows).select(
        *TABLE, "file_path", *S.value_columns(rows))


def delta_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per commit of every readable table."""
    return D.history(_log(spark, root)).select(
        *TABLE, "version", "timestamp", "operation", "operationParameters", "operationMetrics",
        "extra")


def history_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Commit history in comparable form: key-sorted map entries, no commit time."""
    return D.normalize_history(D.history(_log(spark, root))).select(
        *TABLE, "version", "operation", "operationParameters", "operationMetrics", "extra")


def table_version_state(spark: SparkSession, root: str) -> DataFrame:
    """Each table's current version, gaps, protocol and readability, resolved once."""
    return D.version_state(_log(spark, root)).select(
        *TABLE, "latest_version", "commits", "has_gap", "reader_version", "readable",
        "last_commit_at")


def log_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing commit versions of each table's log."""
    return D.gaps(_log(spark, root))


def live_file_set(spark: SparkSession, root: str) -> DataFrame:
    """Live data files of every readable table."""
    return D.live_files(_log(spark, root)).select(
        *TABLE, "path", "partition_value", "size_bytes", "added_version", "modified_at")


def group_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows per date of every readable table."""
    return S.group_row_counts(_log(spark, root), _rows(spark, root), "date")


def history_operation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Commits per operation of each readable table, with first and last commit times."""
    return D.operation_stats(_log(spark, root))


def table_size_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Live files and bytes of each readable table after every commit."""
    return D.size_by_version(_log(spark, root))


def snapshot_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row values stored more than once in a readable table's snapshot."""
    rows = _rows(spark, root)
    return S.duplicate_rows(_log(spark, root), rows).select(
        *TABLE, *S.value_columns(rows), "copies")


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Live files, bytes and rows per partition value of partitioned readable tables."""
    return S.partition_summary(_log(spark, root), _rows(spark, root))


def partition_path_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each live file's partition folder decodes to its recorded partition value."""
    return D.partition_paths(_log(spark, root))


def commit_metrics_vs_files(spark: SparkSession, root: str) -> DataFrame:
    """Each commit's reported output rows against the rows stored in the files it added."""
    return S.commit_metrics_check(_log(spark, root), _rows(spark, root))


def _table_listing(spark, root, tables: DataFrame, dedupe: bool = True):
    """Current listing of each of ``tables``, keyed like them (root_path as table_path). Files of other
    locations are left out first, before any are sorted."""
    places = tables.select("account", "container", F.col("table_path").alias("root_path")).distinct()
    listings = read_table(spark, root, "file_listings").join(places, L.LOCATION, "left_semi")
    return L.current_files(listings, dedupe).select(
        "account", "container", F.col("root_path").alias("table_path"), "rel_path",
        "size_bytes")


def orphan_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Files stored under a readable table's root that its snapshot does not use."""
    log = D.materialize(_log(spark, root))
    readable = D.readable_tables(log).select(*TABLE)
    files = _table_listing(spark, root, readable).where(~F.col("rel_path").startswith("_delta_log/"))
    live = D.live_files(log).select(*TABLE, F.col("path").alias("rel_path"))
    removed = D.removed_paths(log).select(*TABLE, F.col("path").alias("rel_path"),
                                          F.lit(True).alias("_removed"))
    orphans = files.join(live, TABLE + ["rel_path"], "left_anti")
    return orphans.join(removed, TABLE + ["rel_path"], "left").select(
        *TABLE, "rel_path", "size_bytes",
        F.when(F.col("_removed"), F.lit("removed")).otherwise(F.lit("uncommitted")).alias("kind"))


def missing_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Live files a readable table's log references but its storage listing lacks."""
    log = D.materialize(_log(spark, root))
    live = D.live_files(log).select(*TABLE, "path", "size_bytes", "added_version")
    listed = _table_listing(spark, root, D.readable_tables(log), dedupe=False).select(
        *TABLE, F.col("rel_path").alias("path"))
    return live.join(listed, TABLE + ["path"], "left_anti")


def table_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each commit of a readable table inserted (positive) or deleted (negative)."""
    return RC.row_changes(_log(spark, root), _rows(spark, root))
