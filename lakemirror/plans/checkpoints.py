"""Queries over long-lived Delta tables, which start from a checkpoint (``aged_*`` tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.operators import checkpoints as CK
from lakemirror.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, f"aged_{n}") for n in names]


def checkpoint_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every readable table, deleted rows left out."""
    return CK.current_rows(*_tables(spark, root, "log", "checkpoints", "rows", "vectors"))


def checkpoint_copy_check(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, rows per date and remaining history of each table against its copy."""
    return CK.compare_copies(*_tables(spark, root, "log", "checkpoints", "rows", "vectors"))


def live_files_copy_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stored files that each table's current version needs, lacks, or can leave behind."""
    return CK.copy_plan(*_tables(spark, root, "log", "checkpoints", "files"))
