"""Queries that check Delta table copies against their sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.operators import cleanup as CU
from lakemirror.operators import compare as C
from lakemirror.operators import delta_log as D
from lakemirror.operators import merge_copy as MC
from lakemirror.operators import repair as RP
from lakemirror.operators import row_changes as RC
from lakemirror.operators import status as ST
from lakemirror.operators.copy import store_results
from lakemirror.operators import validate as V
from lakemirror.operators.jobs import valid_check_jobs
from lakemirror.session import fresh_work_dir
from lakemirror.sources.tables import read_table

GROUP_COLUMNS = ["job_id", "group_value", "source_count", "destination_count", "status"]
HISTORY_COLUMNS = C.HISTORY_COLUMNS


def _inputs(spark, root, materialized: bool = True):
    """Check jobs, commit log and stored rows. The log's derived frames are checkpointed when
    first built: the checks share them, and each is computed once."""
    log = read_table(spark, root, "delta_log")
    if materialized:
        log = D.materialize(log)
    return read_table(spark, root, "check_jobs"), log, read_table(spark, root, "table_rows")


def total_row_check(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts of both snapshots of each table copy; passes when equal."""
    return C.total_rows(*_inputs(spark, root))


def group_count_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per-group snapshot row counts of source and copy side by side."""
    return C.group_comparison(*_inputs(spark, root))


def group_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose counts differ, including groups missing on either side."""
    return C.mismatches(C.group_comparison(*_inputs(spark, root))).select(*GROUP_COLUMNS)


def mismatch_sample(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Up to ``n`` mismatched groups per table copy, in group order, for diagnosis."""
    mism = C.mismatches(C.group_comparison(*_inputs(spark, root)))
    return C.first_mismatches(mism, n).select(*GROUP_COLUMNS)


def compat_group_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The original per-group check: NULL keys never join, destination-only groups unreported."""
    compared = C.group_comparison(*_inputs(spark, root), compat=True)
    return C.mismatches(compared, compat=True).select(*GROUP_COLUMNS)


def expression_group_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The per-group check on an expression: the calendar month of date."""
    return C.mismatches(C.group_comparison(*_inputs(spark, root), key="month")).select(
        *GROUP_COLUMNS)


def null_group_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a NULL group key on each side of each table copy."""
    return C.null_keys(*_inputs(spark, root))


def pinned_group_check(spark: SparkSession, root: str) -> DataFrame:
    """Per-group check of a lagging copy against the source pinned at the copy's version."""
    compared = C.pinned_comparison(*_inputs(spark, root))
    return C.mismatches(compared).select("job_id", "pinned_version", "group_value",
                                         "source_count", "destination_count", "status")


def row_level_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row values one side holds more often than the other, with the surplus."""
    return C.row_differences(*_inputs(spark, root))


def group_content_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose rows differ in content, even where counts agree."""
    return C.group_content(*_inputs(spark, root))


def _jobs_log(spark, root):
    return read_table(spark, root, "check_jobs"), D.materialize(read_table(spark, root, "delta_log"))


def history_diff(spark: SparkSession, root: str) -> DataFrame:
    """Source commits with no equal commit in the copy (times ignored)."""
    return C.history_differences(*_jobs_log(spark, root)).select(*HISTORY_COLUMNS)


def compat_history_diff(spark: SparkSession, root: str) -> DataFrame:
    """The original history check: map entries compared in written order."""
    return C.history_differences(*_jobs_log(spark, root), compat=True).select(*HISTORY_COLUMNS)


def history_diff_reverse(spark: SparkSession, root: str) -> DataFrame:
    """Copy commits with no equal source commit."""
    return C.history_differences(*_jobs_log(spark, root), reverse=True).select(*HISTORY_COLUMNS)


def replica_lag(spark: SparkSession, root: str) -> DataFrame:
    """Commit versions each copy is behind or ahead of its source."""
    return C.replica_lag(*_jobs_log(spark, root))


def replica_resume_version(spark: SparkSession, root: str) -> DataFrame:
    """The last version up to which a copy agrees with its source."""
    return C.resume_version(*_jobs_log(spark, root))


def replica_file_diff(spark: SparkSession, root: str) -> DataFrame:
    """Live data files present on one side only or with different sizes."""
    return C.file_set_differences(*_jobs_log(spark, root))


def schema_compare(spark: SparkSession, root: str) -> DataFrame:
    """Schema and partition columns of each table and its copy."""
    return C.schema_differences(*_jobs_log(spark, root))


def validate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, rows per group and history verdicts of every valid table copy."""
    return V.validate_batch(*_inputs(spark, root))


def validate_batch_compat(spark: SparkSession, root: str) -> DataFrame:
    """The verdicts the original validation gives (NULL keys never match, destination-only
    groups unreported, map entries in written order), one row per readable table copy."""
    return V.verdict_columns(V.validate_batch(*_inputs(spark, root), compat=True))


def validate_table(spark: SparkSession, root: str, job_id: int | None = None) -> DataFrame:
    """The verdicts of one table copy: the given job, or else the valid one with the smallest id."""
    jobs, log, rows = _inputs(spark, root, materialized=False)
    if job_id is None:
        job_id = valid_check_jobs(jobs).agg(F.min("job_id")).first()[0]
    one = jobs.where(F.col("job_id") == F.lit(job_id).cast("bigint"))
    return V.validate_batch(one, D.materialize(V.of_jobs(one, log)), V.of_jobs(one, rows)).select("check_name", "passed", "discrepancies")


def validate_batch_fail_fast(spark: SparkSession, root: str) -> DataFrame:
    """Which table checks run when each batch stops at its first failing copy."""
    return V.validate_stopping(V.validate_batch(*_inputs(spark, root)))


def validation_batch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: copies that passed, failed a check, or could not be read."""
    return V.batch_rollup(V.validate_batch(*_inputs(spark, root)))


def validation_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run each batch until a copy fails; everything that differs in the failed checks of that copy."""
    jobs, log, rows = _inputs(spark, root)
    out = []
    for batch in [r.batch for r in jobs.select("batch").distinct().orderBy("batch").toLocalIterator()]:
        own = jobs.where(F.col("batch").eqNullSafe(F.lit(batch)))
        try:
            V.run_in_order(own, log, rows, fresh_work_dir(spark, "validation-run"))
        except V.ValidationFailed as failure:
            out += failure.differences.values()
    return reduce(DataFrame.union, out) if out else spark.createDataFrame(
        [], "batch string, job_id bigint, check_name string, item string, source_count bigint, "
            "destination_count bigint")


def migration_status_board(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset: last copy run, files still to copy, table check verdict."""
    t = {n: read_table(spark, root, n) for n in
         ("copy_jobs", "check_jobs", "file_listings", "transfer_events", "delta_log",
          "table_rows")}
    return ST.status_board(t["copy_jobs"], t["check_jobs"], t["file_listings"],
                           t["transfer_events"], D.materialize(t["delta_log"]), t["table_rows"])


def unvalidated_table_copies(spark: SparkSession, root: str) -> DataFrame:
    """Delta tables inside copy jobs that no valid table check covers."""
    return ST.unvalidated_tables(read_table(spark, root, "copy_jobs"),
                                 read_table(spark, root, "check_jobs"),
                                 read_table(spark, root, "file_listings"))


def replica_repair_plan(spark: SparkSession, root: str) -> DataFrame:
    """Files to copy again or delete so that each failed table copy passes."""
    return RP.repair_plan(*_inputs(spark, root))


def consistent_replica_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest moment up to which all copies of a batch are complete, and each copy's state then."""
    return RP.consistent_snapshot(*_inputs(spark, root))


def deleted_rows_in_copies(spark: SparkSession, root: str) -> DataFrame:
    """Files of table copies that still hold rows which the source no longer has."""
    return RC.deleted_rows_in_copies(*_inputs(spark, root))


def live_copy_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each table copy with the source's later changes merged in. Both sides' rows of every conflict are
    written to a table ``conflicts`` in a folder of its own below the checkpoint folder."""
    merged, conflicts = MC.merge_copies(*_inputs(spark, root))
    store_results(conflicts, f"{fresh_work_dir(spark, 'copy-merge')}/conflicts")
    return merged


def source_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Source files that can be deleted or must stay, written as a table. Nothing is deleted."""
    check_jobs, log, rows = _inputs(spark, root)
    plan = CU.cleanup_plan(read_table(spark, root, "copy_jobs"), check_jobs, read_table(spark, root, "file_listings"),
                           log, rows)
    return store_results(plan, f"{fresh_work_dir(spark, 'cleanup-plan')}/files")
