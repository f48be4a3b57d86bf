"""Validate table copies: total rows, rows per group and commit history, one verdict per check.

``validate_batch`` reports every check job; a job that is invalid, or whose tables cannot both be
read, gets a single failing ``read`` row instead of the three checks. Totals are derived from the
same per-group counts as the group check, so each table is scanned once for both.

``compat=True`` gives the verdicts of the original checks: NULL group keys never match and
destination-only groups are not reported; map entries of commits compare in written order.

:func:`run_in_order` validates as a pipeline step would: one job after the other, until one fails.

Both modes compare only counts and history: values that change but keep counts equal pass, and
two empty tables pass. ``row_level_diff`` and ``group_content_mismatches`` cover values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.operators import compare as C
from lakemirror.operators import delta_log as D
from lakemirror.operators import jobs as J

CHECKS = ("total_rows", "rows_per_group", "history")
REPORT_COLUMNS = ["job_id", "check_name", "batch", "seq", "passed", "discrepancies"]


#: Rows shown per failed check in the error of :func:`run_in_order`; the stored report has all.
SHOWN = 20


class ValidationFailed(RuntimeError):
    """A table copy failed. ``job_id`` names it, ``report_path`` holds the verdicts of all jobs that
    ran, ``differences`` all rows that differ, by check, and ``samples`` some of them."""

    def __init__(self, job_id: int, report_path: str, differences: dict[str, DataFrame]):
        super().__init__(f"table copy {job_id} failed: {', '.join(differences)}; report in {report_path}")
        self.job_id, self.report_path, self.differences = job_id, report_path, differences
        self.samples = {c: df.orderBy("item").limit(SHOWN).collect() for c, df in differences.items()}


def of_jobs(check_jobs: DataFrame, frame: DataFrame, defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """The rows of ``frame`` (log lines or stored rows) that belong to tables of a few jobs.

    The tables' keys become plain comparisons, so that a scan skips what holds other tables."""
    tables = J.check_job_sides(J.valid_check_jobs(check_jobs, defaults)).select(*D.TABLE).distinct().collect()
    wanted = [reduce(and_, (F.col(k).eqNullSafe(F.lit(t[k])) for k in D.TABLE)) for t in tables]
    return frame.where(reduce(or_, wanted, F.lit(False)))


def validate_batch(check_jobs: DataFrame, log: DataFrame, rows: DataFrame, compat: bool = False,
                   defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """One row per check of every check job: ``job_id, check_name, batch, seq, passed,
    discrepancies`` (absolute row difference, mismatched groups, or unmatched commits). A group
    column that the table lacks fails its check, with ``discrepancies`` NULL."""
    ok = C.readable_jobs(check_jobs, log, defaults)
    compared = C.group_comparison(check_jobs, log, rows, compat=compat, defaults=defaults)
    # Counts and mismatches come from one pass, so that stored rows are read once.
    per_job = C.with_status(compared).groupBy("job_id").agg(
        F.coalesce(F.sum("source_count"), F.lit(0)).alias("_s"),
        F.coalesce(F.sum("destination_count"), F.lit(0)).alias("_d"),
        F.count_if(C.is_mismatch(compat)).alias("_m"))
    hist = (C.history_differences(check_jobs, log, compat=compat, defaults=defaults)
            .groupBy("job_id").agg(F.count(F.lit(1)).alias("_h")))
    base = (ok.select("job_id", "batch", "seq", "group_column").join(per_job, "job_id", "left")
            .join(hist, "job_id", "left")
            .fillna(0, ["_s", "_d", "_m", "_h"]))
    checks = F.array(
        F.struct(F.lit("total_rows").alias("check_name"),
                 F.abs(F.col("_s") - F.col("_d")).cast("bigint").alias("discrepancies")),
        F.struct(F.lit("rows_per_group").alias("check_name"),
                 F.when(F.col("group_column").isin(rows.columns), F.col("_m").cast("bigint"))
                 .alias("discrepancies")),
        F.struct(F.lit("history").alias("check_name"),
                 F.col("_h").cast("bigint").alias("discrepancies")))
    readable = base.select("job_id", "batch", "seq", F.explode(checks).alias("c")).select(
        "job_id", "batch", "seq", "c.check_name", F.coalesce(F.col("c.discrepancies") == 0, F.lit(False)).alias("passed"),
        "c.discrepancies")
    unread = J.resolve_check_jobs(check_jobs, defaults).join(ok.select("job_id"), "job_id", "left_anti")
    return readable.unionByName(unread.select(
        "job_id", F.lit("read").alias("check_name"), "batch", "seq", F.lit(False).alias("passed"),
        F.lit(None).cast("bigint").alias("discrepancies"))).select(*REPORT_COLUMNS)


def verdict_columns(report: DataFrame) -> DataFrame:
    """One row per job whose tables were read: ``total_passed, group_passed, history_passed`` and
    ``passed`` (all three)."""
    def of(check: str, name: str) -> Column:
        return F.bool_and(F.when(F.col("check_name") == check, F.col("passed"))).alias(name)
    names = ("total_passed", "group_passed", "history_passed")
    return (report.where("check_name <> 'read'").groupBy("job_id")
            .agg(*map(of, CHECKS, names), F.bool_and("passed").alias("passed")))


def job_verdicts(report: DataFrame) -> DataFrame:
    """Per job: passed when every check passed."""
    return report.groupBy("job_id", "batch", "seq").agg(F.bool_and("passed").alias("passed"))


def validate_stopping(report: DataFrame) -> DataFrame:
    """Per job: whether it ``failed``, and whether it ``ran`` when each batch stops at its first
    failing copy (jobs in seq order). The window is over the job list of a batch."""
    w = Window.partitionBy("batch").orderBy("seq", "job_id").rowsBetween(
        Window.unboundedPreceding, -1)
    v = job_verdicts(report).withColumn("failed", ~F.col("passed"))
    return v.select("job_id", "batch", "seq", "failed",
                    (~F.coalesce(F.bool_or("failed").over(w), F.lit(False))).alias("ran"))


def batch_rollup(report: DataFrame) -> DataFrame:
    """Per batch: ``jobs``, and how many passed, failed a check, or could not be read."""
    per_job = report.groupBy("job_id", "batch").agg(
        F.bool_and("passed").alias("passed"), F.bool_or(F.col("check_name") == "read").alias("unread"))
    return per_job.groupBy("batch").agg(
        F.count("*").alias("jobs"), F.count_if("passed").alias("jobs_passed"),
        F.count_if(~F.col("passed") & ~F.col("unread")).alias("jobs_failed_check"),
        F.count_if("unread").alias("jobs_unreadable"))


def differences(job: DataFrame, log: DataFrame, rows: DataFrame, failed: list[str],
                defaults: J.RunDefaults = J.DEFAULTS) -> dict[str, DataFrame]:
    """Everything that differs in one job's failed checks: ``batch, job_id, check_name, item,
    source_count, destination_count``. Items are group values or commit versions."""
    named = J.resolve_check_jobs(job, defaults).select("batch", "job_id")
    compared = C.group_comparison(job, log, rows, defaults=defaults)
    none, count = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("source_count", "destination_count")]
    found = {
        "read": lambda: named.select("job_id", none.alias("item"), count.alias("source_count"),
                                     count.alias("destination_count")),
        "total_rows": lambda: named.select("job_id").join(compared.groupBy("job_id").agg(*total), "job_id", "left")
        .select("job_id", none.alias("item"), "source_count", "destination_count"),
        "rows_per_group": lambda: C.mismatches(compared).select(
            "job_id", F.col("group_value").alias("item"), "source_count", "destination_count"),
        "history": lambda: C.history_differences(job, log, defaults=defaults).select(
            "job_id", F.col("version").cast("string").alias("item"), count.alias("source_count"),
            count.alias("destination_count")),
    }
    return {c: named.join(found[c](), "job_id").select(
        "batch", "job_id", F.lit(c).alias("check_name"), "item", "source_count", "destination_count")
        for c in failed}


def run_in_order(check_jobs: DataFrame, log: DataFrame, rows: DataFrame, report_path: str,
                 defaults: J.RunDefaults = J.DEFAULTS) -> None:
    """Validate one job after the other, by batch, seq and job_id. The verdicts of each job are
    added to the table at ``report_path`` as soon as it has run. At the first job that fails, raise
    :class:`ValidationFailed`; no later job is started."""
    order = J.resolve_check_jobs(check_jobs, defaults).select("batch", "seq", "job_id")
    for job_id in [r.job_id for r in order.orderBy("batch", "seq", "job_id").toLocalIterator()]:
        job = check_jobs.where(F.col("job_id") == job_id)
        own = of_jobs(job, rows, defaults)
        verdicts = validate_batch(job, log, own, defaults=defaults).collect()  # three rows at most
        check_jobs.sparkSession.createDataFrame(
            verdicts, "job_id bigint, check_name string, batch string, seq int, passed boolean, "
                      "discrepancies bigint").coalesce(1).write.mode("append").parquet(report_path)
        if failed := [v.check_name for v in verdicts if not v.passed]:
            raise ValidationFailed(job_id, report_path, differences(job, log, own, failed, defaults))


def validate_storage(spark, check_jobs: DataFrame, layout, compat: bool = False,
                     defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """``validate_batch`` for tables read straight from storage through ``layout``.

    All commit logs are read in one scan; data files are read only for live files and only in
    the group columns the checks need, so the scan is as narrow as the count checks.
    """
    from lakemirror.sources import delta_dir
    jobs = J.valid_check_jobs(check_jobs, defaults)
    sides = J.check_job_sides(jobs).select(*D.TABLE, "group_column").distinct().collect()
    tables = sorted({(r.account, r.container, r.table_path,
                      layout.uri(r.account, r.container, r.table_path)) for r in sides})
    columns = sorted({r.group_column for r in sides})
    log = D.materialize(delta_dir.read_logs(spark, tables))
    rows = delta_dir.read_rows(spark, log, tables, columns)
    return validate_batch(check_jobs, log, rows, compat=compat, defaults=defaults)
