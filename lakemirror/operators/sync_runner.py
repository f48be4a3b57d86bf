"""Run copy jobs against storage: list both sides, plan, copy in replica-safe phases, report.

Jobs of a batch run one after another in ``seq`` order; with ``fail_fast`` the batch stops at
the first job with a failed file (earlier copies are kept, nothing is undone). Within a job the
copy runs in three phases so a Delta replica stays readable throughout: data files, then
``_delta_log`` commits in version order, then the ``_last_checkpoint`` pointer; the log phases
are skipped when a data file failed. Destination files are never deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.operators import copy as CP
from lakemirror.operators import jobs as J
from lakemirror.operators import sync as SY
from lakemirror.sources.storage import StorageLayout, list_tree, listing_rows


class SyncFailed(RuntimeError):
    """A job had failed files; ``report`` holds the summaries of the jobs run so far."""

    def __init__(self, message, report):
        super().__init__(message)
        self.report = report


@dataclass
class JobResult:
    job_id: int
    plan: DataFrame
    results: DataFrame
    summary: DataFrame


def plan_location(spark: SparkSession, src_uri: str, dst_uri: str) -> DataFrame:
    """Plan rows for one source and destination URI."""
    source = list_tree(spark, src_uri, must_exist=True).where(~F.col("rel_path").rlike(CP.OWN_TEMP_FILES))
    src = listing_rows(source, "s", "c", "src")
    dst = listing_rows(list_tree(spark, dst_uri), "d", "c", "dst")
    sides = spark.createDataFrame([(0, "source", "s", "c", "src"),
                                   (0, "destination", "d", "c", "dst")],
                                  "job_id long, side string, account string, container string, "
                                  "root_path string")
    return SY.plan_files(src.unionByName(dst), sides)


def sync_location(spark: SparkSession, src_uri: str, dst_uri: str, results_path: str,
                  tasks: int | None = None) -> JobResult:
    """Sync one location pair; results are stored under ``results_path``, one folder a phase.

    Phases with nothing to copy are skipped without starting a Spark job for them. The plan is
    checkpointed to the shared checkpoint folder first: should an executor be lost, Spark reads
    the plan back instead of listing storage again and possibly planning something different.
    """
    from lakemirror.session import checkpoint_root
    checkpoint_root(spark)
    plan = plan_location(spark, src_uri, dst_uri).checkpoint()
    phased = (SY.copy_phases(plan.withColumn("job_id", F.lit(0)))
              .join(plan.select("rel_path", "action", "source_bytes"), "rel_path"))
    pending = {r.phase: r.n for r in phased.groupBy("phase").agg(F.count(F.lit(1)).alias("n"))
               .collect()}
    parts, ok = [], []

    def run(phase, **kw):
        if not pending.get(phase):
            return True
        if not all(ok):
            none = F.lit(None).cast("timestamp")
            parts.append(phased.where(F.col("phase") == phase).select(
                "rel_path", "action", F.lit("not_run").alias("outcome"), F.lit(0).cast("bigint").alias("bytes_copied"),
                none.alias("started_at"), none.alias("finished_at"), F.lit("an earlier phase failed").alias("error")))
            return False
        stored = CP.store_results(
            CP.copy_files(phased.where(F.col("phase") == phase), src_uri, dst_uri, **kw),
            f"{results_path}/phase={phase}")
        parts.append(stored)
        return stored.where(F.col("outcome") == "failed").isEmpty()

    # Commits of each table in version order: a reader listing the log never sees a later
    # commit without the earlier ones; the pointer to the last checkpoint comes last.
    ok.append(run(1, tasks=tasks))
    ok.append(run(2, tasks=tasks, order_by=["log_version", "rel_path"]))
    run(3, tasks=1)
    if parts:
        results = parts[0]
        for p in parts[1:]:
            results = results.unionByName(p)
    else:
        results = spark.createDataFrame([], CP.RESULT_SCHEMA)
    return JobResult(0, plan, results, CP.summarize(results, plan))


def sync_jobs(spark: SparkSession, copy_jobs: DataFrame, layout: StorageLayout, results_root: str,
              batch: str | None = None, fail_fast: bool = True,
              defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Run the valid jobs (of one batch, if given) in seq order and return their summaries; an
    invalid job is not run and has the reason as its status.

    The job list is small; it is read on the driver to run the jobs one after another, while
    each job's listing and copying run on the executors.
    """
    jobs = J.resolve_copy_jobs(copy_jobs, defaults)
    if batch is not None:
        jobs = jobs.where(F.col("batch") == batch)
    zero = F.lit(0).cast("bigint")
    summaries = [jobs.where(~F.col("valid")).select(
        "job_id", F.concat(F.lit("Rejected: "), "reason").alias("status"),
        *[zero.alias(c) for c in ("files_copied", "files_skipped", "files_failed", "bytes_copied")],
        F.lit(0.0).alias("elapsed_seconds"))]
    jobs = jobs.where("valid")
    for job in jobs.orderBy("seq", "job_id").collect():
        src = layout.uri(job.src_account, job.src_container, job.src_path)
        dst = layout.uri(job.dst_account, job.dst_container, job.dst_path)
        res = sync_location(spark, src, dst, f"{results_root.rstrip('/')}/job_id={job.job_id}")
        summary = res.summary.select(F.lit(job.job_id).cast("bigint").alias("job_id"), "*")
        summaries.append(summary)
        row = summary.first()
        if fail_fast and row.files_failed > 0:
            report = _union(summaries)
            raise SyncFailed(f"copy job {job.job_id} failed {row.files_failed} files",
                             report.collect())
    return _union(summaries)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
