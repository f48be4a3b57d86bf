"""One status row per dataset across copying and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.functions.text import clean_path
from lakemirror.operators import jobs as J
from lakemirror.operators.listings import current_files
from lakemirror.operators import sync as SY
from lakemirror.operators import transfers as TR
from lakemirror.operators import validate as V


def status_board(copy_jobs: DataFrame, check_jobs: DataFrame, listings: DataFrame,
                 events: DataFrame, log: DataFrame, rows: DataFrame,
                 defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Per valid copy job: its last run (latest first start) and that run's status, files still
    to copy, and whether the table check of the same locations passed (NULL without one)."""
    jobs = J.valid_copy_jobs(copy_jobs, defaults)
    summary = TR.run_summary(events)
    starts = (TR.distinct_events(events).groupBy("job_id", "run_id")
              .agg(F.min("started_at").alias("_start")))
    last = (starts.groupBy("job_id").agg(F.max(F.struct("_start", "run_id")).alias("_l"))
            .select("job_id", F.col("_l.run_id").alias("last_run_id")))
    last = last.join(summary.select(F.col("run_id").alias("last_run_id"),
                                    F.col("status").alias("last_run_status")),
                     "last_run_id", "left")
    plan = SY.plan_files(
        SY.current_files(listings, dedupe=False).select(
            "account", "container", "root_path", "rel_path", "size_bytes", "modified_at",
            "content_md5"),
        J.copy_job_sides(jobs))
    pending = SY.plan_totals(plan).select("job_id", F.col("files_to_copy").alias("pending_files"))
    checks = J.valid_check_jobs(check_jobs, defaults)
    verdicts = V.job_verdicts(V.validate_batch(check_jobs, log, rows, defaults=defaults))
    keyed = checks.select(
        F.col("job_id").alias("check_job_id"),
        F.col("source_account").alias("src_account"),
        F.trim(F.col("source_container")).alias("src_container"),
        clean_path(F.col("source_directory")).alias("src_path"),
        F.col("destination_account").alias("dst_account"),
        F.trim(F.col("destination_container")).alias("dst_container"),
        clean_path(F.col("destination_directory")).alias("dst_path"))
    loc = ["src_account", "src_container", "src_path", "dst_account", "dst_container", "dst_path"]
    check_pass = (jobs.select("job_id", *loc).join(keyed, loc)
                  .join(verdicts.select(F.col("job_id").alias("check_job_id"),
                                        F.col("passed").alias("_p")), "check_job_id", "left")
                  .groupBy("job_id")
                  .agg(F.bool_and(F.coalesce(F.col("_p"), F.lit(False))).alias("check_passed")))
    return (jobs.select("job_id").join(last, "job_id", "left").join(pending, "job_id", "left")
            .join(check_pass, "job_id", "left")
            .select("job_id", "last_run_id", "last_run_status",
                    F.coalesce("pending_files", F.lit(0)).cast("bigint").alias("pending_files"),
                    "check_passed"))


def unvalidated_tables(copy_jobs: DataFrame, check_jobs: DataFrame, listings: DataFrame,
                       defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Delta tables that copy jobs copy but no valid table check covers.

    A table is found by its ``_delta_log`` folder in the current listing of a job's source, at
    the job's root or anywhere below it; its replica sits at the same relative path under the
    job's destination. Only log entries are scanned for, and the tables found are few, so the
    checks are matched with a join on the small table list.
    """
    jobs = J.valid_copy_jobs(copy_jobs, defaults)
    logs = (current_files(listings, dedupe=False)
            .where(F.col("rel_path").startswith("_delta_log/")
                   | F.col("rel_path").contains("/_delta_log/"))
            .select("account", "container", "root_path",
                    F.regexp_replace("rel_path", r"/?_delta_log/.*$", "").alias("sub"))
            .distinct())
    src = jobs.select("job_id", F.col("src_account").alias("account"),
                      F.col("src_container").alias("container"),
                      F.col("src_path").alias("root_path"), "dst_account", "dst_container",
                      "dst_path")
    def under(base, sub):
        return F.when(sub == "", base).otherwise(F.concat_ws("/", base, sub))
    tables = logs.join(src, ["account", "container", "root_path"]).select(
        "job_id", F.col("account").alias("src_account"), F.col("container").alias("src_container"),
        under(F.col("root_path"), F.col("sub")).alias("src_table_path"), "dst_account",
        "dst_container", under(F.col("dst_path"), F.col("sub")).alias("dst_table_path"))
    checks = J.valid_check_jobs(check_jobs, defaults).select(
        F.col("source_account").alias("src_account"),
        F.trim("source_container").alias("src_container"),
        clean_path(F.col("source_directory")).alias("src_table_path"),
        F.col("destination_account").alias("dst_account"),
        F.trim("destination_container").alias("dst_container"),
        clean_path(F.col("destination_directory")).alias("dst_table_path"))
    keys = ["src_account", "src_container", "src_table_path", "dst_account", "dst_container",
            "dst_table_path"]
    return tables.join(checks, keys, "left_anti").select("job_id", *keys)
