"""Job lists: apply defaults, validate, and quarantine the jobs that cannot run.

A copy job names a source and a destination location (account, container, path); a check job
names a Delta table and its replica plus the column whose per-value row counts must agree.
Rejected jobs are kept with a reason instead of being dropped, so a run reports them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.functions.text import clean_path, is_blank, trim_blanks


@dataclass(frozen=True)
class RunDefaults:
    """Accounts used when a job leaves its own empty, and the default group column."""

    source_account: str = "stlakesrc01"
    destination_account: str = "stlakedst01"
    group_column: str = "date"


DEFAULTS = RunDefaults()

COPY_JOB_COLUMNS = ["job_id", "batch", "seq", "src_account", "src_container", "src_path",
                    "dst_account", "dst_container", "dst_path", "valid", "reason"]
CHECK_JOB_COLUMNS = ["job_id", "batch", "seq", "source_account", "source_container",
                     "source_directory", "destination_account", "destination_container",
                     "destination_directory", "group_column", "valid", "reason"]


def resolve_copy_jobs(copy_jobs: DataFrame, defaults: RunDefaults = DEFAULTS) -> DataFrame:
    """One row per distinct job_id with resolved locations, ``valid`` and ``reason``.

    NULL or blank accounts take the run default; a NULL destination path takes the source path;
    paths are trimmed of white space and then of leading and trailing '/'; containers are trimmed
    and keep their case. A job is valid with non-blank containers and source path; the source
    path is checked first (``empty_source_path``, then ``empty_container``).
    """
    jobs = copy_jobs.dropDuplicates(["job_id"])
    src_path = clean_path(F.col("src_path"))
    dst_path = clean_path(F.coalesce(F.col("dst_path"), F.col("src_path")))
    src_container = trim_blanks(F.col("src_container"))
    dst_container = trim_blanks(F.col("dst_container"))
    reason = (F.when(is_blank(src_path), F.lit("empty_source_path"))
              .when(is_blank(src_container) | is_blank(dst_container), F.lit("empty_container")))
    return jobs.select(
        "job_id", "batch", "seq",
        F.when(is_blank(F.col("src_account")), F.lit(defaults.source_account))
         .otherwise(F.col("src_account")).alias("src_account"),
        src_container.alias("src_container"),
        src_path.alias("src_path"),
        F.when(is_blank(F.col("dst_account")), F.lit(defaults.destination_account))
         .otherwise(F.col("dst_account")).alias("dst_account"),
        dst_container.alias("dst_container"),
        dst_path.alias("dst_path"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_copy_jobs(copy_jobs: DataFrame, defaults: RunDefaults = DEFAULTS) -> DataFrame:
    return resolve_copy_jobs(copy_jobs, defaults).where("valid")


def resolve_check_jobs(check_jobs: DataFrame, defaults: RunDefaults = DEFAULTS) -> DataFrame:
    """One row per distinct job_id with resolved table locations and group column.

    NULL accounts take the run default, while an empty or blank account is kept and makes the
    check invalid (``empty_account``). NULL destination container or directory take the
    source's; NULL group column takes the default (``date``).
    """
    jobs = check_jobs.dropDuplicates(["job_id"])
    src_acct = F.coalesce(F.col("source_account"), F.lit(defaults.source_account))
    dst_acct = F.coalesce(F.col("destination_account"), F.lit(defaults.destination_account))
    reason = F.when(is_blank(src_acct) | is_blank(dst_acct), F.lit("empty_account"))
    return jobs.select(
        "job_id", "batch", "seq",
        src_acct.alias("source_account"),
        F.col("source_container"),
        F.col("source_directory"),
        dst_acct.alias("destination_account"),
        F.coalesce("destination_container", "source_container").alias("destination_container"),
        F.coalesce("destination_directory", "source_directory").alias("destination_directory"),
        F.coalesce(F.col("group_column"), F.lit(defaults.group_column)).alias("group_column"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_check_jobs(check_jobs: DataFrame, defaults: RunDefaults = DEFAULTS) -> DataFrame:
    return resolve_check_jobs(check_jobs, defaults).where("valid")


def copy_job_sides(jobs: DataFrame) -> DataFrame:
    """Both locations of each resolved copy job as rows ``(job_id, side, account, container,
    root_path)`` with side ``source`` or ``destination``."""
    src = jobs.select("job_id", F.lit("source").alias("side"), F.col("src_account").alias("account"),
                      F.col("src_container").alias("container"),
                      F.col("src_path").alias("root_path"))
    dst = jobs.select("job_id", F.lit("destination").alias("side"),
                      F.col("dst_account").alias("account"),
                      F.col("dst_container").alias("container"),
                      F.col("dst_path").alias("root_path"))
    return src.unionByName(dst)


def check_job_sides(jobs: DataFrame) -> DataFrame:
    """Both tables of each resolved check job as rows ``(job_id, side, account, container,
    table_path, group_column)``."""
    src = jobs.select("job_id", F.lit("source").alias("side"),
                      F.col("source_account").alias("account"),
                      F.col("source_container").alias("container"),
                      F.col("source_directory").alias("table_path"), "group_column")
    dst = jobs.select("job_id", F.lit("destination").alias("side"),
                      F.col("destination_account").alias("account"),
                      F.col("destination_container").alias("container"),
                      F.col("destination_directory").alias("table_path"), "group_column")
    return src.unionByName(dst)
