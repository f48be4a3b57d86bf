"""Sync planning: decide per file whether a copy job must copy it.

The rule (first match wins), applied per relative path, case-sensitive:

==========================  ==================  =========================
condition                   action              effect
==========================  ==================  =========================
only in the destination     ``destination_only``  left alone, never deleted
only in the source          ``copy_new``          copied
source modified later       ``copy_newer``        overwritten
sizes differ                ``copy_resized``      overwritten (repairs truncated copies)
otherwise                   ``skip``              left alone
==========================  ==================  =========================

Both sides of every job are planned in one aggregation: each current file row is tagged with
the jobs and side its location serves (a join with the small job table) and all rows are grouped
by ``(job_id, rel_path)``. That is one shuffle for the whole batch instead of one full outer
join per job, and the key has one row per file, so a location with a large share of the files
still spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.functions.text import uri
from lakemirror.operators import jobs as J
from lakemirror.operators.listings import LOCATION, current_files

COPY_ACTIONS = ("copy_new", "copy_newer", "copy_resized")


def action_rule(in_src, in_dst, src_time, dst_time, src_size, dst_size):
    return (F.when(~in_src, F.lit("destination_only"))
            .when(~in_dst, F.lit("copy_new"))
            .when(src_time > dst_time, F.lit("copy_newer"))
            .when(src_size != dst_size, F.lit("copy_resized"))
            .otherwise(F.lit("skip")))


def plan_files(files: DataFrame, sides: DataFrame) -> DataFrame:
    """Plan rows for tagged files.

    ``files``: current file rows ``(account, container, root_path, rel_path, size_bytes,
    modified_at, ...)``; ``sides``: ``(job_id, side, account, container, root_path)``.
    Returns ``job_id, rel_path, source_bytes, destination_bytes, action`` plus the two
    modification times and checksums for callers that need them.
    """
    tagged = files.join(sides, LOCATION)
    is_src = F.col("side") == "source"
    is_dst = F.col("side") == "destination"
    agg = tagged.groupBy("job_id", "rel_path").agg(
        F.max(F.when(is_src, F.col("size_bytes"))).alias("source_bytes"),
        F.max(F.when(is_dst, F.col("size_bytes"))).alias("destination_bytes"),
        F.max(F.when(is_src, F.col("modified_at"))).alias("source_modified_at"),
        F.max(F.when(is_dst, F.col("modified_at"))).alias("destination_modified_at"),
        F.max(F.when(is_src, F.col("content_md5"))).alias("source_md5"),
        F.max(F.when(is_dst, F.col("content_md5"))).alias("destination_md5"),
        F.max(is_src).alias("_in_src"), F.max(is_dst).alias("_in_dst"))
    action = action_rule(F.col("_in_src"), F.col("_in_dst"), F.col("source_modified_at"),
                         F.col("destination_modified_at"), F.col("source_bytes"),
                         F.col("destination_bytes"))
    return agg.withColumn("action", action).drop("_in_src", "_in_dst")


def plan_jobs(copy_jobs: DataFrame, listings: DataFrame,
              defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Full plan of every valid copy job against the current listings."""
    jobs = J.valid_copy_jobs(copy_jobs, defaults)
    files = current_files(listings, dedupe=False).select(
        *LOCATION, "rel_path", "size_bytes", "modified_at", "content_md5")
    return plan_files(files, J.copy_job_sides(jobs))


def sync_plan(copy_jobs: DataFrame, listings: DataFrame,
              defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    return plan_jobs(copy_jobs, listings, defaults).select(
        "job_id", "rel_path", "source_bytes", "destination_bytes", "action")


def pending_copies(plan: DataFrame) -> DataFrame:
    """Plan rows that copy a file."""
    return plan.where(F.col("action").isin(*COPY_ACTIONS))


def plan_totals(plan: DataFrame) -> DataFrame:
    """Per job: files and bytes to copy, files skipped and destination-only files."""
    copy = F.col("action").isin(*COPY_ACTIONS)
    return plan.groupBy("job_id").agg(
        F.count(F.when(copy, 1)).alias("files_to_copy"),
        F.coalesce(F.sum(F.when(copy, F.col("source_bytes"))), F.lit(0)).cast("bigint")
         .alias("bytes_to_copy"),
        F.count(F.when(F.col("action") == "skip", 1)).alias("files_skipped"),
        F.count(F.when(F.col("action") == "destination_only", 1)).alias("files_destination_only"))


def job_plan_summary(jobs: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan totals for each given job, zero for jobs whose locations have no files."""
    totals = plan_totals(plan)
    cols = ["files_to_copy", "bytes_to_copy", "files_skipped", "files_destination_only"]
    out = jobs.join(totals, "job_id", "left")
    return out.select(*jobs.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                        for c in cols])


def batch_summary(copy_jobs: DataFrame, listings: DataFrame, batch: str,
                  defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Planned work of every valid job of one batch, in run order."""
    jobs = J.valid_copy_jobs(copy_jobs, defaults).where(F.col("batch") == batch)
    files = current_files(listings, dedupe=False).select(
        *LOCATION, "rel_path", "size_bytes", "modified_at", "content_md5")
    plan = plan_files(files, J.copy_job_sides(jobs))
    return job_plan_summary(jobs.select("job_id", "seq"), plan).orderBy("seq", "job_id")


def dataset_summary(copy_jobs: DataFrame, listings: DataFrame, job_id: int,
                    defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Planned work of one valid job, with its locations written ``account/container/path``."""
    jobs = J.valid_copy_jobs(copy_jobs, defaults).where(F.col("job_id") == F.lit(job_id))
    files = current_files(listings, dedupe=False).select(
        *LOCATION, "rel_path", "size_bytes", "modified_at", "content_md5")
    plan = plan_files(files, J.copy_job_sides(jobs))
    located = jobs.select("job_id",
                          uri(F.col("src_account"), F.col("src_container"), F.col("src_path"))
                          .alias("src_uri"),
                          uri(F.col("dst_account"), F.col("dst_container"), F.col("dst_path"))
                          .alias("dst_uri"))
    return job_plan_summary(located, plan)


def copy_phases(plan: DataFrame) -> DataFrame:
    """Order planned copies so a Delta replica stays readable while it is copied.

    Phase 1: data and other files; phase 2: ``_delta_log`` entries, by commit version (the
    leading digits of the file name); phase 3: the ``_delta_log/_last_checkpoint`` pointer.
    """
    p = F.col("rel_path")
    last_cp = (p == "_delta_log/_last_checkpoint") | p.endswith("/_delta_log/_last_checkpoint")
    in_log = (p == "_delta_log") | p.startswith("_delta_log/") | p.contains("/_delta_log/") \
        | p.endswith("/_delta_log")
    phase = F.when(last_cp, 3).when(in_log, 2).otherwise(1)
    name = F.element_at(F.split(p, "/"), -1)
    digits = F.regexp_extract(name, r"^([0-9]+)", 1)
    version = F.when((phase == 2) & (digits != ""), digits.try_cast("bigint"))
    return pending_copies(plan).select(
        "job_id", "rel_path", phase.cast("int").alias("phase"),
        version.cast("bigint").alias("log_version"))


def largest_pending(plan: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest files each job still has to copy. The rank filter is applied per input
    partition before the shuffle as well, so a job with most of the files stays cheap."""
    w = Window.partitionBy("job_id").orderBy(F.desc("source_bytes"), F.col("rel_path"))
    return (pending_copies(plan).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("job_id", F.col("rank").cast("int").alias("rank"), "rel_path",
                    "source_bytes", "action"))


def checksum_mismatches(plan: DataFrame) -> DataFrame:
    """Files on both sides with equal size but different content checksums."""
    return (plan.where(F.col("source_bytes").isNotNull() & F.col("destination_bytes").isNotNull()
                       & (F.col("source_bytes") == F.col("destination_bytes"))
                       & (F.lower("source_md5") != F.lower("destination_md5")))
            .select("job_id", "rel_path", F.col("source_bytes").alias("size_bytes"),
                    "source_md5", "destination_md5"))


def leftover_partials(copy_jobs: DataFrame, listings: DataFrame, suffix: str = ".partial",
                      defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Files ending in ``suffix`` in each valid job's destination: temporary names left by
    interrupted copies."""
    jobs = J.valid_copy_jobs(copy_jobs, defaults)
    dst = J.copy_job_sides(jobs).where("side = 'destination'").drop("side")
    files = current_files(listings).where(F.col("rel_path").endswith(suffix))
    return files.join(dst, LOCATION).select("job_id", "rel_path", "size_bytes", "modified_at")


def restart_plan(copy_jobs: DataFrame, listings: DataFrame, events: DataFrame,
                 defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """What a resumed sync must still copy, for jobs with a stopped run.

    The plan is recomputed from the destination as it stands, so files the stopped run finished
    are skipped; the outcome of each file's latest attempt is attached for diagnosis.
    """
    stopped = events.where(F.col("outcome") == "started").select("job_id").distinct()
    plan = pending_copies(plan_jobs(copy_jobs, listings, defaults)).join(stopped, "job_id",
                                                                          "left_semi")
    last = (events.groupBy("job_id", "rel_path")
            .agg(F.max(F.struct("started_at", "attempt", "outcome")).alias("_l"))
            .select("job_id", "rel_path", F.col("_l.outcome").alias("last_outcome")))
    return plan.join(last, ["job_id", "rel_path"], "left").select(
        "job_id", "rel_path", "action", "source_bytes", "last_outcome")


def folders_above(path):
    """Proper '/'-prefixes of a path, plus '' for the container root when the path is not ''."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(path == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(0), n - 1),
                    lambda k: F.when(k == 0, F.lit("")).otherwise(
                        F.array_join(F.slice(parts, 1, k), "/"))))


def destination_conflicts(copy_jobs: DataFrame, defaults: J.RunDefaults = J.DEFAULTS
                          ) -> DataFrame:
    """Per valid copy job with a conflict: other jobs writing the same destination
    (``shared_destination``), writing inside it or above it (``nested_destinations``), and
    reading a source that overlaps it (``overlapping_sources``: equal, inside or above).

    Overlaps are counted through the path prefixes of every location, one row per (job,
    prefix), joined with per-location counts; no pairs of jobs are formed, so a destination that
    many jobs share costs no more than one that one job uses.
    """
    jobs = J.valid_copy_jobs(copy_jobs, defaults)
    key = ["account", "container", "path"]

    def located(col_a, col_c, col_p, kind):
        return jobs.select("job_id", F.col(col_a).alias("account"),
                           F.col(col_c).alias("container"), F.col(col_p).alias("path"),
                           F.lit(kind).alias("kind"))

    dst = located("dst_account", "dst_container", "dst_path", "dst")
    src = located("src_account", "src_container", "src_path", "src")
    both = dst.unionByName(src)
    exact = both.groupBy(*key).agg(
        F.count(F.when(F.col("kind") == "dst", 1)).alias("dst_here"),
        F.count(F.when(F.col("kind") == "src", 1)).alias("src_here"))
    below = (both.select("kind", "account", "container",
                         F.explode(folders_above(F.col("path"))).alias("path"))
             .groupBy(*key).agg(F.count(F.when(F.col("kind") == "dst", 1)).alias("dst_below"),
                                F.count(F.when(F.col("kind") == "src", 1)).alias("src_below")))
    here = dst.join(exact, key, "left").join(below, key, "left").fillna(
        0, ["dst_here", "src_here", "dst_below", "src_below"])
    above = (dst.select("job_id", "account", "container",
                        F.explode(folders_above(F.col("path"))).alias("path"))
             .join(exact, key).groupBy("job_id")
             .agg(F.sum("dst_here").alias("dst_above"), F.sum("src_here").alias("src_above")))
    # A job's own source overlapping its own destination is not a conflict with another job.
    own = jobs.select(
        "job_id",
        ((F.col("src_account") == F.col("dst_account"))
         & (F.col("src_container") == F.col("dst_container"))
         & ((F.col("src_path") == F.col("dst_path"))
            | (F.col("dst_path") == "") | (F.col("src_path") == "")
            | F.col("src_path").startswith(F.concat(F.col("dst_path"), F.lit("/")))
            | F.col("dst_path").startswith(F.concat(F.col("src_path"), F.lit("/")))))
        .cast("int").alias("_own"))
    out = (here.join(above, "job_id", "left").join(own, "job_id").fillna(0, ["dst_above",
                                                                              "src_above"])
           .select("job_id",
                   (F.col("dst_here") - 1).cast("bigint").alias("shared_destination"),
                   (F.col("dst_below") + F.col("dst_above")).cast("bigint")
                   .alias("nested_destinations"),
                   (F.col("src_here") + F.col("src_below") + F.col("src_above") - F.col("_own"))
                   .cast("bigint").alias("overlapping_sources")))
    return out.where((F.col("shared_destination") > 0) | (F.col("nested_destinations") > 0)
                     | (F.col("overlapping_sources") > 0))
