"""Mend table copies: what to copy again, and up to which moment all copies of a batch agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.operators import compare as C
from lakemirror.operators import delta_log as D
from lakemirror.operators import jobs as J
from lakemirror.operators import snapshot as S
from lakemirror.operators import validate as V
from lakemirror.session import checkpoint_root

TABLE = D.TABLE


def _content(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Number of rows per ``keys`` and two sums of row hashes. Together they tell whether two sets of
    rows are equal, repeats included, so rows shrink to one line per file before any shuffle."""
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    exact = "decimal(38,0)"
    return df.groupBy(*keys).agg(F.struct(
        F.count("*"), F.sum(F.xxhash64(*values).cast(exact)),
        F.sum(F.xxhash64(F.lit(1), *reversed(values)).cast(exact))).alias("content"))


def repair_plan(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Files to copy again or delete so that each failed copy of a readable table passes: ``job_id,
    rel_path`` and ``action`` (``copy_missing``, ``copy_changed``, ``delete_extra``)."""
    failed = V.job_verdicts(V.validate_batch(check_jobs, log, rows, defaults=defaults)).where("not passed")
    # Used several times below: without the checkpoint, each use would validate all copies again.
    checkpoint_root(check_jobs.sparkSession)
    failed = failed.select("job_id").checkpoint()
    sides = J.check_job_sides(J.valid_check_jobs(check_jobs, defaults).join(
        failed, "job_id", "left_semi")).drop("group_column")
    readable = D.readable_tables(log).select(*TABLE)
    sound = sides.where("side = 'source'").join(readable, TABLE, "left_semi").select("job_id")
    sides = sides.join(sound, "job_id", "left_semi")

    def lined_up(found: DataFrame) -> DataFrame:
        at_source = F.col("side") == "source"
        return found.groupBy("job_id", "rel_path").agg(
            F.max(F.when(at_source, F.col("content"))).alias("s"), F.max(F.when(~at_source, F.col("content"))).alias("d"))

    commits = _content(D.distinct_lines(log), [*TABLE, "version"], ["line_no", "action"]).withColumn(
        "rel_path", F.format_string("_delta_log/%020d.json", "version"))
    files = _content(rows, [*TABLE, "file_path"], S.value_columns(rows)).withColumnRenamed("file_path", "rel_path")
    live = sides.where("side = 'source'").join(S.live_file_keys(log), TABLE).select(
        "job_id", F.col("file_path").alias("rel_path"))
    changed = lined_up(commits.join(sides, TABLE)).unionByName(
        lined_up(files.join(sides, TABLE)).join(live, ["job_id", "rel_path"], "left_semi"))
    is_commit = F.col("rel_path").startswith("_delta_log/")
    action = (F.when(F.col("d").isNull(), "copy_missing")
              .when(F.col("s").isNull() & is_commit, "delete_extra").otherwise("copy_changed"))
    return changed.where(~F.col("s").eqNullSafe(F.col("d"))).select("job_id", "rel_path", action.alias("action"))


def consistent_snapshot(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                        defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """The moment up to which all copies of a batch are complete, and each copy as it was then.

    ``complete_before`` is the time of the earliest source commit that a copy of the batch lacks (NULL
    if none does). ``version`` is the last one of a copy before which no commit is that late; NULL if
    the first one is. ``row_count`` and ``missing_files`` (live files without rows) are of that version.
    """
    jobs = C.readable_jobs(check_jobs, log, defaults)
    millis = F.col("a.commitInfo")["timestamp"].try_cast("bigint")
    times = D.parse(log).groupBy(*TABLE, "version").agg(F.timestamp_millis(F.min(millis)).alias("at"))
    placed = J.check_job_sides(jobs).drop("group_column").join(
        jobs.select("job_id", "batch", "destination_version"), "job_id").join(times, TABLE)
    lacking = placed.where("side = 'source' and version > destination_version").groupBy("batch").agg(
        F.min("at").alias("complete_before"))
    ends = jobs.select("job_id", "batch", "destination_version").join(
        lacking.withColumnRenamed("batch", "_batch"), F.col("batch").eqNullSafe(F.col("_batch")), "left")
    late = placed.where("side = 'destination'").join(ends.select("job_id", "complete_before"), "job_id").where(
        F.col("at") >= F.col("complete_before")).groupBy("job_id").agg((F.min("version") - 1).alias("_before"))
    ends = ends.join(late, "job_id", "left").withColumn("version", F.coalesce("_before", "destination_version"))

    copies = J.check_job_sides(jobs).where("side = 'destination'").select("job_id", *TABLE)
    live = (D.file_actions(D.parse(log)).join(copies, TABLE)
            .join(ends.select("job_id", F.col("version").alias("end")), "job_id").where("version <= end")
            .groupBy("job_id", *TABLE, F.col("path").alias("file_path"))
            .agg(F.max_by("is_add", F.struct("version", "line_no")).alias("live")).where("live"))
    held = live.join(S.file_counts(rows), [*TABLE, "file_path"], "left").groupBy("job_id").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("n").isNull()).alias("missing"))
    return ends.join(held, "job_id", "left").select(
        "job_id", "batch", "complete_before", F.when(F.col("version") >= 0, F.col("version")).alias("version"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing_files"))
