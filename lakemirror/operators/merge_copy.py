"""Bring a table's later changes into a copy that has taken changes of its own.

Source and copy are compared with their common base: the source as it was when both histories were last
equal. Where only one side changed a row, that side's rows win; where both did, the copy's stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.operators import compare as C
from lakemirror.operators import delta_log as D
from lakemirror.operators import jobs as J
from lakemirror.operators import snapshot as S
from lakemirror.session import checkpointed

TABLE = D.TABLE
_SIDES = ("source", "copy", "base")


def _files(jobs: DataFrame, resume: DataFrame, log: DataFrame) -> DataFrame:
    """Files of each job's source, copy and base, a file of several of them once."""
    sides = J.check_job_sides(jobs).select("job_id", "side", *TABLE)
    live = sides.join(S.live_file_keys(log), TABLE).withColumn(
        "side", F.when(F.col("side") == "source", "source").otherwise("copy"))
    base = (D.file_actions(D.parse(log)).join(sides.where("side = 'source'").join(resume, "job_id"), TABLE)
            .where(F.col("version") <= F.col("resume_after_version"))
            .groupBy("job_id", *TABLE, F.col("path").alias("file_path"))
            .agg(F.max_by("is_add", F.struct("version", "line_no")).alias("live")).where("live")
            .select("job_id", F.lit("base").alias("side"), *TABLE, "file_path"))
    return live.unionByName(base).groupBy("job_id", *TABLE, "file_path").agg(
        *[F.max((F.col("side") == side).cast("int")).alias(f"in_{side}") for side in _SIDES])


def merge_copies(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                 defaults: J.RunDefaults = J.DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """The merged copy of each valid job with two readable tables, and the conflicts.

    Rows are matched by ``row_id`` and compared with all their values and repeats. The first frame has
    ``job_id``, the row's values and ``conflict``; the second each side's rows of every conflict, with their
    number as ``copies``.
    """
    jobs = C.readable_jobs(check_jobs, log, defaults)
    resume = C.resume_version(check_jobs, log, defaults).select("job_id", "resume_after_version")
    values = S.value_columns(rows)
    counted = (rows.join(_files(jobs, resume, log), [*TABLE, "file_path"]).groupBy("job_id", *values)
               .agg(*[F.sum(f"in_{side}").alias(side) for side in _SIDES]))
    row = Window.partitionBy("job_id", "row_id")

    def same(a, b):
        return F.min((F.col(a) == F.col(b)).cast("int")).over(row) == 1

    compared = checkpointed(counted.withColumn("settled", same("source", "base") | same("source", "copy"))
                            .withColumn("untouched", same("copy", "base")))
    conflict = ~F.col("settled") & ~F.col("untouched")
    number = F.when(~F.col("settled") & F.col("untouched"), F.col("source")).otherwise(F.col("copy"))
    merged = (compared.withColumn("conflict", conflict).withColumn("_n", number).where("_n > 0")
              .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).select("job_id", *values, "conflict"))
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("copies")) for s in _SIDES[:2]]))
    conflicts = (compared.where(conflict).select("job_id", *values, sides.alias("_s"))
                 .select("job_id", "_s.side", *values, "_s.copies").where("copies > 0"))
    return merged, conflicts
