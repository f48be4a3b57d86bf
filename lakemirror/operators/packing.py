"""Balanced copy tasks: spread each job's planned files over a fixed number of tasks.

Files of a job are laid end to end in a fixed order and file ``f`` goes to task
``floor(tasks * start(f) / job_bytes)``, where ``start(f)`` is the byte offset at which it
begins. Every task then receives the files starting inside one ``job_bytes / tasks`` stretch, so
its total is at most ``job_bytes / tasks`` plus the largest file.

The offsets are a prefix sum per job, computed in two levels so no task ever has to hold a whole
job: files are split into chunks by a hash of their path (more chunks for larger jobs), chunk
totals give each chunk's offset (a small table), and a running sum inside each chunk gives the
rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pack(files: DataFrame, tasks: int = 64, key: str = "job_id", item: str = "rel_path",
         size: str = "source_bytes", rows_per_chunk: int = 50_000) -> DataFrame:
    """``files`` with one more column ``task`` in ``0 .. tasks-1``."""
    per_job = files.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                     F.sum(F.coalesce(F.col(size), F.lit(0))).alias("_total"))
    chunks = F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_chunk)), F.lit(1))
    p = (files.join(per_job, key)
         .withColumn("_chunk", F.pmod(F.xxhash64(F.col(item)), chunks))
         .withColumn("_size", F.coalesce(F.col(size), F.lit(0))))
    chunk_sums = p.groupBy(key, "_chunk").agg(F.sum("_size").alias("_chunk_bytes"))
    offsets = chunk_sums.withColumn(
        "_offset",
        F.coalesce(F.sum("_chunk_bytes").over(
            Window.partitionBy(key).orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy(key, "_chunk").orderBy(item).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (p.withColumn("_before", F.coalesce(F.sum("_size").over(inner), F.lit(0)))
              .join(offsets.select(key, "_chunk", "_offset"), [key, "_chunk"]))
    task = F.when(F.col("_total") > 0,
                  F.least(F.lit(tasks - 1), F.expr(f"(_offset + _before) * {tasks} div _total"))
                  ).otherwise(F.lit(0))
    return placed.withColumn("task", task.cast("int")).drop(
        "_n", "_total", "_chunk", "_size", "_before", "_offset")
