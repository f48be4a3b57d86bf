"""The order in which the jobs of a migration can run.

A job depends on every other copy job that writes what it reads. Many jobs can share a folder, so
jobs are never paired: a copy job is listed once at its destination and once at each folder above it,
and a job finds its writers by looking up the folder it reads and those above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.functions.text import clean_path
from lakemirror.operators import jobs as J
from lakemirror.operators.sync import folders_above
from lakemirror.session import checkpointed

JOB = ["kind", "job_id"]
PLACE = ["account", "container", "path"]
SPOT = ["match", *PLACE]


def _inside(inner: str, outer: str):
    """Whether location ``inner`` equals ``outer`` or lies below it."""
    a, b = F.col(f"{inner}.path"), F.col(f"{outer}.path")
    return ((F.col(f"{inner}.account") == F.col(f"{outer}.account"))
            & (F.col(f"{inner}.container") == F.col(f"{outer}.container"))
            & ((b == "") | (a == b) | a.startswith(F.concat(b, F.lit("/")))))


def _place(account, container, path):
    return F.struct(F.col(account).alias("account"), F.col(container).alias("container"), path.alias("path"))


def run_order(copy_jobs: DataFrame, check_jobs: DataFrame, defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """``kind, job_id, depends_on, step`` of every valid copy job and table check.

    ``step`` is 1 for jobs that depend on none, else one more than the greatest step among those they
    depend on; NULL for jobs on a cycle and all that depend on one. One pass over the unfinished jobs
    is made for each step.
    """
    copies = J.valid_copy_jobs(copy_jobs, defaults).select(
        F.lit("copy").alias("kind"), "job_id", _place("src_account", "src_container", F.col("src_path")).alias("a"),
        _place("dst_account", "dst_container", F.col("dst_path")).alias("to"))
    checks = J.valid_check_jobs(check_jobs, defaults).select(
        F.lit("check").alias("kind"), "job_id",
        _place("source_account", "source_container", clean_path(F.col("source_directory"))).alias("a"),
        _place("destination_account", "destination_container", clean_path(F.col("destination_directory"))).alias("b"))
    # Of two nested tables the outer one alone has all writers of both.
    read = (F.when(_inside("b", "a"), F.array("a")).when(_inside("a", "b"), F.array("b"))
            .otherwise(F.array("a", "b")))
    jobs = checkpointed(copies.select(*JOB, F.array("a").alias("reads"),
                          (_inside("a", "to") | _inside("to", "a")).cast("int").alias("own"))
            .unionByName(checks.select(*JOB, read.alias("reads"), F.lit(0).alias("own"))))

    place = jobs.select(*JOB, F.explode("reads").alias("r")).select(*JOB, "r.*")
    at_or_above = F.explode(F.array_append(folders_above(F.col("path")), F.col("path"))).alias("path")
    lookups = checkpointed(place.select(*JOB, F.lit("at").alias("match"), "account", "container", at_or_above)
               .unionByName(place.withColumn("match", F.lit("below"))).distinct())
    target = copies.select(*JOB, "to.*")
    writers = checkpointed(target.withColumn("match", F.lit("at"))
               .unionByName(target.select(*JOB, F.lit("below").alias("match"), "account", "container",
                                          F.explode(folders_above(F.col("path"))).alias("path"))))

    def open_dependencies(left: DataFrame) -> DataFrame:
        """Jobs of ``left`` with the number of other jobs of ``left`` that they depend on."""
        found = writers.join(left.select(*JOB), JOB, "left_semi").groupBy(*SPOT).agg(F.count("*").alias("n"))
        waits = lookups.join(found, SPOT).groupBy(*JOB).agg(F.sum("n").alias("n"))
        return left.select(*JOB, "own").join(waits, JOB, "left").select(
            *JOB, "own", (F.coalesce("n", F.lit(0)) - F.col("own")).alias("open"))

    first = left = checkpointed(open_dependencies(jobs))
    done, step, size = None, 1, left.count()
    while size:
        ready = left.where("open = 0").select(*JOB, F.lit(step).alias("step"))
        done = ready if done is None else done.unionByName(ready)
        waiting = left.where("open > 0")
        rest = waiting.count()
        if rest in (0, size):
            break
        left, step, size = checkpointed(open_dependencies(waiting)), step + 1, rest
    steps = first.select(*JOB, F.col("open").alias("depends_on"))
    if done is None:
        return steps.withColumn("step", F.lit(None).cast("int"))
    return steps.join(done, JOB, "left")
