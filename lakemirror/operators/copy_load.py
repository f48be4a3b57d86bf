"""How an account's throughput depends on the number of files copied to it at once.

Attempts overlap, so their count and their summed transfer rate change at every start and end. The
two are running sums over the ordered changes. All copies may go to one account, so no task sums a
whole account: the changes are cut into ranges of time, each range starts from the totals of those
before it, and only these few totals are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.operators import jobs as J
from lakemirror.operators.transfers import distinct_events
from lakemirror.session import checkpointed

#: Bytes per microsecond. Sums are exact, so that an idle account's rate returns to zero.
RATE = "decimal(30,16)"


def _attempts(events: DataFrame, copy_jobs: DataFrame, defaults: J.RunDefaults) -> DataFrame:
    jobs = J.valid_copy_jobs(copy_jobs, defaults).select("job_id", F.col("dst_account").alias("account"))
    start, end = F.unix_micros("started_at"), F.unix_micros("finished_at")
    moved = F.when(F.col("outcome") == "copied", F.coalesce("bytes_copied", F.lit(0))).otherwise(0)
    return (distinct_events(events).where(F.col("finished_at") > F.col("started_at")).join(jobs, "job_id")
            .select("account", start.alias("start"), end.alias("end"),
                    (moved.cast("double") / (end - start)).cast(RATE).alias("rate")))


def account_load(events: DataFrame, copy_jobs: DataFrame, defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Per destination account and number of attempts running at once: seconds, bytes and MB/s.

    A copied attempt moves its bytes evenly from start to end; a failed one moves none but counts as
    running. Attempts that never finished, took no time or belong to no valid job are left out.
    """
    changes = (_attempts(events, copy_jobs, defaults)
               .select("account", F.explode(F.array(
                   F.struct(F.col("start").alias("at"), F.lit(1).alias("n"), F.col("rate")),
                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"), (-F.col("rate")).cast(RATE).alias("rate"))
               )).alias("c"))
               .groupBy("account", "c.at").agg(F.sum("c.n").alias("n"), F.sum("c.rate").alias("rate"))
               .repartitionByRange("account", "at").withColumn("part", F.spark_partition_id()))
    changes = checkpointed(changes)  # the ranges must stay the same when a task is repeated

    parts = Window.partitionBy("account").orderBy("part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    totals = (changes.groupBy("account", "part")
              .agg(F.sum("n").alias("n"), F.sum("rate").alias("rate"), F.min("at").alias("first"))
              .select("account", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                      F.coalesce(F.sum("rate").over(earlier), F.lit(0)).alias("rate_before"),
                      F.lead("first").over(parts).alias("next_part")))

    inside = Window.partitionBy("account", "part").orderBy("at")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    spans = (changes.select("account", "part", "at", F.sum("n").over(so_far).alias("n"),
                            F.sum("rate").over(so_far).alias("rate"), F.lead("at").over(inside).alias("next"))
             .join(totals, ["account", "part"])
             .select("account", (F.col("n") + F.col("n_before")).alias("parallel_copies"),
                     (F.coalesce("next", "next_part") - F.col("at")).alias("micros"),
                     (F.col("rate") + F.col("rate_before")).cast("double").alias("rate"))
             .where(F.col("parallel_copies") > 0))
    return (spans.groupBy("account", "parallel_copies")
            .agg((F.sum("micros") / F.lit(1e6)).alias("seconds"),
                 F.sum(F.col("rate") * F.col("micros")).alias("bytes_moved"))
            .withColumn("mb_per_second", F.col("bytes_moved") / F.lit(1e6) / F.col("seconds")))
