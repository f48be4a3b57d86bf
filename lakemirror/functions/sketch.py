"""Relative-error quantiles from a log-bucket histogram.

Each value ``x > 0`` falls in bucket ``i = ceil(log(x) / log(gamma))`` with
``gamma = (1 + alpha) / (1 - alpha)``; the bucket's representative ``2 * gamma**i / (gamma + 1)``
is within relative error ``alpha`` of every value in it. Zeros (and negatives, clipped) get their
own bucket. Counting rows per (group, bucket) is an ordinary aggregate with map-side partial
aggregation, so a group holding a large share of the rows is still spread over many tasks, and
the state per group is bounded by the number of buckets, not by the number of values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZERO_BUCKET = -(2 ** 31)


def bucket_of(x: Column, alpha: float) -> Column:
    gamma = (1 + alpha) / (1 - alpha)
    return (F.when(x <= 0, F.lit(ZERO_BUCKET))
            .otherwise(F.ceil(F.log(x.cast("double")) / F.lit(math.log(gamma))).cast("int")))


def bucket_value(b: Column, alpha: float) -> Column:
    gamma = (1 + alpha) / (1 - alpha)
    return (F.when(b == ZERO_BUCKET, F.lit(0.0))
            .otherwise(F.lit(2.0) * F.pow(F.lit(gamma), b.cast("double")) / F.lit(gamma + 1)))


def quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
              alpha: float = 0.005, count_name: str = "n") -> DataFrame:
    """One row per group: the exact row count and, for each ``name -> p`` of ``probs``, the
    value of the smallest bucket whose cumulative count reaches ``ceil(p * n)``.

    That is the p-quantile as "the smallest value with at least p of values at most it", within
    relative error ``alpha``. NULL values are ignored.
    """
    buckets = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, bucket_of(F.col(value), alpha).alias("_bucket"))
               .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = (buckets.withColumn("_cum", F.sum("_n").over(w))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys))))
    aggs = [F.first("_total").alias(count_name)]
    for name, p in probs.items():
        need = F.greatest(F.ceil(F.col("_total") * F.lit(p)), F.lit(1))
        aggs.append(bucket_value(F.min(F.when(F.col("_cum") >= need, F.col("_bucket"))), alpha)
                    .alias(name))
    return cum.groupBy(*keys).agg(*aggs)
