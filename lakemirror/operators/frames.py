"""The checks on any two DataFrames: a table and its copy, from whatever source.

These are the same checks the job-driven validation runs, for callers who already hold both
sides as DataFrames. The group key is a column name or an expression; an expression is aliased
once, before grouping, and the comparison joins on that alias. Both sides are tagged, unioned and
aggregated once, so lining up the groups costs one shuffle, and NULL keys group with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.operators import delta_log as D


def _key(df: DataFrame, key: str | Column) -> tuple[Column, str]:
    """The key as a column and its output name (an expression's alias, if it has one)."""
    col = F.col(key) if isinstance(key, str) else key
    return col, df.select(col).columns[0]


def group_counts(df: DataFrame, key: str | Column = "date", name: str = "row_count"
                 ) -> DataFrame:
    """Rows per key value, the count named ``name``; NULL is a group of its own."""
    col, key_name = _key(df, key)
    return df.groupBy(col.alias(key_name)).agg(F.count(F.lit(1)).alias(name))


def compare_groups(src: DataFrame, dst: DataFrame, key: str | Column = "date",
                   compat: bool = False) -> DataFrame:
    """``key, source_count, destination_count``; a group missing on one side is NULL there.

    ``compat`` keeps NULL keys of the two sides apart, as the original check's join did.
    """
    col, key_name = _key(src, key)
    tagged = (src.select(col.alias(key_name), F.lit(True).alias("_src"))
              .unionByName(dst.select(col.alias(key_name), F.lit(False).alias("_src"))))
    keys = [key_name]
    if compat:
        tagged = tagged.withColumn("_null_side",
                                   F.when(F.col(key_name).isNull(), F.col("_src")))
        keys.append("_null_side")
    out = tagged.groupBy(*keys).agg(
        F.count(F.when(F.col("_src"), 1)).alias("_s"), F.count(F.when(~F.col("_src"), 1)).alias("_d"))
    return out.select(key_name,
                      F.when(F.col("_s") > 0, F.col("_s")).alias("source_count"),
                      F.when(F.col("_d") > 0, F.col("_d")).alias("destination_count"))


def group_mismatches(src: DataFrame, dst: DataFrame, key: str | Column = "date",
                     compat: bool = False) -> DataFrame:
    """Groups whose counts differ, with ``status``: ``count_differs``,
    ``missing_in_destination`` or ``missing_in_source`` (the last not reported under
    ``compat``)."""
    s, d = F.col("source_count"), F.col("destination_count")
    status = (F.when(s.isNull(), F.lit("missing_in_source"))
              .when(d.isNull(), F.lit("missing_in_destination"))
              .when(s != d, F.lit("count_differs")))
    out = compare_groups(src, dst, key, compat).withColumn("status", status).where(
        F.col("status").isNotNull())
    return out.where(F.col("status") != "missing_in_source") if compat else out


def compare_totals(src: DataFrame, dst: DataFrame) -> DataFrame:
    """One row: exact row counts of both sides and whether they agree."""
    tagged = (src.select(F.lit(True).alias("_src"))
              .unionByName(dst.select(F.lit(False).alias("_src"))))
    out = tagged.agg(F.count(F.when(F.col("_src"), 1)).alias("source_count"),
                     F.count(F.when(~F.col("_src"), 1)).alias("destination_count"))
    return out.withColumn("passed", F.col("source_count") == F.col("destination_count"))


def diff_history(src_history: DataFrame, dst_history: DataFrame, compat: bool = False
                 ) -> DataFrame:
    """Distinct source commits with no equal destination commit, commit times ignored; maps
    compare as key-sorted entries (in written order under ``compat``)."""
    a = D.normalize_history(src_history, sort=not compat)
    b = D.normalize_history(dst_history, sort=not compat)
    return a.subtract(b.select(*a.columns))


def sample_mismatches(diff: DataFrame, order_by: list[str] | None = None, n: int = 20,
                      partition_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a difference in a repeatable order (all columns by default), per
    ``partition_by`` group if given; values are never truncated."""
    order = [F.col(c).asc_nulls_first() for c in (order_by or diff.columns)]
    if not partition_by:
        return diff.orderBy(*order).limit(n)
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return diff.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
