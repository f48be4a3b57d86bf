"""Compare each Delta table with its replica: counts per group, row values, files, schema and
commit history.

All per-job comparisons follow one pattern: tag every row (or pre-aggregated count) of both
tables with the ``(job_id, side)`` it serves, through a join with the small job table, and
aggregate once by ``(job_id, key)``. One shuffle lines both sides up, groups present on one side
only get NULL on the other, and NULL keys match NULL keys (grouping treats NULL as a value). The
original check's behaviour, in which NULL keys never join and destination-only groups are not
reported, is available with ``compat=True``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.operators import delta_log as D
from lakemirror.operators import jobs as J
from lakemirror.operators import snapshot as S

TABLE = D.TABLE
#: Column with the number of equal stored rows that one row stands for.
COPIES = "_copies"


def text_of(c: Column, data_type: str) -> Column:
    """A group value as text: dates ``YYYY-MM-DD``, strings unchanged, others cast."""
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type == "string":
        return c
    return c.cast("string")


def group_value_by_column(rows: DataFrame, columns: list[str]) -> Callable[[], Column]:
    """Builder of ``group_value``: the text of the column each job names in ``group_column``."""
    types = dict(rows.dtypes)

    def build() -> Column:
        expr = None
        for name in columns:
            value = text_of(F.col(name), types[name])
            expr = (F.when(F.col("group_column") == name, value) if expr is None
                    else expr.when(F.col("group_column") == name, value))
        return expr if expr is not None else F.lit(None).cast("string")

    return build


def month_of_date() -> Column:
    """Group key: first day of the month of ``date``, written ``YYYY-MM-DD``."""
    return F.date_format(F.trunc(F.col("date"), "month"), "yyyy-MM-dd")


def values_by_column(rows: DataFrame, columns: list[str]) -> dict[str, Column]:
    """The text of each group column that jobs name; ``""`` stands for a column that ``rows`` lacks."""
    types = dict(rows.dtypes)
    return {c: text_of(F.col(c), types[c]) for c in columns} | {"": F.lit(None).cast("string")}


def readable_jobs(check_jobs: DataFrame, log: DataFrame,
                  defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Valid check jobs whose source and destination tables are both readable, with each side's
    latest version."""
    jobs = J.valid_check_jobs(check_jobs, defaults)
    readable = D.readable_tables(log)
    src = readable.select(F.col("account").alias("source_account"),
                          F.col("container").alias("source_container"),
                          F.col("table_path").alias("source_directory"),
                          F.col("latest_version").alias("source_version"))
    dst = readable.select(F.col("account").alias("destination_account"),
                          F.col("container").alias("destination_container"),
                          F.col("table_path").alias("destination_directory"),
                          F.col("latest_version").alias("destination_version"))
    return (jobs.join(src, ["source_account", "source_container", "source_directory"])
            .join(dst, ["destination_account", "destination_container",
                        "destination_directory"]))


def used_group_columns(jobs: DataFrame, rows: DataFrame) -> list[str]:
    """Distinct group column names the jobs ask for that exist in the stored rows.

    This reads only the distinct names from the job list (bounded by the table's width), which
    decides the columns the per-file pre-aggregation keeps."""
    names = {r[0] for r in jobs.select("group_column").distinct().collect()}
    return [c for c in rows.columns if c in names and c not in TABLE + ["file_path"]]


def job_live_files(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """``(job_id, side, group_column, table, file_path)`` for the live files of both sides."""
    return J.check_job_sides(jobs).join(S.live_file_keys(log), TABLE)


def tagged_counts(job_live: DataFrame, rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per (job_id, side, group_value): stored rows of live files.

    Rows are counted per file and value of one column at a time, so jobs that group by different
    columns don't multiply each other's groups. Counting comes before the join with the live files: it
    shrinks the rows where they are read, and only counts are shuffled. Each table is counted only by the
    columns that its jobs name; the list of these has a row per table. Rows that are counted already have
    their number in :data:`COPIES`.
    """
    column = F.when(F.col("group_column").isin(*values), F.col("group_column")).otherwise("")
    job_live = job_live.withColumn("column", column)
    named = F.broadcast(job_live.groupBy(*TABLE).agg(F.collect_set("column").alias("_columns")))
    each = F.filter(F.array(*[F.struct(F.lit(name).alias("column"), value.alias("group_value"))
                              for name, value in values.items()]),
                    lambda v: F.array_contains("_columns", v["column"]))
    n = F.col(COPIES) if COPIES in rows.columns else F.lit(1)
    counts = (rows.join(named, TABLE).select(*TABLE, "file_path", n.alias("_n"), F.inline(each))
              .groupBy(*TABLE, "file_path", "column", "group_value").agg(F.sum("_n").alias("n")))
    return counts.join(job_live, [*TABLE, "file_path", "column"]).select(
        "job_id", "side", "group_value", "n")


def compare_counts(tagged: DataFrame, compat: bool = False) -> DataFrame:
    """Line up per-group counts: ``job_id, group_value, source_count, destination_count``.

    ``compat``: NULL keys of the two sides stay apart, as rows (n, NULL) and (NULL, m).
    """
    src = F.col("side") == "source"
    keys = ["job_id", "group_value"]
    if compat:
        tagged = tagged.withColumn(
            "_null_side", F.when(F.col("group_value").isNull(), F.col("side")).otherwise(""))
        keys.append("_null_side")
    out = tagged.groupBy(*keys).agg(
        F.sum(F.when(src, F.col("n"))).cast("bigint").alias("source_count"),
        F.sum(F.when(~src, F.col("n"))).cast("bigint").alias("destination_count"))
    return out.drop("_null_side") if compat else out


def with_status(compared: DataFrame) -> DataFrame:
    s, d = F.col("source_count"), F.col("destination_count")
    status = (F.when(s.isNull(), F.lit("missing_in_source"))
              .when(d.isNull(), F.lit("missing_in_destination"))
              .when(s != d, F.lit("count_differs")).otherwise(F.lit("match")))
    return compared.withColumn("status", status)


def is_mismatch(compat: bool = False) -> Column:
    """Whether a group's ``status`` counts as a mismatch. Not so for destination-only groups with ``compat``,
    as in the original check (its flag is NULL there, and a NULL flag is not reported)."""
    return ~F.col("status").isin("match", *(["missing_in_source"] if compat else []))


def mismatches(compared: DataFrame, compat: bool = False) -> DataFrame:
    """Groups whose counts differ."""
    return with_status(compared).where(is_mismatch(compat))


def group_comparison(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                     key: str = "column", compat: bool = False,
                     defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Per-group count comparison of every valid, readable table copy.

    ``key="column"`` groups by each job's group column; ``key="month"`` by the month of date.
    """
    jobs = readable_jobs(check_jobs, log, defaults)
    if key == "month":
        values = {"": month_of_date()}
    else:
        values = values_by_column(rows, used_group_columns(jobs, rows))
    live = job_live_files(jobs, log)
    tagged = tagged_counts(live.withColumn("group_column", F.lit("")) if key == "month" else live, rows, values)
    return compare_counts(tagged, compat)


def total_rows(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
               defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Exact snapshot row counts of both sides of each table copy, and whether they agree."""
    jobs = readable_jobs(check_jobs, log, defaults)
    counts = S.snapshot_counts(log, rows)
    sides = J.check_job_sides(jobs).join(counts, TABLE, "left")
    src = F.col("side") == "source"
    out = sides.groupBy("job_id").agg(
        F.coalesce(F.sum(F.when(src, F.col("row_count"))), F.lit(0)).cast("bigint")
         .alias("source_count"),
        F.coalesce(F.sum(F.when(~src, F.col("row_count"))), F.lit(0)).cast("bigint")
         .alias("destination_count"))
    return out.withColumn("passed", F.col("source_count") == F.col("destination_count"))


def null_keys(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
              defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Snapshot rows whose group column is NULL, per side of each table copy."""
    compared = group_comparison(check_jobs, log, rows, defaults=defaults)
    jobs = readable_jobs(check_jobs, log, defaults).select("job_id")
    nulls = compared.where(F.col("group_value").isNull())
    return jobs.join(nulls, "job_id", "left").select(
        "job_id", F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_null_rows"),
        F.coalesce("destination_count", F.lit(0)).cast("bigint").alias("destination_null_rows"))


def first_mismatches(mism: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` mismatched groups per job, by group value ascending with NULL first. The rank
    limit also runs per input partition before the shuffle."""
    w = Window.partitionBy("job_id").orderBy(F.col("group_value").asc_nulls_first())
    return mism.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def pinned_comparison(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                      defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Per-group comparison of a lagging copy against the source as of the copy's latest
    version ``pinned_version`` (jobs whose copy is not ahead of the source)."""
    jobs = (readable_jobs(check_jobs, log, defaults)
            .where(F.col("destination_version") <= F.col("source_version")))
    sides = J.check_job_sides(jobs)
    pins = jobs.select("job_id", F.col("destination_version").alias("pinned_version"))
    # Source files live as of the pinned version, per job.
    parsed = D.parse(log)
    fa = D.file_actions(parsed)
    src_sides = sides.where("side = 'source'").join(pins, "job_id")
    src_actions = (fa.join(src_sides, TABLE).where(F.col("version") <= F.col("pinned_version")))
    src_live = (src_actions.groupBy("job_id", "side", "group_column", *TABLE, "path")
                .agg(F.max(F.struct("version", "line_no", "is_add")).alias("w"))
                .where("w.is_add").select("job_id", "side", "group_column", *TABLE,
                                          F.col("path").alias("file_path")))
    dst_live = sides.where("side = 'destination'").join(S.live_file_keys(log), TABLE)
    tagged = tagged_counts(src_live.unionByName(dst_live), rows,
                           values_by_column(rows, used_group_columns(jobs, rows)))
    return compare_counts(tagged).join(pins, "job_id")


def row_differences(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                    defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Multiset difference of row values both ways: one row per (job, side, value) where that
    side holds more copies, with the surplus."""
    jobs = readable_jobs(check_jobs, log, defaults)
    live = job_live_files(jobs, log).drop("group_column")
    tagged = rows.join(live, TABLE + ["file_path"])
    src = F.col("side") == "source"
    values = S.value_columns(rows)
    counts = tagged.groupBy("job_id", *values).agg(
        F.count(F.when(src, 1)).alias("_s"), F.count(F.when(~src, 1)).alias("_d"))
    diff = counts.where(F.col("_s") != F.col("_d"))
    return diff.select(
        "job_id",
        F.when(F.col("_s") > F.col("_d"), F.lit("source")).otherwise(F.lit("destination"))
         .alias("side"),
        *values, F.abs(F.col("_s") - F.col("_d")).cast("bigint").alias("surplus"))


def group_content(check_jobs: DataFrame, log: DataFrame, rows: DataFrame,
                  defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Groups whose rows differ as multisets even where counts may agree."""
    jobs = readable_jobs(check_jobs, log, defaults)
    cols = used_group_columns(jobs, rows)
    key = group_value_by_column(rows, cols)
    tagged = rows.join(job_live_files(jobs, log), TABLE + ["file_path"])
    src = F.col("side") == "source"
    per_value = tagged.groupBy("job_id", key().alias("group_value"), *S.value_columns(rows)).agg(
        F.count(F.when(src, 1)).alias("_s"), F.count(F.when(~src, 1)).alias("_d"))
    per_group = per_value.groupBy("job_id", "group_value").agg(
        F.sum("_s").cast("bigint").alias("source_count"),
        F.sum("_d").cast("bigint").alias("destination_count"),
        F.sum(F.greatest(F.col("_s") - F.col("_d"), F.lit(0))).cast("bigint")
         .alias("source_only_rows"),
        F.sum(F.greatest(F.col("_d") - F.col("_s"), F.lit(0))).cast("bigint")
         .alias("destination_only_rows"))
    return per_group.where((F.col("source_only_rows") > 0) | (F.col("destination_only_rows") > 0))


def _job_history(jobs: DataFrame, log: DataFrame, sort: bool, readable_only: bool = True
                 ) -> DataFrame:
    norm = D.normalize_history(D.history(log, readable_only=readable_only), sort=sort)
    return J.check_job_sides(jobs).drop("group_column").join(norm, TABLE).drop(*TABLE)


HISTORY_COLUMNS = ["job_id", "version", "operation", "operationParameters", "operationMetrics",
                   "extra"]


def history_differences(check_jobs: DataFrame, log: DataFrame, compat: bool = False,
                        reverse: bool = False, defaults: J.RunDefaults = J.DEFAULTS
                        ) -> DataFrame:
    """Distinct commits of one side with no equal commit on the other (times ignored).

    By default source commits missing from the destination, so extra destination commits pass;
    ``reverse`` checks the other direction. ``compat`` compares map entries in written order.
    """
    jobs = readable_jobs(check_jobs, log, defaults)
    h = _job_history(jobs, log, sort=not compat)
    left, right = ("destination", "source") if reverse else ("source", "destination")
    a = h.where(F.col("side") == left).select(*HISTORY_COLUMNS)
    b = h.where(F.col("side") == right).select(*HISTORY_COLUMNS)
    return a.subtract(b)


def replica_lag(check_jobs: DataFrame, log: DataFrame,
                defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Versions each copy is behind (negative: ahead) its source, and the source commits above
    the copy's latest version."""
    jobs = J.valid_check_jobs(check_jobs, defaults)
    state = D.table_state(log).select(*TABLE, "latest_version")
    versions = D.distinct_lines(log).select(*TABLE, "version").distinct()
    j = (jobs.join(state.toDF("source_account", "source_container", "source_directory",
                              "source_version"),
                   ["source_account", "source_container", "source_directory"])
         .join(state.toDF("destination_account", "destination_container",
                          "destination_directory", "destination_version"),
               ["destination_account", "destination_container", "destination_directory"]))
    src_versions = versions.toDF("source_account", "source_container", "source_directory",
                                 "version")
    missing = (j.select("job_id", "source_account", "source_container", "source_directory",
                        "destination_version")
               .join(src_versions, ["source_account", "source_container", "source_directory"])
               .where(F.col("version") > F.col("destination_version"))
               .groupBy("job_id").agg(F.count(F.lit(1)).alias("missing_commits")))
    return (j.join(missing, "job_id", "left")
            .select("job_id", "source_version", "destination_version",
                    (F.col("source_version") - F.col("destination_version")).alias(
                        "versions_behind"),
                    F.coalesce("missing_commits", F.lit(0)).cast("bigint")
                    .alias("missing_commits")))


def resume_version(check_jobs: DataFrame, log: DataFrame,
                   defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """The last version ``v`` up to which every commit 0..v exists on both sides with equal
    normalized content; -1 when version 0 already differs."""
    jobs = J.valid_check_jobs(check_jobs, defaults)
    state = D.table_state(log).select(*TABLE, "latest_version")
    j = (jobs.join(state.toDF("source_account", "source_container", "source_directory",
                              "source_latest_version"),
                   ["source_account", "source_container", "source_directory"])
         .join(state.toDF("destination_account", "destination_container",
                          "destination_directory", "destination_latest_version"),
               ["destination_account", "destination_container", "destination_directory"]))
    h = _job_history(j, log, sort=True, readable_only=False)
    cols = ["operation", "operationParameters", "operationMetrics", "extra"]
    s = h.where("side = 'source'").select("job_id", "version", *[F.col(c).alias("s_" + c)
                                                                 for c in cols])
    d = h.where("side = 'destination'").select("job_id", "version",
                                               *[F.col(c).alias("d_" + c) for c in cols])
    eq = None
    for c in cols:
        e = F.col("s_" + c).eqNullSafe(F.col("d_" + c))
        eq = e if eq is None else eq & e
    equal = s.join(d, ["job_id", "version"]).where(eq).select("job_id", "version")
    # First version that is not equal on both sides: 0, or some equal version plus one that is
    # not itself equal.
    nxt = equal.select("job_id", (F.col("version") + 1).alias("version"))
    candidates = (nxt.join(equal, ["job_id", "version"], "left_anti")
                  .unionByName(j.select("job_id", F.lit(0).cast("bigint").alias("version"))
                               .join(equal, ["job_id", "version"], "left_anti")))
    first_bad = candidates.groupBy("job_id").agg(F.min("version").alias("_bad"))
    return j.join(first_bad, "job_id").select(
        "job_id", (F.col("_bad") - 1).alias("resume_after_version"),
        "source_latest_version", "destination_latest_version")


def file_set_differences(check_jobs: DataFrame, log: DataFrame,
                         defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Live data files present on one side only, or with different sizes."""
    jobs = readable_jobs(check_jobs, log, defaults)
    live = J.check_job_sides(jobs).join(D.live_files(log), TABLE)
    src = F.col("side") == "source"
    per_path = live.groupBy("job_id", "path").agg(
        F.max(F.when(src, F.col("size_bytes"))).alias("source_bytes"),
        F.max(F.when(~src, F.col("size_bytes"))).alias("destination_bytes"),
        F.max(src).alias("_s"), F.max(~src).alias("_d"))
    status = (F.when(~F.col("_d"), F.lit("only_in_source"))
              .when(~F.col("_s"), F.lit("only_in_destination"))
              .when(~F.col("source_bytes").eqNullSafe(F.col("destination_bytes")),
                    F.lit("size_differs")))
    return (per_path.withColumn("status", status).where(F.col("status").isNotNull())
            .select("job_id", "path", "source_bytes", "destination_bytes", "status"))


def schema_differences(check_jobs: DataFrame, log: DataFrame,
                       defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """Schema text and partition columns of both sides of each table copy."""
    jobs = J.valid_check_jobs(check_jobs, defaults)
    meta = D.latest_metadata(log).select(*TABLE, "schema_string", "partition_columns")
    s = meta.toDF("source_account", "source_container", "source_directory", "s_schema",
                  "source_partition_columns")
    d = meta.toDF("destination_account", "destination_container", "destination_directory",
                  "d_schema", "destination_partition_columns")
    j = (jobs.join(s, ["source_account", "source_container", "source_directory"])
         .join(d, ["destination_account", "destination_container", "destination_directory"]))
    return j.select("job_id", "source_partition_columns", "destination_partition_columns",
                    F.col("s_schema").eqNullSafe(F.col("d_schema")).alias("schema_equal"),
                    F.col("source_partition_columns").eqNullSafe(
                        F.col("destination_partition_columns")).alias("partition_columns_equal"))
