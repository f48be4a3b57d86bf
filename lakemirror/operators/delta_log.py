"""Replay Delta commit logs: table state, live files, metadata and commit history.

Input is one row per line of a commit file ``_delta_log/<version>.json``:
``(account, container, table_path, version, line_no, file_modified_at, action)`` where
``action`` is a JSON object with one key (``commitInfo``, ``protocol``, ``metaData``, ``add``,
``remove``). The same layout is produced by :mod:`lakemirror.sources.delta_dir` from storage.

A table is readable when its versions run from 0 to the greatest without a gap and no protocol
action asks for a reader version above 1 (higher versions add features, such as deletion vectors
or column mapping, that change which rows a file contributes). A data file is live when, of the
``add`` and ``remove`` actions naming its path (compared as written), the latest by
``(version, line_no)`` is an ``add``.

Every step is an aggregate keyed by table or by (table, path), so the log is never gathered on
one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemirror.functions.text import percent_decode
from lakemirror.session import checkpoint_root

TABLE = ["account", "container", "table_path"]
LINE_KEY = TABLE + ["version", "line_no"]

STRING_MAP = T.MapType(T.StringType(), T.StringType())

ACTION_SCHEMA = T.StructType([
    # commitInfo fields vary by writer; as a string map every field is kept, strings as they
    # are and other values as compact JSON text, in written order.
    T.StructField("commitInfo", STRING_MAP),
    T.StructField("protocol", T.StructType([
        T.StructField("minReaderVersion", T.IntegerType()),
        T.StructField("minWriterVersion", T.IntegerType()),
        T.StructField("readerFeatures", T.ArrayType(T.StringType())),
        T.StructField("writerFeatures", T.ArrayType(T.StringType())),
    ])),
    T.StructField("metaData", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("schemaString", T.StringType()),
        T.StructField("partitionColumns", T.ArrayType(T.StringType())),
        T.StructField("configuration", STRING_MAP),
        T.StructField("createdTime", T.LongType()),
    ])),
    T.StructField("add", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("partitionValues", STRING_MAP),
        T.StructField("size", T.LongType()),
        T.StructField("modificationTime", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
    ])),
    T.StructField("remove", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("deletionTimestamp", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
        T.StructField("size", T.LongType()),
    ])),
])

#: commitInfo fields that get columns of their own in the history; the rest go to ``extra``.
HISTORY_FIELDS = ("timestamp", "operation", "operationParameters", "operationMetrics")


CHECKPOINT_FLAG = "from_checkpoint"


def has_checkpoints(log: DataFrame) -> bool:
    """Whether the log lines carry a ``from_checkpoint`` flag (read from storage, where
    Parquet checkpoints become lines with negative line numbers)."""
    return CHECKPOINT_FLAG in log.columns


def _memo(log: DataFrame, key, build):
    """Frames derived from one log DataFrame are built once and shared by every check that
    needs them, so a query combining several checks has one copy of each subplan (which Spark
    then computes once). After :func:`materialize`, each is also checkpointed when first built.
    """
    cache = log.__dict__.setdefault("_lakemirror_derived", {})
    if key not in cache:
        df = build()
        if cache.get("_materialize"):
            # Cached first, so writing the checkpoint does not compute the frame a second time.
            cached = df.persist()
            df = cached.checkpoint()
            cached.unpersist()
        cache[key] = df
    return cache[key]


def materialize(log: DataFrame) -> DataFrame:
    """Checkpoint the parsed log and each frame derived from it, the first time it is built, to
    the shared checkpoint folder: later uses read the stored rows instead of re-deriving them,
    and their lineage no longer reaches back to the log files."""
    checkpoint_root(log.sparkSession)
    log.__dict__.setdefault("_lakemirror_derived", {})["_materialize"] = True
    return log


def distinct_lines(log: DataFrame) -> DataFrame:
    """Repeated lines (same table, version and line) count once. When the lines include
    checkpoints, a table's lines older than its newest checkpoint are dropped: the checkpoint
    already holds their effect, and the commits before it may have been cleaned up."""
    return _memo(log, "lines", lambda: _distinct_lines(log))


def _distinct_lines(log: DataFrame) -> DataFrame:
    d = log.dropDuplicates(LINE_KEY)
    if has_checkpoints(d):
        base = (d.where(F.col(CHECKPOINT_FLAG)).groupBy(*TABLE)
                .agg(F.max("version").alias("_base")))
        d = (d.join(base, TABLE, "left")
             .where(F.col("_base").isNull() | (F.col("version") >= F.col("_base")))
             .drop("_base"))
    return d


def _base_version(log: DataFrame) -> Column:
    """Aggregate: the version a table's log must run from without a gap: its checkpoint's,
    else 0."""
    if has_checkpoints(log):
        return F.coalesce(F.min(F.when(F.col(CHECKPOINT_FLAG), F.col("version"))),
                          F.lit(0).cast("bigint"))
    return F.lit(0).cast("bigint")


def parse(log: DataFrame) -> DataFrame:
    """Distinct log lines with the action parsed into ``a`` (one struct field per action kind)."""
    return _memo(log, "parsed", lambda: distinct_lines(log).withColumn(
        "a", F.from_json("action", ACTION_SCHEMA)))


def table_state(log: DataFrame) -> DataFrame:
    """One row per table: latest_version, commits, has_gap, reader_version, last_commit_at."""
    return _memo(log, "state", lambda: _table_state(log))


def _table_state(log: DataFrame) -> DataFrame:
    parsed = parse(log)
    return parsed.groupBy(*TABLE).agg(
        F.max("version").alias("latest_version"),
        F.countDistinct("version").alias("commits"),
        F.max("a.protocol.minReaderVersion").alias("reader_version"),
        F.max(F.struct("version", "file_modified_at")).alias("_last"),
        _base_version(parsed).alias("_base"),
    ).select(
        *TABLE, "latest_version", "commits",
        (F.col("commits") != F.col("latest_version") - F.col("_base") + 1).alias("has_gap"),
        F.col("reader_version").cast("int").alias("reader_version"),
        F.col("_last.file_modified_at").alias("last_commit_at"))


def version_state(log: DataFrame) -> DataFrame:
    """``table_state`` plus ``readable``: no gap and a reader version that is present and at
    most 1 (a Delta table always records its protocol)."""
    s = table_state(log)
    readable = (~F.col("has_gap")) & F.col("reader_version").isNotNull() \
        & (F.col("reader_version") <= 1)
    return s.withColumn("readable", readable)


def readable_tables(log: DataFrame) -> DataFrame:
    """Keys of tables that can be read: versions 0..latest all present and no protocol action
    requiring a reader version above 1."""
    def build():
        s = table_state(log)
        ok = (~F.col("has_gap")) & (F.coalesce(F.col("reader_version"), F.lit(1)) <= 1)
        return s.where(ok).select(*TABLE, "latest_version")
    return _memo(log, "readable", build)


def file_actions(parsed: DataFrame) -> DataFrame:
    """add and remove actions as rows ``(table, path, version, line_no, is_add, ...)``."""
    adds = parsed.where(F.col("a.add").isNotNull()).select(
        *TABLE, F.col("a.add.path").alias("path"), "version", "line_no",
        F.lit(True).alias("is_add"), F.col("a.add.size").alias("size_bytes"),
        F.col("a.add.partitionValues").alias("partition_values"),
        F.col("a.add.modificationTime").alias("modification_time"))
    removes = parsed.where(F.col("a.remove").isNotNull()).select(
        *TABLE, F.col("a.remove.path").alias("path"), "version", "line_no",
        F.lit(False).alias("is_add"), F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast(STRING_MAP).alias("partition_values"),
        F.lit(None).cast("bigint").alias("modification_time"))
    return adds.unionByName(removes)


def _latest_file_actions(parsed: DataFrame, as_of: DataFrame | None = None) -> DataFrame:
    fa = file_actions(parsed)
    if as_of is not None:
        fa = fa.join(as_of, TABLE).where(F.col("version") <= F.col("as_of_version")).drop(
            "as_of_version")
    latest = fa.groupBy(*TABLE, "path").agg(F.max_by(
        F.struct("version", "line_no", "is_add", "size_bytes", "partition_values",
                 "modification_time"),
        F.struct("version", "line_no")).alias("w"))
    return latest


def live_files(log: DataFrame, partition_column: str = "region", readable_only: bool = True,
               as_of: DataFrame | None = None) -> DataFrame:
    """Live data files: ``(table, path, partition_value, size_bytes, added_version,
    modified_at, partition_values)``.

    ``as_of``: optional ``(table, as_of_version)`` rows; only actions up to that version count,
    which reads the table as it was then. ``partition_value`` is the winning add's value for
    ``partition_column``; JSON null and absent both give NULL.
    """
    if as_of is None:
        return _memo(log, ("live", partition_column, readable_only),
                     lambda: _live_files(log, partition_column, readable_only, None))
    return _live_files(log, partition_column, readable_only, as_of)


def _live_files(log, partition_column, readable_only, as_of):
    parsed = parse(log)
    latest = _latest_file_actions(parsed, as_of).where("w.is_add")
    out = latest.select(
        *TABLE, "path",
        F.col("w.partition_values").getItem(partition_column).alias("partition_value"),
        F.col("w.size_bytes").alias("size_bytes"),
        F.col("w.version").alias("added_version"),
        F.timestamp_millis(F.col("w.modification_time")).alias("modified_at"),
        F.col("w.partition_values").alias("partition_values"))
    if readable_only:
        out = out.join(readable_tables(log).select(*TABLE), TABLE, "left_semi")
    return out


def removed_paths(log: DataFrame) -> DataFrame:
    """Paths named by some remove action."""
    parsed = parse(log)
    return (parsed.where(F.col("a.remove").isNotNull())
            .select(*TABLE, F.col("a.remove.path").alias("path")).distinct())


def latest_metadata(log: DataFrame) -> DataFrame:
    """Each table's metaData action with the greatest (version, line_no)."""
    return _memo(log, "metadata", lambda: _latest_metadata(log))


def _latest_metadata(log: DataFrame) -> DataFrame:
    parsed = parse(log)
    m = (parsed.where(F.col("a.metaData").isNotNull())
         .groupBy(*TABLE).agg(F.max_by(F.col("a.metaData"), F.struct("version", "line_no"))
                              .alias("m")))
    return m.select(*TABLE, F.col("m.schemaString").alias("schema_string"),
                    F.col("m.partitionColumns").alias("partition_columns"),
                    F.col("m.id").alias("table_id"))


def _commit_info(parsed: DataFrame) -> DataFrame:
    ci = F.col("a.commitInfo")
    return parsed.where(ci.isNotNull()).select(
        *TABLE, "version", "line_no", "file_modified_at", ci.alias("ci"))


def history(log: DataFrame, readable_only: bool = True) -> DataFrame:
    """One row per commit: ``timestamp`` (the commit file's modification time), ``operation``,
    ``operationParameters`` and ``operationMetrics`` as string maps (NULL when absent) and
    ``extra``, a map of every other commitInfo field, so those still take part in comparisons.
    """
    return _memo(log, ("history", readable_only), lambda: _history(log, readable_only))


def _history(log: DataFrame, readable_only: bool) -> DataFrame:
    ci = _commit_info(parse(log))
    # One commitInfo per commit; should a commit file hold two, the last line is taken.
    per_version = ci.groupBy(*TABLE, "version").agg(
        F.max_by(F.struct("line_no", "file_modified_at", "ci"), F.col("line_no")).alias("c"))
    c = F.col("c.ci")
    out = per_version.select(
        *TABLE, "version",
        F.col("c.file_modified_at").alias("timestamp"),
        c.getItem("operation").alias("operation"),
        F.from_json(c.getItem("operationParameters"), STRING_MAP).alias("operationParameters"),
        F.from_json(c.getItem("operationMetrics"), STRING_MAP).alias("operationMetrics"),
        F.map_filter(c, lambda k, v: ~k.isin(*HISTORY_FIELDS)).alias("extra"))
    if readable_only:
        out = out.join(readable_tables(log).select(*TABLE), TABLE, "left_semi")
    return out


def entries(m: Column, sort: bool = True) -> Column:
    """A string map as an array of (key, value) structs: sorted by key, or in written order."""
    e = F.map_entries(m)
    return F.array_sort(e) if sort else e


def normalize_history(hist: DataFrame, sort: bool = True) -> DataFrame:
    """Commits made comparable: maps become (key, value) arrays and the commit time is dropped
    (copying never preserves file times). ``sort=False`` keeps map entries in written order."""
    return hist.select(
        *[c for c in hist.columns if c not in ("timestamp", "operation", "operationParameters",
                                                "operationMetrics", "extra")],
        "operation",
        entries(F.col("operationParameters"), sort).alias("operationParameters"),
        entries(F.col("operationMetrics"), sort).alias("operationMetrics"),
        entries(F.col("extra"), sort).alias("extra"))


def operation_stats(log: DataFrame) -> DataFrame:
    """Per readable table and operation: commits and the first and last commitInfo timestamps."""
    ci = _commit_info(parse(log)).join(readable_tables(log).select(*TABLE), TABLE, "left_semi")
    ts = F.timestamp_millis(F.col("ci").getItem("timestamp").try_cast("bigint"))
    return (ci.select(*TABLE, "version", F.col("ci").getItem("operation").alias("operation"),
                      ts.alias("ts"))
            .groupBy(*TABLE, "operation")
            .agg(F.countDistinct("version").alias("commits"),
                 F.min("ts").alias("first_commit_at"), F.max("ts").alias("last_commit_at")))


def size_by_version(log: DataFrame) -> DataFrame:
    """Live files and bytes of each readable table after every version.

    Each add or remove that wins for its path until it is superseded contributes ``+1`` file
    (and its size) at the version it was written and ``-1`` at the version that superseded it;
    a running sum over versions gives the live set after each commit. Only (table, version)
    rows are ever ordered, never files.
    """
    parsed = parse(log).join(readable_tables(log).select(*TABLE), TABLE, "left_semi")
    fa = file_actions(parsed)
    w = Window.partitionBy(*TABLE, "path").orderBy("version", "line_no")
    # Successive actions on one path: each add is live from its version until the next action.
    seq = fa.withColumn("next_version", F.lead("version").over(w))
    adds = seq.where("is_add")
    plus = adds.select(*TABLE, "version", F.lit(1).alias("df"),
                       F.coalesce("size_bytes", F.lit(0)).alias("db"))
    minus = adds.where(F.col("next_version").isNotNull()).select(
        *TABLE, F.col("next_version").alias("version"), F.lit(-1).alias("df"),
        (-F.coalesce("size_bytes", F.lit(0))).alias("db"))
    deltas = plus.unionByName(minus).groupBy(*TABLE, "version").agg(
        F.sum("df").alias("df"), F.sum("db").alias("db"))
    versions = parsed.select(*TABLE, "version").distinct()
    per_version = versions.join(deltas, TABLE + ["version"], "left").fillna(0, ["df", "db"])
    run = Window.partitionBy(*TABLE).orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return per_version.select(*TABLE, "version",
                              F.sum("df").over(run).cast("bigint").alias("live_files"),
                              F.sum("db").over(run).cast("bigint").alias("live_bytes"))


def gaps(log: DataFrame) -> DataFrame:
    """Every version between 0 and each table's latest that has no line."""
    lines = distinct_lines(log)
    versions = lines.select(*TABLE, "version").distinct()
    latest = lines.groupBy(*TABLE).agg(F.max("version").alias("latest"),
                                       _base_version(lines).alias("base"))
    # Each table's expected versions, generated from its own range; tables are many and
    # their logs small, so this stays proportional to the log.
    expected = latest.select(*TABLE, F.explode(F.sequence(F.col("base"),
                                                          F.col("latest"))).alias("version"))
    return (expected.join(versions, TABLE + ["version"], "left_anti")
            .select(*TABLE, F.col("version").alias("missing_version")))


def partition_paths(log: DataFrame, partition_column: str = "region") -> DataFrame:
    """For tables partitioned by ``partition_column``: the value each live file's directory
    ``<column>=<escaped>/`` decodes to, next to the value its add action records."""
    meta = latest_metadata(log).where(
        F.array_contains(F.col("partition_columns"), partition_column)).select(*TABLE)
    live = live_files(log, partition_column).join(meta, TABLE, "left_semi")
    enc = F.regexp_extract(F.col("path"), f"^{partition_column}=([^/]*)/", 1)
    has = F.col("path").rlike(f"^{partition_column}=[^/]*/")
    decoded = F.when(has & (enc != "__HIVE_DEFAULT_PARTITION__"), percent_decode(enc))
    return live.select(*TABLE, "path", F.col("partition_value").alias("recorded_value"),
                       decoded.alias("decoded_value")).withColumn(
        "agrees", F.col("recorded_value").eqNullSafe(F.col("decoded_value")))
