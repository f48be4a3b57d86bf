"""Read Delta tables straight from storage, without a Delta connector.

The commit files ``_delta_log/<version>.json`` are read as text, one row per file (a commit
file is small), and split into lines, giving the same layout as the ``delta_log`` table; all
log operators then apply unchanged. Tasks read the live data files (:mod:`lakemirror.sources.data_files`)
with the table's own schema and take partition values from the add actions, so values such as ``007``
or ``a b+c`` stay strings instead of being re-inferred from folder names.

Parquet checkpoints are read too: their rows become log lines of the checkpoint's version,
flagged ``from_checkpoint``, and the log replay then starts from the newest checkpoint, so tables
whose early commits were cleaned up still read correctly.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyarrow import fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemirror.operators import delta_log as D
from lakemirror.operators.compare import COPIES
from lakemirror.sources.data_files import read_data_files
from lakemirror.sources.storage import _filesystem


ACTION_COLUMNS = ("protocol", "metaData", "add", "remove", "txn")


def _checkpoint_lines(spark: SparkSession, log_dirs: list[str]) -> DataFrame | None:
    """Actions of Parquet checkpoints (``<version>.checkpoint[.<part>.<parts>].parquet``) as log
    lines: one JSON action per row, ``line_no`` negative and unique, ``from_checkpoint`` true."""
    try:
        cp = spark.read.parquet(*log_dirs, pathGlobFilter="*.checkpoint*.parquet")
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    kinds = [c for c in ACTION_COLUMNS if c in cp.columns]
    if not kinds:
        return None
    action = F.coalesce(*[F.when(F.col(k).isNotNull(),
                                 F.to_json(F.struct(F.col(k).alias(k)))) for k in kinds])
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    # A checkpoint in several files counts only once all of them are there.
    parts = F.regexp_extract(name, r"\.checkpoint\.[0-9]+\.([0-9]+)\.parquet$", 1)
    folder, version = F.regexp_extract("_metadata.file_path", "^(.*)/", 1), F.split_part(name, F.lit("."), F.lit(1))
    files = cp.select(folder.alias("_folder"), version.alias("_number"), name.alias("_name"),
                      F.coalesce(F.try_to_number(parts, F.lit("9999999999")), F.lit(1)).cast("int").alias("_parts"))
    whole = (files.groupBy("_folder", "_number", "_parts").agg(F.countDistinct("_name").alias("_there"))
             .where("_there >= _parts").select("_folder", "_number").distinct())
    cp = (cp.withColumns({"_folder": folder, "_number": version, "_name": name, "_time": F.col("_metadata.file_modification_time"),
                          "_full": F.col("_metadata.file_path")})
          .join(whole, ["_folder", "_number"], "left_semi"))
    return cp.select(
        _decode(F.col("_full")).alias("_path"),
        F.regexp_extract("_name", r"^([0-9]+)\.checkpoint", 1).alias("_v"),
        F.col("_time").alias("file_modified_at"),
        (-1 - F.monotonically_increasing_id()).alias("line_no"),
        action.alias("action"), F.lit(True).alias(D.CHECKPOINT_FLAG)
    ).where(F.col("action").isNotNull() & (F.col("_v") != ""))


def _commit_lines(spark: SparkSession, log_dirs: list[str]) -> DataFrame:
    files = spark.read.text(log_dirs, wholetext=True, pathGlobFilter="*.json")
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    lines = files.select(
        _decode(F.col("_metadata.file_path")).alias("_path"),
        F.regexp_extract(name, r"^([0-9]+)\.json$", 1).alias("_v"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "action"))
    return (lines.where((F.col("_v") != "") & (F.trim("action") != ""))
            .withColumn("line_no", F.col("line_no").cast("bigint"))
            .withColumn(D.CHECKPOINT_FLAG, F.lit(False)))


def _all_lines(spark: SparkSession, log_dirs: list[str]) -> DataFrame:
    lines = _commit_lines(spark, log_dirs)
    cp = _checkpoint_lines(spark, log_dirs)
    if cp is not None:
        lines = lines.unionByName(cp)
    return lines.withColumn("version", F.col("_v").cast("bigint")).drop("_v")


def read_log(spark: SparkSession, table_uri: str, account: str = "", container: str = "",
             table_path: str | None = None) -> DataFrame:
    """Log lines of the table at ``table_uri`` in the ``delta_log`` layout, checkpoints
    included (flagged ``from_checkpoint``)."""
    table_path = table_uri if table_path is None else table_path
    lines = _all_lines(spark, [f"{table_uri.rstrip('/')}/_delta_log"])
    return lines.select(F.lit(account).alias("account"), F.lit(container).alias("container"),
                        F.lit(table_path).alias("table_path"), "version", "line_no",
                        "file_modified_at", "action", D.CHECKPOINT_FLAG)


class UnreadableTable(RuntimeError):
    pass


#: Table features that readers must know and this one does.
FEATURES = {"columnMapping", "deletionVectors", "timestampNtz", "vacuumProtocolCheck"}
_VECTOR = "struct<storageType string, pathOrInlineDv string, offset int, sizeInBytes int>"
_FILE_ACTION = (f"add struct<path string, partitionValues map<string, string>, size bigint, deletionVector {_VECTOR}>, "
                f"remove struct<path string, deletionVector {_VECTOR}>")


def _decode(c):
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _live_entries(log: DataFrame) -> DataFrame:
    """Live files of each table: ``path``, ``file`` (its storage name), ``partition_values``, ``size_bytes`` and
    ``vector``. A commit may remove a file with one deletion vector and add it with another, in any order, so a
    file and its vector are one entry."""
    lines = D.distinct_lines(log).withColumn("a", F.from_json("action", _FILE_ACTION))
    vector = F.coalesce("a.add.deletionVector", "a.remove.deletionVector")
    last = (lines.where(F.col("a.add").isNotNull() | F.col("a.remove").isNotNull())
            .groupBy(*D.TABLE, F.coalesce("a.add.path", "a.remove.path").alias("path"), vector.alias("vector"))
            .agg(F.max_by("a.add", F.struct("version", "line_no")).alias("add")))
    return last.where("add is not null").select(
        *D.TABLE, "path", _decode(F.col("path")).alias("file"), F.col("add.partitionValues").alias("partition_values"),
        F.col("add.size").alias("size_bytes"), "vector")


def _stored_rows(files: DataFrame, schema_string: str, partitions: list[str], configuration: dict | None,
                 keep: list[str], columns: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``files`` and the table's (given) ``columns``, for all rows of the files."""
    schema = T.StructType.fromJson(json.loads(schema_string))
    if columns is not None:
        schema = T.StructType([f for f in schema.fields if f.name in columns])
    mode = (configuration or {}).get("delta.columnMapping.mode", "none")
    data = T.StructType([f for f in schema.fields if f.name not in partitions])
    rows = read_data_files(files, data, [*keep, "partition_values"], by_id=mode == "id")

    def value(f: T.StructField):
        if f.name not in partitions:
            return F.col(f.name)
        name = (f.metadata or {}).get("delta.columnMapping.physicalName", f.name)
        return F.col("partition_values").getItem(name).cast(f.dataType).alias(f.name)

    return rows.select(*keep, *map(value, schema.fields))


def read_snapshot(spark: SparkSession, table_uri: str, columns: list[str] | None = None) -> DataFrame:
    """The current rows of the Delta table at ``table_uri``, or only some ``columns`` of them.

    Raises :class:`UnreadableTable` on a gap in the log or a table feature that isn't known here. Renamed and
    dropped columns (column mapping) and deletion vectors are.
    """
    log = read_log(spark, table_uri)
    state = D.table_state(log).first()
    if state is None:
        raise UnreadableTable(f"no commits under {table_uri}/_delta_log")
    if state.has_gap:
        raise UnreadableTable(f"{table_uri}: commit versions are not contiguous from 0")
    protocol = D.parse(log).where("a.protocol is not null").agg(F.max_by("a.protocol", "version")).first()[0]
    unknown = set(protocol.readerFeatures or []) - FEATURES if protocol else set()
    if protocol and (protocol.minReaderVersion or 1) > 3 or unknown:
        raise UnreadableTable(f"{table_uri}: needs reader version {protocol.minReaderVersion} {sorted(unknown)}")
    meta = D.parse(log).where("a.metaData is not null").agg(F.max_by("a.metaData", F.struct("version", "line_no"))).first()[0]
    files = _live_entries(log).withColumn("root", F.lit(table_uri.rstrip("/"))).drop(*D.TABLE)
    return _stored_rows(files, meta.schemaString, meta.partitionColumns or [], meta.configuration, [], columns)


def read_history(spark: SparkSession, table_uri: str) -> DataFrame:
    """One row per commit of the table at ``table_uri``."""
    return D.history(read_log(spark, table_uri), readable_only=False).drop(*D.TABLE)


def read_logs(spark: SparkSession, tables: list[tuple[str, str, str, str]]) -> DataFrame:
    """Log lines of many tables in one scan. ``tables``: (account, container, table_path, uri).

    Every commit file is matched back to its table by the folder holding its ``_delta_log``.
    """
    if not tables:
        return spark.createDataFrame([], "account string, container string, table_path string, "
                                         "version bigint, line_no bigint, "
                                         "file_modified_at timestamp, action string, "
                                         f"{D.CHECKPOINT_FLAG} boolean")
    existing = _existing_log_dirs(sorted({t[3].rstrip("/") for t in tables}))
    if not existing:
        return read_logs(spark, [])
    lines = _all_lines(spark, [f"{u}/_delta_log" for u in existing])
    keys = spark.createDataFrame(
        [(a, c, p, unquote_root(u).lstrip("/")) for a, c, p, u in tables
         if u.rstrip("/") in existing],
        "account string, container string, table_path string, _root string")
    lines = lines.withColumn("_root", F.regexp_replace(
        F.regexp_replace(F.col("_path"), "/_delta_log/[^/]*$", ""),
        "^[A-Za-z][A-Za-z0-9+.-]*:/*|^/+", ""))
    joined = lines.join(keys, "_root")
    return joined.select("account", "container", "table_path", "version", "line_no",
                         "file_modified_at", "action", D.CHECKPOINT_FLAG)


def _existing_log_dirs(uris: list[str]) -> list[str]:
    """The table URIs whose ``_delta_log`` folder exists, checked with one metadata call per
    filesystem."""
    by_fs: dict = {}
    for u in uris:
        filesystem, path = _filesystem(f"{u}/_delta_log")
        by_fs.setdefault(type(filesystem).__name__ + str(u.split("://")[0]), (filesystem, []))[1] \
            .append((u, path))
    found = []
    for filesystem, items in by_fs.values():
        infos = filesystem.get_file_info([p for _u, p in items])
        found += [u for (u, _p), info in zip(items, infos)
                  if info.type == pafs.FileType.Directory]
    return sorted(found)


def unquote_root(uri: str) -> str:
    """The path part of a table URI as it appears, decoded, in Spark's file metadata."""
    return unquote(uri.split("://", 1)[-1]).rstrip("/")


def read_rows(spark: SparkSession, log: DataFrame, tables: list[tuple[str, str, str, str]],
              columns: list[str]) -> DataFrame:
    """Stored rows of the live files of each table, in the layout of the ``table_rows`` table
    but holding only ``columns`` (as text; NULL where a table lacks one). Equal rows of a file are one row,
    with their number in ``_copies``.

    Only live files and these columns are read; tables of equal schema share a scan. Rows carry a number for
    their file until they are counted, as its names are much longer than the values.
    """
    place = [*D.TABLE, "file_path"]
    result = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*place, *columns]) + f", {COPIES} bigint")
    roots = spark.createDataFrame([(a, c, p, uri.rstrip("/")) for a, c, p, uri in tables],
                                  "account string, container string, table_path string, root string")
    meta = (D.parse(log).where("a.metaData is not null").groupBy(*D.TABLE)
            .agg(F.max_by("a.metaData", F.struct("version", "line_no")).alias("m"))
            .select(*D.TABLE, F.struct("m.schemaString", "m.partitionColumns", F.col(
                "m.configuration")["delta.columnMapping.mode"].alias("mode")).alias("layout")))
    files = (_live_entries(log).withColumnRenamed("path", "file_path").join(F.broadcast(roots), D.TABLE)
             .join(meta, D.TABLE).withColumn("_file", F.monotonically_increasing_id()).checkpoint())
    for layout in [r.layout for r in files.select("layout").distinct().collect()]:
        own = files.where(F.col("layout.schemaString").eqNullSafe(F.lit(layout.schemaString))
                          & F.to_json("layout.partitionColumns").eqNullSafe(F.to_json(F.lit(layout.partitionColumns)))
                          & F.col("layout.mode").eqNullSafe(F.lit(layout.mode)))
        rows = _stored_rows(own.drop("layout"), layout.schemaString, layout.partitionColumns or [],
                            {"delta.columnMapping.mode": layout.mode}, ["_file"], columns)
        rows = (rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES))
                .join(own.select("_file", *place), "_file"))
        result = result.unionByName(rows.select(*place, COPIES, *(
            (F.date_format(c, "yyyy-MM-dd") if t == "date" else F.col(c).cast("string")).alias(c)
            for c, t in rows.dtypes if c in columns)), allowMissingColumns=True)
    return result
