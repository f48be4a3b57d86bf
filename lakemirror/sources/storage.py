"""Recursive listing of storage locations, distributed over executors.

Listing goes through :mod:`pyarrow.fs` inside ``mapInArrow`` tasks, so every file is seen,
including ``_delta_log`` entries, names starting with ``_`` or ``.``, and empty files (Spark's
``binaryFile`` source skips those, which would lose a table's history). Directories are expanded
level by level on the executors, so that no task lists more than its share of directories.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

LISTING_SCHEMA = "rel_path string, is_dir boolean, size_bytes bigint, modified_at timestamp"


@dataclass(frozen=True)
class StorageLayout:
    """How a location (account, container, path) maps to a URI: ``template`` names the three
    parts, e.g. ``"hdfs://lake/{account}/{container}/{path}"``; any filesystem PyArrow and
    Spark can both open works."""

    template: str

    def uri(self, account: str, container: str, path: str) -> str:
        return self.template.format(account=account, container=container, path=path).rstrip("/")


def _filesystem(uri: str):
    from pyarrow import fs
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def _info_rows(infos, base_len):
    from pyarrow import fs
    rel, is_dir, size, mtime = [], [], [], []
    for info in infos:
        if info.type == fs.FileType.NotFound:
            continue
        rel.append(info.path[base_len:].lstrip("/"))
        d = info.type == fs.FileType.Directory
        is_dir.append(d)
        size.append(None if d else info.size)
        mtime.append(info.mtime)
    return rel, is_dir, size, mtime


def _lister(root_uri: str, must_exist: bool):
    def run(batches):
        from pyarrow import fs
        filesystem, base = _filesystem(root_uri)
        base = base.rstrip("/")
        for batch in batches:
            rel, is_dir, size, mtime = [], [], [], []
            for d in batch.column("dir").to_pylist():
                path = f"{base}/{d}" if d else base
                try:
                    infos = filesystem.get_file_info(fs.FileSelector(path))
                except (FileNotFoundError, NotADirectoryError):
                    if must_exist and not d:
                        raise
                    continue  # gone since its parent was listed
                r, i, s, m = _info_rows(infos, len(base) + 1)
                rel += r
                is_dir += i
                size += s
                mtime += m
            yield pa.RecordBatch.from_arrays(
                [pa.array(rel, pa.string()), pa.array(is_dir, pa.bool_()),
                 pa.array(size, pa.int64()),
                 pa.array(mtime, pa.timestamp("us", tz="UTC"))],
                names=["rel_path", "is_dir", "size_bytes", "modified_at"])
    return run


def list_tree(spark: SparkSession, root_uri: str, must_exist: bool = False) -> DataFrame:
    """Every file below ``root_uri``: ``rel_path, size_bytes, modified_at``.

    A missing root lists as empty, unless it ``must_exist``.
    """
    most = 8 * spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "dir string").coalesce(1)
    width = 1
    files = []
    while width:
        listed = (frontier.repartition(min(width, most))
                  .mapInArrow(_lister(root_uri, must_exist), LISTING_SCHEMA)
                  .persist(StorageLevel.MEMORY_AND_DISK))
        files.append(listed.where(~F.col("is_dir")))
        frontier = listed.where(F.col("is_dir")).select(F.col("rel_path").alias("dir"))
        width = frontier.count()
    out = files[0]
    for part in files[1:]:
        out = out.unionByName(part)
    return out.select("rel_path", "size_bytes", "modified_at")


def listing_rows(files: DataFrame, account: str, container: str, root_path: str,
                 listing_id: int = 0) -> DataFrame:
    """A storage listing in the layout of the ``file_listings`` table, so the planning and
    inventory operators apply to it unchanged."""
    return files.select(
        F.lit(listing_id).cast("bigint").alias("listing_id"), F.lit(account).alias("account"),
        F.lit(container).alias("container"), F.lit(root_path).alias("root_path"), "rel_path",
        "size_bytes", "modified_at", F.lit(None).cast("string").alias("content_md5"),
        F.current_timestamp().alias("listed_at"))
