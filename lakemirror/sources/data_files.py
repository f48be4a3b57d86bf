"""Rows of a Delta table's data files, read by tasks from a distributed table of files.

The list of files never reaches the driver: each task opens the Parquet files, or single row groups of
large ones, that Spark deals to it. It finds columns by the names or field ids that the table's schema maps
them to, and leaves out rows that a deletion vector names.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lakemirror.sources.storage import _filesystem

#: Files above this size are read one row group at a time, by as many tasks.
SPLIT_BYTES = 128 << 20
#: Numbers that mark a stored bitmap: of a deletion vector, and of its parts without and with runs.
VECTOR_MAGIC, PLAIN_COOKIE, RUN_COOKIE = 1681511377, 12346, 12347
_NAME, _ID = "delta.columnMapping.physicalName", "delta.columnMapping.id"


def _bitmap(data: memoryview, at: int) -> tuple[list[np.ndarray], int]:
    """The 32-bit numbers of one Roaring bitmap that starts at ``at``, and where it ends."""
    cookie, = struct.unpack_from("<I", data, at)
    runs = np.zeros(0, bool)
    if cookie & 0xFFFF == RUN_COOKIE:
        n, at = (cookie >> 16) + 1, at + 4
        runs = np.unpackbits(np.frombuffer(data, np.uint8, (n + 7) // 8, at), bitorder="little").astype(bool)
        at += (n + 7) // 8
    elif cookie == PLAIN_COOKIE:
        n, at = struct.unpack_from("<I", data, at + 4)[0], at + 8
    else:
        raise ValueError("not a deletion vector")
    heads = np.frombuffer(data, "<u2", 2 * n, at).astype(np.int64).reshape(-1, 2)
    at += 4 * n
    if not len(runs) or n >= 4:  # where each container starts, which reading in order doesn't need
        at += 4 * n
    out = []
    for i, (high, last) in enumerate(heads.tolist()):
        if len(runs) and runs[i]:
            count, = struct.unpack_from("<H", data, at)
            pairs = np.frombuffer(data, "<u2", 2 * count, at + 2).astype(np.int64).reshape(-1, 2)
            low = np.concatenate([np.arange(a, a + more + 1) for a, more in pairs.tolist()])
            at += 2 + 4 * count
        elif last < 4096:
            low = np.frombuffer(data, "<u2", last + 1, at).astype(np.int64)
            at += 2 * (last + 1)
        else:
            low = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, 8192, at), bitorder="little"))
            at += 8192
        out.append(low + (high << 16))
    return out, at


def deleted_positions(data: bytes) -> np.ndarray:
    """The row positions that a serialized deletion vector names, ascending."""
    magic, n = struct.unpack_from("<IQ", data)
    if magic != VECTOR_MAGIC:
        raise ValueError("not a deletion vector")
    view, at, out = memoryview(data), 12, [np.zeros(0, np.int64)]
    for _ in range(n):
        high, = struct.unpack_from("<I", data, at)
        parts, at = _bitmap(view, at + 4)
        out += [p + (high << 32) for p in parts]
    return np.concatenate(out)


@lru_cache(maxsize=4)
def read_vector(root: str, kind: str, where: str, offset: int | None, size: int) -> np.ndarray:
    """The positions of a table's deletion vector: kept in the log (``i``), in a file below the table's ``root``
    (``u``), or in a file named in full (``p``)."""
    if kind == "i":
        return deleted_positions(base64.z85decode(where)[:size])
    if kind == "u":
        name = uuid.UUID(bytes=base64.z85decode(where[-20:]))
        where = "/".join(filter(None, (root, where[:-20], f"deletion_vector_{name}.bin")))
    filesystem, path = _filesystem(unquote(where) if kind == "p" else where)
    with filesystem.open_input_file(path) as file:
        file.seek(offset or 0)
        stored, = struct.unpack(">I", file.read(4))
        data = file.read(stored)
        if stored != size or struct.unpack(">I", file.read(4))[0] != zlib.crc32(data):
            raise ValueError(f"damaged deletion vector in {where}")
    return deleted_positions(data)


def _find(field: T.StructField, there: list[pa.Field], by_id: bool) -> int | None:
    """Place of a schema's field among those of a file."""
    if by_id:
        wanted = str(field.metadata.get(_ID)).encode()
        found = [i for i, f in enumerate(there) if (f.metadata or {}).get(b"PARQUET:field_id") == wanted]
    else:
        name = (field.metadata or {}).get(_NAME, field.name)
        found = [i for i, f in enumerate(there) if f.name == name]
    return found[0] if found else None


def _fitted(array: pa.Array, want: T.DataType, by_id: bool) -> pa.Array:
    """A file's column with the type and the nested names of the table's schema."""
    target = to_arrow_type(want)
    if array.type == target:
        return array
    if isinstance(want, T.StructType):
        there, parts = [array.type.field(i) for i in range(array.type.num_fields)], array.flatten()
        places = [_find(f, there, by_id) for f in want.fields]
        columns = [pa.nulls(len(array), to_arrow_type(f.dataType)) if i is None else _fitted(parts[i], f.dataType, by_id)
                   for f, i in zip(want.fields, places)]
        return pa.StructArray.from_arrays(columns, fields=list(target), mask=array.is_null())
    if isinstance(want, (T.ArrayType, T.MapType)):
        array = array.take(pa.array(np.arange(len(array))))  # offsets from 0, whatever it was cut from
        if isinstance(want, T.ArrayType):
            return pa.ListArray.from_arrays(array.offsets, _fitted(array.values, want.elementType, by_id),
                                            type=target, mask=array.is_null())
        return pa.MapArray.from_arrays(array.offsets, _fitted(array.keys, want.keyType, by_id),
                                       _fitted(array.items, want.valueType, by_id), type=target, mask=array.is_null())
    return array.cast(target, safe=False)


def read_data_files(files: DataFrame, schema: T.StructType, keep: list[str], by_id: bool = False) -> DataFrame:
    """The rows of ``files``: columns ``keep`` of ``files``, then those of ``schema``.

    ``files`` has ``root`` (the table's location), ``file`` (a path below it, or a full one), ``size_bytes`` and
    ``vector`` (a struct as in the log, or NULL). ``schema`` is the table's, with its metadata, but for partition
    columns; ``by_id``: columns are found by field id. Columns that a file lacks are NULL.
    """
    n_bytes, n_files = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0)), F.count("*")).first()
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, n_bytes // SPLIT_BYTES)
    units = T.StructType([*files.schema.fields, T.StructField("group", T.IntegerType()),
                          T.StructField("first_row", T.LongType())])

    def opened(root: str, file: str) -> pq.ParquetFile:
        filesystem, path = _filesystem(file if "://" in file or file.startswith("/") else f"{root}/{file}")
        return pq.ParquetFile(filesystem.open_input_file(path), coerce_int96_timestamp_unit="us")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                groups = [(-1, 0)]
                if (row["size_bytes"][0].as_py() or 0) > SPLIT_BYTES:
                    meta = opened(row["root"][0].as_py(), row["file"][0].as_py()).metadata
                    counts = [meta.row_group(g).num_rows for g in range(meta.num_row_groups)]
                    groups = list(enumerate(np.append(0, np.cumsum(counts))[:-1].tolist()))
                columns = [c.take(pa.array([0] * len(groups))) for c in row.columns]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([g for g, _ in groups], pa.int32()), pa.array([n for _, n in groups], pa.int64())],
                    units.names)

    out = T.StructType([*(files.schema[c] for c in keep), *schema.fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, unit in enumerate(batch.to_pylist()):
                file = opened(unit["root"], unit["file"])
                there = list(file.schema_arrow)
                places = [_find(f, there, by_id) for f in schema.fields]
                names = [there[p].name for p in places if p is not None]
                gone = np.zeros(0, np.int64)
                if v := unit["vector"]:
                    gone = read_vector(unit["root"], v["storageType"], v["pathOrInlineDv"], v["offset"], v["sizeInBytes"])
                groups = range(file.num_row_groups) if unit["group"] < 0 else [unit["group"]]
                kept, position = [batch[c].slice(i, 1) for c in keep], unit["first_row"]
                for rows in file.iter_batches(row_groups=groups, columns=names):
                    low, high = np.searchsorted(gone, [position, position + len(rows)])
                    left = np.delete(np.arange(len(rows)), gone[low:high] - position)
                    position += len(rows)
                    if len(left) < len(rows):
                        rows = rows.take(pa.array(left))
                    columns = [pa.nulls(len(left), to_arrow_type(f.dataType)) if p is None else
                               _fitted(rows[there[p].name], f.dataType, by_id) for f, p in zip(schema.fields, places)]
                    yield pa.RecordBatch.from_arrays(
                        [*(k.take(pa.array(np.zeros(len(left), np.int64))) for k in kept), *columns], out.names)

    return (files.mapInArrow(split, units).repartition(max(1, min(tasks, n_files + n_bytes // SPLIT_BYTES)))
            .mapInArrow(read, out))
