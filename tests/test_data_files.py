"""Delta tables on storage that use column mapping and deletion vectors. All files are made by hand."""

import base64
import json
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet as pq

from lakemirror.sources import data_files, delta_dir


def container(low, kind):
    """One container of a bitmap: an array of values, a bitset, or runs."""
    if kind == "runs":
        edges = np.flatnonzero(np.diff(low) != 1)
        first, last = low[np.append(0, edges + 1)], low[np.append(edges, len(low) - 1)]
        return struct.pack("<H", len(first)) + np.stack([first, last - first], 1).astype("<u2").tobytes()
    if kind == "bits":
        bits = np.zeros(65536, np.uint8)
        bits[low] = 1
        return np.packbits(bits, bitorder="little").tobytes()
    return low.astype("<u2").tobytes()


def vector(positions, runs=False):
    """A deletion vector as writers store it."""
    positions = np.array(sorted(positions), np.int64)
    out = struct.pack("<IQ", data_files.VECTOR_MAGIC, len(np.unique(positions >> 32)))
    for high in np.unique(positions >> 32):
        own = positions[positions >> 32 == high] & 0xFFFFFFFF
        keys = np.unique(own >> 16)
        lows = [own[own >> 16 == k] & 0xFFFF for k in keys]
        kinds = ["runs" if runs else "bits" if len(x) > 4096 else "array" for x in lows]
        bodies = [container(x, kind) for x, kind in zip(lows, kinds)]
        head = (struct.pack("<I", data_files.RUN_COOKIE | (len(keys) - 1) << 16) + np.packbits(
            np.ones(len(keys), np.uint8), bitorder="little").tobytes()) if runs else struct.pack(
            "<II", data_files.PLAIN_COOKIE, len(keys))
        head += b"".join(struct.pack("<HH", k, len(x) - 1) for k, x in zip(keys, lows))
        if not runs or len(keys) >= 4:
            starts = np.cumsum([0, *map(len, bodies)])[:-1] + len(head) + 4 * len(keys)
            head += starts.astype("<u4").tobytes()
        out += struct.pack("<I", high) + head + b"".join(bodies)
    return out


@pytest.mark.parametrize("runs", [False, True])
def test_vectors_of_all_kinds(runs):
    for positions in ([], [0], [5, 65535, 65536], range(3, 9000), [*range(70000, 80000), 2**33 + 7, 2**33 + 65540],
                      [k * 65536 + 1 for k in range(6)]):
        assert data_files.deleted_positions(vector(positions, runs)).tolist() == sorted(positions)
    with pytest.raises(ValueError):
        data_files.deleted_positions(bytes(20))


def field(name, kind, number=None, physical=None):
    mapped = {} if number is None else {"delta.columnMapping.id": number, "delta.columnMapping.physicalName": physical}
    return {"name": name, "type": kind, "nullable": True, "metadata": mapped}


def write_log(root, *commits):
    (root / "_delta_log").mkdir(parents=True)
    for version, actions in enumerate(commits):
        (root / f"_delta_log/{version:020d}.json").write_text("\n".join(map(json.dumps, actions)))


def start(fields, partitions=(), features=(), **configuration):
    return [{"protocol": {"minReaderVersion": 3, "minWriterVersion": 7, "readerFeatures": list(features)}},
            {"metaData": {"id": "t", "schemaString": json.dumps({"type": "struct", "fields": fields}),
                          "partitionColumns": list(partitions), "configuration": configuration}}]


def added(path, size=1, deleted=None, **values):
    return {"add": {"path": path, "size": size, "partitionValues": values, "deletionVector": deleted}}


def in_file(root, data, prefix=""):
    """Store a vector behind another one; returns its description."""
    name = uuid.uuid4()
    (root / prefix).mkdir(exist_ok=True)
    (root / prefix / f"deletion_vector_{name}.bin").write_bytes(
        b"\x01" + b"other" + struct.pack(">I", len(data)) + data + struct.pack(">I", zlib.crc32(data)))
    return {"storageType": "u", "pathOrInlineDv": prefix + base64.z85encode(name.bytes).decode(), "offset": 6,
            "sizeInBytes": len(data)}


@pytest.mark.parametrize("split", [False, True])
def test_deleted_rows_are_left_out(spark, tmp_path, split):
    for name, first in (("a b.parquet", 0), ("c.parquet", 1000), ("d.parquet", 2000)):
        pq.write_table(pa.table({"id": pa.array(range(first, first + 1000), pa.int64())}), tmp_path / name, row_group_size=300)
    old, new = in_file(tmp_path, vector([1])), in_file(tmp_path, vector([1, *range(299, 650)]), "xy")
    raw = vector([0, 999], runs=True)
    inline = {"storageType": "i", "pathOrInlineDv": base64.z85encode(raw + bytes(-len(raw) % 4)).decode(), "sizeInBytes": len(raw)}
    size = data_files.SPLIT_BYTES + 1 if split else 1  # files said to be large are read by row groups
    write_log(tmp_path, [*start([field("id", "long")], features=["deletionVectors"]),
                         added("a%20b.parquet", size, old), added("c.parquet", size, inline), added("d.parquet", size)],
              [added("a%20b.parquet", size, new), {"remove": {"path": "a%20b.parquet", "deletionVector": old}}])
    got = sorted(r.id for r in delta_dir.read_snapshot(spark, str(tmp_path)).collect())
    assert got == sorted({*range(3000)} - {1, *range(299, 650), 1000, 1999})


@pytest.mark.parametrize("mode", ["name", "id"])
def test_renamed_and_dropped_columns(spark, tmp_path, mode):
    inner = {"type": "struct", "fields": [field("new", "string", 4, "col-4"), field("late", "long", 9, "col-9")]}
    fields = [field("key", "long", 1, "col-1"), field("part", "string", 2, "col-2"), field("info", inner, 3, "col-3"),
              field("many", {"type": "array", "elementType": inner, "containsNull": True}, 5, "col-5")]

    def stored(number, kind):  # by id, the names in the files mean nothing
        return pa.field(f"col-{number}" if mode == "name" else f"x{number}", kind, metadata={"PARQUET:field_id": str(number)})

    pair = pa.struct([stored(8, pa.int32()), stored(4, pa.string())])
    parts = ["x8", "x4"] if mode == "id" else ["col-8", "col-4"]
    values = [dict(zip(parts, (1, "a"))), None, dict(zip(parts, (2, None)))]
    pq.write_table(pa.Table.from_arrays(
        [pa.array([7, 7, 7], pa.int32()), pa.array(values, pair), pa.array([values, None, []], pa.list_(pair)), pa.array([1, 2, None], pa.int32())],
        schema=pa.schema([stored(7, pa.int32()), stored(3, pair), stored(5, pa.list_(pair)), stored(1, pa.int32())])),
        tmp_path / "a.parquet")
    write_log(tmp_path, [*start(fields, ["part"], ["columnMapping"], **{"delta.columnMapping.mode": mode}),
                         added("a.parquet", **{"col-2": "p"})])
    a, b = ("a", None), (None, None)
    assert [tuple(r) for r in delta_dir.read_snapshot(spark, str(tmp_path)).collect()] == [
        (1, "p", a, [a, None, b]), (2, "p", None, None), (None, "p", b, [])]
    assert delta_dir.read_snapshot(spark, str(tmp_path), ["part", "key"]).columns == ["key", "part"]


def test_unknown_features_are_refused(spark, tmp_path):
    write_log(tmp_path, start([field("id", "long")], features=["variantType"]))
    with pytest.raises(delta_dir.UnreadableTable, match="variantType"):
        delta_dir.read_snapshot(spark, str(tmp_path))
