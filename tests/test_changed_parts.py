"""Large files: copied in ranges, updated by their changed parts, and digested in blocks. All content is made up."""

import hashlib
import io
import os
import random

import pytest

from lakemirror.operators import changed_parts as CH
from lakemirror.operators import copy as CP
from lakemirror.operators.digests import block_digests, file_digests


def noise(size, seed=1):
    return random.Random(seed).randbytes(size)


@pytest.mark.parametrize("data", [b"", b"a", noise(64), noise(300_000), b"\0" * 300_000,
                                  b"abc" * 50_000 + noise(300_000, 2)])
def test_parts_are_the_same_for_any_ranges(data):
    whole = list(CH.parts_of(io.BytesIO(data), 0, len(data), 1024)) if data else []
    assert b"".join(data[s:s + n] for s, n, _ in whole) == data
    for step in (7_001, 65_536):
        assert whole == [p for a in range(0, len(data), step)
                         for p in CH.parts_of(io.BytesIO(data), a, a + step, 1024)]
    short = data[:3000]
    assert list(CH.parts_of(io.BytesIO(short), 0, 3000, 16) if short else []) == [
        p for a in range(len(short)) for p in CH.parts_of(io.BytesIO(short), a, a + 1, 16)]


def write(root, files):
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def stored(root):
    return {os.path.relpath(os.path.join(d, f), root): open(os.path.join(d, f), "rb").read()
            for d, _, names in os.walk(root) for f in names}


def test_only_changed_parts_move(spark, tmp_path):
    body = noise(900_000)
    new = {"d/insert": noise(500, 3) + body, "same": body, "cut": body[:400_000] + body[450_000:], "other": noise(9_000, 4),
           "emptied": b"", "filled": b"now there", "twice": body + body}
    old = {"d/insert": body, "same": body, "cut": body, "other": noise(9_000, 5), "emptied": b"old", "filled": b"",
           "twice": body}
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write(src, new)
    write(dst, old)
    files = spark.createDataFrame([(n, len(new[n]), len(old[n])) for n in new],
                                  "rel_path string, source_bytes bigint, destination_bytes bigint")
    got = {r.rel_path: r for r in CH.sync_changed_parts(files, src, dst, range_bytes=200_000).collect()}
    assert stored(dst) == new
    assert {r.outcome for r in got.values()} == {"copied"} and {r.error for r in got.values()} == {None}
    moved = {n: r.bytes_moved for n, r in got.items()}
    assert moved["same"] == moved["emptied"] == 0 and moved["other"] == 9_000 and moved["filled"] == 9
    assert 500 <= moved["d/insert"] < 100_000 and moved["cut"] < 100_000 and moved["twice"] < 100_000


def test_old_version_stays_if_the_new_one_fails(spark, tmp_path, monkeypatch):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write(src, {"f": noise(50_000)})
    write(dst, {"f": noise(50_000, 2)})
    files = spark.createDataFrame([("f", 60_000, 50_000)], "rel_path string, source_bytes bigint, destination_bytes bigint")
    (row,) = CH.sync_changed_parts(files, src, dst).collect()  # shorter than announced
    assert row.outcome == "failed" and stored(dst) == {"f": noise(50_000, 2)}


def test_failed_ranges_alone_are_copied_again(spark, tmp_path):
    src, dst, seen = str(tmp_path / "src"), str(tmp_path / "dst"), str(tmp_path / "seen")
    data = noise(10_000)
    write(src, {"f": data})
    os.makedirs(seen)
    copy = CP._range_copier(src, dst, "0" * 32, 1000)

    def fails_once(batches):
        for result in copy(batches):
            start = result.column("start")[0].as_py()
            tries = len([n for n in os.listdir(seen) if n.startswith(f"{start}-")])
            open(os.path.join(seen, f"{start}-{tries}"), "w").close()
            if start == 3000 and not tries:
                import pyarrow as pa
                result = result.set_column(7, "error", pa.array(["made-up failure"]))
            yield result

    files = spark.createDataFrame([("f", "copy_new", len(data))], "rel_path string, action string, source_bytes bigint")
    ranges = CP.file_ranges(files.withColumnRenamed("source_bytes", "size_bytes"), 1000).drop("size_bytes")
    copied = CP.copy_parts(ranges, fails_once)
    assert sorted(os.listdir(seen)) == sorted([f"{i}000-0" for i in range(1, 10)] + ["0-0", "3000-1"])
    (row,) = CP.join_parts(CP.parts_by_file(copied).join(files, "rel_path"), dst).collect()
    assert row.outcome == "copied" and stored(dst) == {"f": data}


def test_digests(spark, tmp_path):
    files = {"a": noise(2_500), "empty": b""}
    write(str(tmp_path), files)
    df = spark.createDataFrame([(n, len(d)) for n, d in files.items()], "rel_path string, size_bytes bigint")
    md5 = lambda d: hashlib.md5(d).hexdigest()
    assert {tuple(r) for r in file_digests(df, str(tmp_path)).collect()} == {(n, len(d), md5(d)) for n, d in files.items()}
    a = files["a"]
    assert sorted(tuple(r) for r in block_digests(df, str(tmp_path), 1000).collect()) == [
        ("a", i, len(a[i * 1000:][:1000]), md5(a[i * 1000:][:1000])) for i in range(3)]


def test_no_task_reads_a_whole_large_file(spark, tmp_path, monkeypatch):
    tasks, writer = str(tmp_path / "tasks"), CP._piece_writer
    os.makedirs(tasks)

    def counted(src, dst):
        def write_and_count(batches):
            for result in writer(src, dst)(batches):
                with open(os.path.join(tasks, os.urandom(8).hex()), "w") as f:
                    f.write(str(result.column("size")[0].as_py()))
                yield result
        return write_and_count

    monkeypatch.setattr(CP, "_piece_writer", counted)
    data = noise(10_500)
    write(str(tmp_path / "src"), {"d/f": data})
    files = spark.createDataFrame([("d/f", "copy_new", len(data))], "rel_path string, action string, source_bytes bigint")
    (row,) = CP.copy_in_ranges(files, str(tmp_path / "src"), f"file://{tmp_path}/dst", 1000).collect()
    assert row.outcome == "copied" and stored(str(tmp_path / "dst")) == {"d/f": data}
    assert sorted(int(open(os.path.join(tasks, n)).read()) for n in os.listdir(tasks)) == [500] + [1000] * 10


def test_storage_that_only_appends_gets_whole_files(spark, tmp_path, monkeypatch):
    from lakemirror.sources import storage
    write(str(tmp_path / "src"), {"a": b"0123", "b": b"456"})
    files = spark.createDataFrame([("ab", [(0, "a", 1, None), (3, "b", 0, None)]), ("none", [])],
                                  "rel_path string, pieces array<struct<start bigint, name string, skip bigint, crc bigint>>")
    monkeypatch.setattr(storage, "_filesystem", lambda uri: (None, uri))  # tasks still see the real one
    got = CP.write_pieces(files, str(tmp_path / "src"), str(tmp_path / "dst")).collect()
    assert {tuple(r) for r in got} == {("ab", 6, None), ("none", 0, None)}
    assert stored(str(tmp_path / "dst")) == {"ab": b"123456", "none": b""}
