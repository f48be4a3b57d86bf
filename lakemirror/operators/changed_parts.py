"""Update large files by moving only the parts that changed.

Both versions of a file are cut where a hash of the last 64 bytes takes certain values. The cuts depend on
nothing but these bytes, so after an insertion they soon fall on the same content again, and many tasks can
cut one file: each owns the parts that begin in its range. Parts of the new version that the old one also
holds are taken from there.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.operators import copy as CP
from lakemirror.session import fresh_work_dir

WINDOW = 64
#: Average size of a part; a power of two.
PART_BYTES = 8192
_BLOCK = 256 * 1024
_FACTOR = 0x9E3779B1
_PARTS = "rel_path string, start bigint, length bigint, digest binary"


def _digest():
    return hashlib.blake2b(digest_size=16)


def cuts(data: bytes, part_bytes: int = PART_BYTES) -> np.ndarray:
    """Offsets in ``data`` at which a part begins, judged by the 64 bytes before each.

    A run of equal bytes gives one cut at most. Offsets up to 64 have too few bytes before them.
    """
    h = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    width = 1
    while width < WINDOW:
        h[width:] += h[:-width] * np.uint32(pow(_FACTOR, width, 1 << 32))
        width *= 2
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    hit = h < np.uint32((1 << 32) // part_bytes)
    hit[:WINDOW] = False
    return np.flatnonzero(hit[1:] & ~hit[:-1]) + 2


def parts_of(stream, begin: int, end: int, part_bytes: int = PART_BYTES):
    """``(start, length, digest)`` of each part of an open file that starts in ``begin`` to ``end``."""
    at = max(0, begin - WINDOW - 2)
    stream.seek(at)
    before, start, digest = b"", 0 if begin == 0 else None, _digest()
    while block := stream.read(_BLOCK):
        done = 0
        for cut in cuts(before + block, part_bytes) - len(before):
            here = at + int(cut)
            if cut <= 0 or here < begin:
                continue
            if start is not None:
                digest.update(block[done:cut])
                yield start, here - start, digest.digest()
            if here >= end:
                return
            start, digest, done = here, _digest(), int(cut)
        at += len(block)
        if start is None and at >= end:
            return
        digest.update(block[done:])
        before = (before + block)[-WINDOW - 1:]
    if start is not None and at > start:
        yield start, at - start, digest.digest()


def _cutter(uri: str, part_bytes: int, range_bytes: int):
    def cut(batches):
        from lakemirror.sources.storage import _filesystem
        fs, base = _filesystem(uri)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{base.rstrip('/')}/{row['rel_path']}") as file:
                    found = list(parts_of(file, row["start"], row["start"] + range_bytes, part_bytes))
                starts, lengths, digests = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["rel_path"]] * len(found), pa.string()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(digests, pa.binary())],
                    ["rel_path", "start", "length", "digest"])
    return cut


def file_parts(files: DataFrame, uri: str, part_bytes: int = PART_BYTES,
               range_bytes: int = CP.RANGE_BYTES) -> DataFrame:
    """``rel_path, start, length, digest`` of all parts of ``files`` (``rel_path, size_bytes``) below ``uri``."""
    ranges = CP.file_ranges(files, range_bytes).select("rel_path", "start")
    return CP.spread(ranges).mapInArrow(_cutter(uri, part_bytes, range_bytes), _PARTS)


def _builder(src_uri: str, dst_uri: str, run: str):
    """Writes stretches of the new versions from parts of both versions, each checked by its digest."""
    def build(batches):
        from lakemirror.sources.storage import _filesystem
        (src_fs, src_base), (dst_fs, dst_base) = _filesystem(src_uri), _filesystem(dst_uri)
        src_base, dst_base = src_base.rstrip("/"), dst_base.rstrip("/")
        for batch in batches:
            for row in batch.to_pylist():
                def write(name, rel=row["rel_path"], parts=row["parts"]):
                    size = crc = 0
                    with (src_fs.open_input_file(f"{src_base}/{rel}") as new,
                          dst_fs.open_input_file(f"{dst_base}/{rel}") as old,
                          dst_fs.open_output_stream(f"{dst_base}/{name}") as out):
                        for part in parts:
                            file, digest, left = (new if part["old_start"] is None else old), _digest(), part["length"]
                            file.seek(part["start"] if part["old_start"] is None else part["old_start"])
                            while left and (chunk := file.read(min(CP.CHUNK, left))):
                                out.write(chunk)
                                digest.update(chunk)
                                crc, left, size = zlib.crc32(chunk, crc), left - len(chunk), size + len(chunk)
                            if digest.digest() != part["digest"]:
                                raise OSError(f"{rel} changed while it was copied")
                    return size, crc
                yield CP.part_result(row, run, write)
    return build


def sync_changed_parts(files: DataFrame, src_uri: str, dst_uri: str, part_bytes: int = PART_BYTES,
                       range_bytes: int = CP.RANGE_BYTES) -> DataFrame:
    """Bring ``files`` (``rel_path, source_bytes, destination_bytes``), which exist on both sides, up to date.

    Returns the columns of a copy result and ``bytes_moved``, the bytes read from the source's version; all
    others come from the old version. That one is replaced only once the new one is complete, and stays if
    anything fails. A stretch without any cut is one part, however long, and moves whole.
    """
    spark = files.sparkSession
    old = (file_parts(files.select("rel_path", F.col("destination_bytes").alias("size_bytes")), dst_uri, part_bytes,
                      range_bytes)
           .groupBy("rel_path", "length", "digest").agg(F.min("start").alias("old_start")))
    new = file_parts(files.select("rel_path", F.col("source_bytes").alias("size_bytes")), src_uri, part_bytes,
                     range_bytes)
    plan = CP.store_results(new.join(old, ["rel_path", "length", "digest"], "left"),
                            fresh_work_dir(spark, "changed-parts"))
    stretches = (plan.groupBy("rel_path", F.expr(f"start div {int(range_bytes)}").alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "digest", "old_start"))).alias("parts"))
        .select("rel_path", F.lit("copy_changed").alias("action"), F.col("parts")[0]["start"].alias("start"), "parts"))
    built = CP.copy_parts(stretches, _builder(src_uri, dst_uri, str(uuid.uuid4())))
    # A file that is empty now has no parts, but is replaced like the others.
    whole = (files.select("rel_path", "source_bytes").join(CP.parts_by_file(built), "rel_path", "left")
             .withColumn("action", F.lit("copy_changed")).withColumn("parts", F.coalesce("parts", F.array()))
             .withColumn("started_at", F.coalesce("started_at", F.current_timestamp())))
    moved = plan.groupBy("rel_path").agg(
        F.coalesce(F.sum(F.when(F.col("old_start").isNull(), F.col("length"))), F.lit(0)).alias("bytes_moved"))
    return CP.join_parts(whole, dst_uri).join(moved, "rel_path", "left").fillna(0, ["bytes_moved"])
