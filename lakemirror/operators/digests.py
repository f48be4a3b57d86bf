"""MD5 digests of stored files, whole or by blocks, to prove what a copy holds."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.operators import copy as CP

BLOCKS_PER_TASK = 1024


def _reader(uri: str, block_bytes: int | None):
    def read(batches):
        from lakemirror.sources.storage import _filesystem
        fs, base = _filesystem(uri)
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                with fs.open_input_file(f"{base.rstrip('/')}/{row['rel_path']}") as file:
                    if block_bytes is None:
                        digest = hashlib.md5()
                        while chunk := file.read(CP.CHUNK):
                            digest.update(chunk)
                        found.append((0, file.tell(), digest.hexdigest()))
                    else:
                        file.seek(row["start"])
                        first = row["start"] // block_bytes
                        for block in range(first, first + BLOCKS_PER_TASK):
                            if not (data := file.read(block_bytes)):
                                break
                            found.append((block, len(data), hashlib.md5(data).hexdigest()))
                blocks, sizes, digests = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["rel_path"]] * len(found), pa.string()), pa.array(blocks, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                    ["rel_path", "block", "size_bytes", "content_md5"])
    return read


_DIGESTS = "rel_path string, block bigint, size_bytes bigint, content_md5 string"


def block_digests(files: DataFrame, uri: str, block_bytes: int = 65_536) -> DataFrame:
    """``rel_path, block, size_bytes, content_md5`` of each block of ``files`` (``rel_path, size_bytes``).

    Many tasks read one large file. Blocks count from 0; an empty file has none.
    """
    ranges = CP.file_ranges(files, block_bytes * BLOCKS_PER_TASK).select("rel_path", "start")
    return CP.spread(ranges).mapInArrow(_reader(uri, block_bytes), _DIGESTS)


def file_digests(files: DataFrame, uri: str) -> DataFrame:
    """``rel_path, size_bytes, content_md5`` of each of ``files`` (``rel_path``) as stored."""
    return CP.spread(files.select("rel_path")).mapInArrow(_reader(uri, None), _DIGESTS).drop("block")
