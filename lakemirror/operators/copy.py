"""Copy planned files byte for byte between storage locations, on the executors.

Files are spread over tasks with balanced bytes (:mod:`lakemirror.operators.packing`); each
task streams its files in chunks through :mod:`pyarrow.fs` with a small thread pool, writes each
to a temporary name next to its target and renames it into place, so a reader never sees a
half-written file and a retried task simply writes again. Every planned file yields one result
row; failures are rows too, never lost exceptions.

A large file is copied in ranges by many tasks, each to a temporary file of its own; only ranges that fail are
copied again. Once all are there, they are joined at the destination, again by many tasks, and checksums compared.

Spark tasks can run more than once (retries, speculation, recomputation after a lost executor),
so callers store the results once (:func:`store_results`) and read them back; later actions
then read the stored table and never copy again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zlib
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.functions.text import seconds_between
from lakemirror.operators.packing import pack
from lakemirror.session import fresh_work_dir

RESULT_SCHEMA = ("rel_path string, action string, outcome string, bytes_copied bigint, "
                 "started_at timestamp, finished_at timestamp, error string")
CHUNK = 8 * 1024 * 1024
#: Files above this size are copied in ranges of this size.
RANGE_BYTES = 256 * 1024 * 1024
MOST_RANGE_TASKS = 10_000
TEMP_SUFFIX = ".partial"
#: Names of the temporary files that copies write; such leftovers in a source are not copied.
OWN_TEMP_FILES = r"\.[0-9a-f]{32}\.partial$"


def _copy_one(src_fs, dst_fs, src, dst):
    tmp = f"{dst}.{uuid.uuid4().hex}{TEMP_SUFFIX}"
    parent = dst.rsplit("/", 1)[0]
    if parent and parent != dst:
        dst_fs.create_dir(parent, recursive=True)
    copied = 0
    try:
        with src_fs.open_input_stream(src) as inp, dst_fs.open_output_stream(tmp) as out:
            while True:
                chunk = inp.read(CHUNK)
                if not chunk:
                    break
                out.write(chunk)
                copied += len(chunk)
        dst_fs.move(tmp, dst)
    except Exception:
        with suppress(OSError):  # it may not exist yet
            dst_fs.delete_file(tmp)
        raise
    return copied


def _copier(src_uri: str, dst_uri: str, threads: int, in_order: bool = False):
    """Copies batches of files. ``in_order``: after a failure the later files of the same folder
    are not copied, since readers rely on the earlier ones."""
    def run(batches):
        from concurrent.futures import ThreadPoolExecutor

        from lakemirror.sources.storage import _filesystem
        src_fs, src_base = _filesystem(src_uri)
        dst_fs, dst_base = _filesystem(dst_uri)

        stopped = set()

        def one(rel, action):
            started = dt.datetime.now(dt.timezone.utc)
            folder = rel.rpartition("/")[0]
            if in_order and folder in stopped:
                return rel, action, "not_run", 0, None, None, "an earlier file of the folder failed"
            try:
                n = _copy_one(src_fs, dst_fs, f"{src_base.rstrip('/')}/{rel}",
                              f"{dst_base.rstrip('/')}/{rel}")
                return rel, action, "copied", n, started, dt.datetime.now(dt.timezone.utc), None
            except Exception as err:
                stopped.add(folder)
                return (rel, action, "failed", 0, started, dt.datetime.now(dt.timezone.utc),
                        f"{type(err).__name__}: {err}")

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                rels = batch.column("rel_path").to_pylist()
                actions = batch.column("action").to_pylist()
                rows = list(pool.map(one, rels, actions))
                cols = list(zip(*rows)) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
                     pa.array(cols[2], pa.string()), pa.array(cols[3], pa.int64()),
                     pa.array(cols[4], pa.timestamp("us", tz="UTC")),
                     pa.array(cols[5], pa.timestamp("us", tz="UTC")),
                     pa.array(cols[6], pa.string())],
                    names=["rel_path", "action", "outcome", "bytes_copied", "started_at",
                           "finished_at", "error"])
    return run


_RANGES = ("rel_path string, action string, start bigint, name string, size bigint, crc bigint, "
           "started_at timestamp, error string")


def part_result(row: dict, run: str, write) -> pa.RecordBatch:
    """Has ``write(name)`` write one part of a file and return its size and checksum; a failure is a result
    too. A part that is written again takes the same name, one that later runs know as a leftover."""
    started = dt.datetime.now(dt.timezone.utc)
    name = f"{row['rel_path']}.{uuid.uuid5(uuid.UUID(run), str(row['start'])).hex}{TEMP_SUFFIX}"
    size, crc, error = 0, 0, None
    try:
        size, crc = write(name)
    except Exception as err:
        error = f"{type(err).__name__}: {err}"
    return pa.RecordBatch.from_arrays(
        [pa.array([v], t) for v, t in zip(
            (row["rel_path"], row["action"], row["start"], name, size, crc, started, error),
            (*[pa.string()] * 2, pa.int64(), pa.string(), pa.int64(), pa.int64(),
             pa.timestamp("us", tz="UTC"), pa.string()))],
        ["rel_path", "action", "start", "name", "size", "crc", "started_at", "error"])


def _range_copier(src_uri: str, dst_uri: str, run: str, size: int):
    """Copies ranges of files to temporary files."""
    def copy(batches):
        from lakemirror.sources.storage import _filesystem
        (src_fs, src_base), (dst_fs, dst_base) = _filesystem(src_uri), _filesystem(dst_uri)
        for batch in batches:
            for row in batch.to_pylist():
                def write(name, rel=row["rel_path"], start=row["start"]):
                    target, crc, left = f"{dst_base.rstrip('/')}/{name}", 0, size
                    dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    with (src_fs.open_input_file(f"{src_base.rstrip('/')}/{rel}") as inp,
                          dst_fs.open_output_stream(target) as out):
                        inp.seek(start)
                        while left and (chunk := inp.read(min(CHUNK, left))):
                            out.write(chunk)
                            crc, left = zlib.crc32(chunk, crc), left - len(chunk)
                    return size - left, crc
                yield part_result(row, run, write)
    return copy


def _open_at(fs, path: str, start: int):
    """Open a new file to write from ``start`` on; what other tasks write elsewhere in it stays."""
    if not isinstance(fs, LocalFileSystem):  # then files are written whole
        return fs.open_output_stream(path)
    out = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    out.seek(start)
    return out


def _piece_writer(src_uri: str, dst_uri: str):
    """Writes pieces that follow each other into the file that they belong to."""
    def place(batches):
        from lakemirror.sources.storage import _filesystem
        (src_fs, src_base), (dst_fs, dst_base) = _filesystem(src_uri), _filesystem(dst_uri)
        for batch in batches:
            for row in batch.to_pylist():
                pieces, size, error = row["pieces"], 0, None
                target = f"{dst_base.rstrip('/')}/{row['rel_path']}"
                try:
                    dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    with _open_at(dst_fs, target, pieces[0]["start"] if pieces else 0) as out:
                        for piece in pieces:
                            crc = 0
                            with src_fs.open_input_file(f"{src_base.rstrip('/')}/{piece['name']}") as inp:
                                inp.seek(piece["skip"])
                                while chunk := inp.read(CHUNK):
                                    out.write(chunk)
                                    crc, size = zlib.crc32(chunk, crc), size + len(chunk)
                            if piece["crc"] not in (None, crc):
                                raise OSError(f"{piece['name']} changed after it was written")
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip((row["rel_path"], size, error), (pa.string(), pa.int64(), pa.string()))],
                    ["rel_path", "size", "error"])
    return place


def write_pieces(files: DataFrame, src_uri: str, dst_uri: str) -> DataFrame:
    """Write new files below ``dst_uri`` from ``pieces`` below ``src_uri``: ``rel_path, size, error`` of each file.

    Pieces are an array of ``start`` (place in the file), ``name``, ``skip`` (bytes left out at its beginning) and
    ``crc`` (checksum, or NULL), in order. On mounted file systems each is written by a task of its own, however
    large the file; other storage can't write in the middle of a file, so one task streams all its pieces.
    """
    from lakemirror.sources.storage import _filesystem
    if isinstance(_filesystem(dst_uri)[0], LocalFileSystem):
        files = files.select("rel_path", F.explode_outer("pieces").alias("piece")).select(
            "rel_path", F.array_compact(F.array("piece")).alias("pieces"))
    written = store_results(spread(files.select("rel_path", "pieces")).mapInArrow(
        _piece_writer(src_uri, dst_uri), "rel_path string, size bigint, error string"),
        fresh_work_dir(files.sparkSession, "written-pieces"))
    return written.groupBy("rel_path").agg(F.sum("size").alias("size"), F.min("error").alias("error"))


def _mover(dst_uri: str):
    """Puts joined files into place if they are complete."""
    def move(batches):
        from lakemirror.sources.storage import _filesystem
        fs, base = _filesystem(dst_uri)
        base = base.rstrip("/")
        for batch in batches:
            for row in batch.to_pylist():
                error, size = row["error"], row["size"] or 0
                try:
                    if not error and size != row["source_bytes"]:
                        raise OSError(f"{size} bytes arrived instead of {row['source_bytes']}")
                    # If it is gone, a task that was lost afterwards has moved it.
                    if not error and fs.get_file_info(f"{base}/{row['joined']}").type != FileType.NotFound:
                        fs.move(f"{base}/{row['joined']}", f"{base}/{row['rel_path']}")
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(
                        (row["rel_path"], row["action"], "failed" if error else "copied", 0 if error else size,
                         row["started_at"], dt.datetime.now(dt.timezone.utc), error),
                        (*[pa.string()] * 3, pa.int64(), *[pa.timestamp("us", tz="UTC")] * 2, pa.string()))],
                    ["rel_path", "action", "outcome", "bytes_copied", "started_at", "finished_at", "error"])
    return move


def file_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """One row with ``start`` per range of each file (``rel_path, size_bytes``); empty files have none."""
    return files.where(F.col("size_bytes") > 0).withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("size_bytes") - 1, F.lit(range_bytes).cast("bigint"))))


def spread(work: DataFrame) -> DataFrame:
    """One task for each row, within reason."""
    return work.repartition(max(1, min(work.count(), MOST_RANGE_TASKS)))


def copy_parts(parts: DataFrame, copier, attempts: int = 3) -> DataFrame:
    """Run ``copier`` on ``parts`` (``rel_path, action, start``, ...) now, and again on those that failed.

    Results are stored after each attempt, so parts that arrived are not copied again.
    """
    spark, arrived = parts.sparkSession, []
    for attempt in range(attempts):
        results = store_results(spread(parts).mapInArrow(copier, _RANGES), fresh_work_dir(spark, "copied-parts"))
        failed = results.where(F.col("error").isNotNull())
        if attempt == attempts - 1 or failed.isEmpty():
            arrived.append(results)
            break
        arrived.append(results.where(F.col("error").isNull()))
        parts = parts.join(failed.select("rel_path", "start"), ["rel_path", "start"], "left_semi")
    return reduce(DataFrame.unionByName, arrived)


def parts_by_file(copied: DataFrame) -> DataFrame:
    return copied.groupBy("rel_path").agg(
        F.sort_array(F.collect_list(F.struct("start", "name", "crc", "error"))).alias("parts"),
        F.min("started_at").alias("started_at"))


def _remover(dst_uri: str):
    def remove(batches):
        from lakemirror.sources.storage import _filesystem
        fs, base = _filesystem(dst_uri)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with suppress(OSError):  # it may not exist, or no longer
                    fs.delete_file(f"{base.rstrip('/')}/{name}")
            yield batch
    return remove


def join_parts(files: DataFrame, dst_uri: str) -> DataFrame:
    """Put each file (``rel_path, action, source_bytes, parts, started_at``) into place from its parts.

    They are joined under a temporary name. It and the parts are removed once all results are stored, so that a
    task which is lost can run again.
    """
    joined = F.concat("rel_path", F.lit("."), F.md5(F.concat(F.lit(str(uuid.uuid4())), "rel_path")), F.lit(TEMP_SUFFIX))
    files = files.withColumns({"joined": joined, "failure": F.array_min("parts.error")})
    pieces = F.transform("parts", lambda p: F.struct(p["start"], p["name"], F.lit(0).cast("bigint").alias("skip"), p["crc"]))
    written = write_pieces(files.where("failure is null").select(F.col("joined").alias("rel_path"), pieces.alias("pieces")),
                           dst_uri, dst_uri)
    whole = files.join(written.withColumnRenamed("rel_path", "joined"), "joined", "left").select(
        "rel_path", "joined", "action", "source_bytes", "started_at", "size", F.coalesce("failure", "error").alias("error"))
    done = store_results(spread(whole).mapInArrow(_mover(dst_uri), RESULT_SCHEMA),
                         fresh_work_dir(files.sparkSession, "joined-files"))
    used = files.select(F.explode(F.array_append("parts.name", F.col("joined"))).alias("name"))
    spread(used).mapInArrow(_remover(dst_uri), "name string").write.format("noop").mode("overwrite").save()
    return done


def copy_in_ranges(files: DataFrame, src_uri: str, dst_uri: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Copy ``files`` (``rel_path, action, source_bytes``), each by as many tasks as it has ranges.

    This happens at once; ranges that fail are tried up to three times.
    """
    ranges = file_ranges(files.withColumn("size_bytes", F.greatest("source_bytes", F.lit(1))), range_bytes)
    copied = copy_parts(ranges.select("rel_path", "action", "start"),
                        _range_copier(src_uri, dst_uri, str(uuid.uuid4()), range_bytes))
    return join_parts(parts_by_file(copied).join(files.select("rel_path", "action", "source_bytes"), "rel_path"), dst_uri)


def copy_files(plan: DataFrame, src_uri: str, dst_uri: str, tasks: int | None = None,
               threads: int = 8, order_by: list[str] | None = None) -> DataFrame:
    """Copy the plan's ``copy_*`` rows from ``src_uri`` to ``dst_uri`` (lazy; store it once).

    ``plan`` needs ``rel_path, action, source_bytes``. Returns one row per copied file.
    ``order_by`` copies the files of each folder one after another in that order, and none after
    one that failed (outcome ``not_run``); different folders are copied in parallel.
    """
    spark = plan.sparkSession
    tasks = tasks or max(1, spark.sparkContext.defaultParallelism)
    keep = list(order_by or [])
    todo = (plan.where(F.col("action").isin("copy_new", "copy_newer", "copy_resized"))
            .select(F.lit(0).alias("_job"), "rel_path", "action", "source_bytes",
                    *[c for c in keep if c != "rel_path"]))
    large = todo.where(F.col("source_bytes") > RANGE_BYTES)
    in_ranges = None
    if not keep and not large.isEmpty():
        in_ranges = copy_in_ranges(large, src_uri, dst_uri, RANGE_BYTES)
        todo = todo.where(F.col("source_bytes") <= RANGE_BYTES)
    if keep:
        folder = F.regexp_extract("rel_path", "^(.*)/", 1)
        packed, threads = todo.repartition(tasks, folder).sortWithinPartitions(*keep), 1
    else:
        packed = pack(todo, tasks=tasks, key="_job").repartitionById(tasks, F.col("task").cast("int"))
    copied = (packed.select("rel_path", "action")
              .mapInArrow(_copier(src_uri, dst_uri, threads, bool(keep)), RESULT_SCHEMA))
    return copied.unionByName(in_ranges) if in_ranges else copied


def store_results(results: DataFrame, path: str) -> DataFrame:
    """Write copy results once and return them read back from storage."""
    results.write.mode("errorifexists").parquet(path)
    return results.sparkSession.read.parquet(path)


def summarize(results: DataFrame, plan: DataFrame) -> DataFrame:
    """One row: status, files copied, skipped and failed, bytes and elapsed seconds."""
    skipped = plan.where(F.col("action").isin("skip", "destination_only")).agg(
        F.count(F.lit(1)).alias("files_skipped"))
    done = results.agg(
        F.count(F.when(F.col("outcome") == "copied", 1)).alias("files_copied"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("files_failed"),
        F.coalesce(F.sum("bytes_copied"), F.lit(0)).cast("bigint").alias("bytes_copied"),
        F.coalesce(seconds_between(F.max("finished_at"), F.min("started_at")), F.lit(0.0))
        .alias("elapsed_seconds"))
    out = done.crossJoin(skipped)
    status = F.when(F.col("files_failed") > 0, F.lit("CompletedWithErrors")).otherwise(
        F.lit("Completed"))
    return out.select(status.alias("status"), "files_copied", "files_skipped", "files_failed",
                      "bytes_copied", "elapsed_seconds")
