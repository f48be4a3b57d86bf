"""Which source files can be deleted after a migration. Nothing is deleted here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.functions.text import clean_path, trim_blanks
from lakemirror.operators import jobs as J
from lakemirror.operators import sync as SY
from lakemirror.operators import validate as V
from lakemirror.operators.copy import store_results
from lakemirror.operators.listings import LOCATION, current_files
from lakemirror.session import fresh_work_dir

PLACE = ["account", "container"]
FOLDER = [*PLACE, "folder"]


def _with_parents(folders: DataFrame) -> DataFrame:
    """Each folder and those above it."""
    up = F.array_append(SY.folders_above(F.col("folder")), F.col("folder"))
    return folders.select(*PLACE, F.explode(up).alias("folder")).distinct()


def cleanup_plan(copy_jobs: DataFrame, check_jobs: DataFrame, listings: DataFrame, log: DataFrame, rows: DataFrame,
                 defaults: J.RunDefaults = J.DEFAULTS) -> DataFrame:
    """``account, container, path, size_bytes, action`` of every file that a valid copy job lists at its source.

    A file is proven if each of these jobs has it at the destination with equal size and checksum; others are
    kept (``keep_unproven``). A table is kept whole (``keep_table``) while one of its files is unproven or a
    check of it, or of a table inside it, fails. All else is ``delete``. Folders rather than files are compared
    with the tables, as there are far fewer.
    """
    jobs = J.valid_copy_jobs(copy_jobs, defaults)
    sources = jobs.select("job_id", "src_account", "src_container", "src_path")
    # Copies are dealt by the source file that they belong to, so they are shuffled once. Rows of a job that agree in
    # size and checksum form a group, as comparing their greatest checksums would sort all rows.
    file = ["_hash", "src_account", "src_container", "path"]
    copies = (current_files(listings, dedupe=False)
              .join(F.broadcast(J.copy_job_sides(jobs).join(sources, "job_id")), LOCATION)
              .withColumn("path", F.concat_ws("/", "src_path", "rel_path"))
              .withColumn("_hash", F.xxhash64(*file[1:])).repartition("_hash"))
    alike = copies.groupBy(*file, "job_id", "size_bytes", F.lower("content_md5").alias("md5")).agg(
        F.max(F.col("side") == "source").alias("at_source"), F.max(F.col("side") == "destination").alias("copied"))
    files = store_results(
        alike.where("at_source").groupBy(*file)
        .agg(F.max("size_bytes").alias("size_bytes"), F.min(F.col("copied") & F.col("md5").isNotNull()).alias("proven"))
        .select(F.col("src_account").alias("account"), F.col("src_container").alias("container"), "path", "size_bytes",
                "proven", F.regexp_extract("path", "^(.*)/", 1).alias("folder")),
        fresh_work_dir(listings.sparkSession, "source-files"))

    # The names before each "_delta_log" that has something below it are a table's folder.
    names = F.split("folder", "/")
    logs = F.filter(F.sequence(F.lit(1), F.size(names)), lambda i: F.get(names, i - 1) == "_delta_log")
    tables = (files.where(F.col("folder").contains("_delta_log")).select(*FOLDER).distinct()
              .select(*PLACE, F.explode(F.transform(logs, lambda i: F.array_join(F.slice(names, 1, i - 1), "/")))
                      .alias("folder")).distinct())
    failed = V.job_verdicts(V.validate_batch(check_jobs, log, rows, defaults=defaults)).where("not passed")
    unsafe = (J.valid_check_jobs(check_jobs, defaults).join(failed.select("job_id"), "job_id", "left_semi")
              .select(F.col("source_account").alias("account"), trim_blanks(F.col("source_container")).alias("container"),
                      clean_path(F.col("source_directory")).alias("folder"))
              .unionByName(files.where("not proven").select(*FOLDER)))
    kept_tables = tables.join(_with_parents(unsafe.distinct()), FOLDER, "left_semi")

    folders = files.select(*FOLDER).distinct().withColumn("own", F.col("folder"))
    up = F.array_append(SY.folders_above(F.col("own")), F.col("own"))
    kept = (folders.select(*PLACE, "own", F.explode(up).alias("folder")).join(kept_tables, FOLDER, "left_semi")
            .select(*PLACE, F.col("own").alias("folder")).distinct().withColumn("kept", F.lit(True)))
    return files.join(kept, FOLDER, "left").select(
        *PLACE, "path", "size_bytes",
        F.when(~F.col("proven"), "keep_unproven").when(F.col("kept"), "keep_table").otherwise("delete").alias("action"))
