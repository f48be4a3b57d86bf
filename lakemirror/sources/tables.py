"""Input tables kept as Parquet, one file or folder per table below a root folder.

The tables describe a migration between storage accounts:

* ``copy_jobs``, ``check_jobs``  the datasets to copy and the Delta tables to validate;
* ``file_listings``             one row per file seen by a recursive listing of a location;
* ``delta_log``                 one row per line of a Delta ``_delta_log`` commit file;
* ``table_rows``                one row per row stored in a Delta table's data file;
* ``transfer_events``           one row per attempt to copy one file in a copy run;
* ``tool_log``                  one row per line of the copy tool's text log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = (
    "copy_jobs", "check_jobs", "file_listings", "delta_log", "table_rows",
    "transfer_events", "tool_log",
)

#: Column layout of each table; used when a table is read as a stream (no inference there).
SCHEMAS = {
    "copy_jobs": "job_id bigint, batch string, seq int, src_account string, dst_account string, "
                 "src_container string, dst_container string, src_path string, dst_path string",
    "check_jobs": "job_id bigint, batch string, seq int, source_account string, "
                  "destination_account string, source_container string, "
                  "destination_container string, source_directory string, "
                  "destination_directory string, group_column string",
    "file_listings": "listing_id bigint, account string, container string, root_path string, "
                     "rel_path string, size_bytes bigint, modified_at timestamp, "
                     "content_md5 string, listed_at timestamp",
    "delta_log": "account string, container string, table_path string, version bigint, "
                 "line_no int, file_modified_at timestamp, action string",
    "table_rows": "row_id bigint, account string, container string, table_path string, "
                  "file_path string, date date, device_id bigint, region string, "
                  "reading double, status string, note string",
    "transfer_events": "event_id bigint, run_id bigint, job_id bigint, rel_path string, "
                       "attempt int, outcome string, bytes_copied bigint, started_at timestamp, "
                       "finished_at timestamp, logged_at timestamp, error string",
    "tool_log": "line_id bigint, run_id bigint, job_id bigint, logged_at timestamp, "
                "message string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read one input table as a file stream: every Parquet file of that table is a stream item.

    ``root`` may hold the table as ``<name>.parquet`` (a file or a folder of part files) or as a
    folder ``<name>`` of part files; new files appearing there are picked up by later batches.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = root.rstrip("/")
    plain = f"{root}/{name}.parquet"
    if "://" not in root and os.path.isfile(plain):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    if "://" not in root and not os.path.isdir(plain):
        return reader.parquet(f"{root}/{name}")
    return reader.parquet(plain)
