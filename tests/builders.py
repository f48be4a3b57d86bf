"""Small hand-made inputs: Delta logs, stored rows and check jobs. All of it is made up for the
tests."""

from __future__ import annotations

import datetime as dt
import json

from lakemirror.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def commit_info(operation="WRITE", params=None, metrics=None, **extra):
    c = {"timestamp": 1767225600000, "operation": operation}
    if params is not None:
        c["operationParameters"] = params
    c.update(extra)
    if metrics is not None:
        c["operationMetrics"] = metrics
    return json.dumps({"commitInfo": c}, separators=(",", ":"))


def protocol(reader=1):
    return json.dumps({"protocol": {"minReaderVersion": reader, "minWriterVersion": 2}})


def metadata(partition_columns=()):
    return json.dumps({"metaData": {"id": "t", "format": {"provider": "parquet", "options": {}},
                                    "schemaString": "{}", "partitionColumns": list(partition_columns),
                                    "configuration": {}, "createdTime": 0}})


def add(path, size=100, partition=None):
    pv = {} if partition is None else {"region": partition}
    return json.dumps({"add": {"path": path, "partitionValues": pv, "size": size,
                               "modificationTime": 1767225600000, "dataChange": True}})


def remove(path):
    return json.dumps({"remove": {"path": path, "deletionTimestamp": 1767225600000,
                                  "dataChange": True}})


class Lake:
    """Collects log lines, stored rows and check jobs for a test."""

    def __init__(self):
        self.log, self.rows, self.jobs = [], [], []
        self._row_id = 0

    def table(self, account, container, path, versions, time_shift=0):
        """``versions``: list of lists of action lines; version numbers follow list order unless
        a list is given as (version, lines)."""
        for i, v in enumerate(versions):
            number, lines = v if isinstance(v, tuple) else (i, v)
            for n, line in enumerate(lines):
                self.log.append((account, container, path, number, n,
                                 T0 + dt.timedelta(hours=number + time_shift), line))

    def store(self, account, container, path, file_path, values):
        """Rows of one data file; ``values`` are status strings (the group column) or dicts."""
        for v in values:
            self._row_id += 1
            row = v if isinstance(v, dict) else {"status": v}
            self.rows.append((row.get("row_id", self._row_id), account, container, path, file_path,
                              row.get("date", dt.date(2026, 1, 1)), row.get("device_id", 1),
                              row.get("region"), row.get("reading", 1.0), row.get("status"),
                              row.get("note")))

    def check(self, job_id, src_path, dst_path, group_column="status", batch="wave-1", seq=None,
              account=None):
        self.jobs.append((job_id, batch, seq if seq is not None else job_id, account, None, "c",
                          None, src_path, dst_path, group_column))

    def frames(self, spark):
        return (spark.createDataFrame(self.jobs, SCHEMAS["check_jobs"]),
                spark.createDataFrame(self.log, SCHEMAS["delta_log"]),
                spark.createDataFrame(self.rows, SCHEMAS["table_rows"]))


def simple_table(lake, account, path, values, info=None, extra_versions=()):
    """A one-file table holding ``values`` (no file when ``values`` is None)."""
    lines = [info or commit_info(params={"mode": "Append"}, metrics={"numOutputRows": "1"}),
             protocol(), metadata()]
    if values is not None:
        lines.append(add("part-0.parquet"))
        lake.store(account, "c", path, "part-0.parquet", values)
    lake.table(account, "c", path, [lines, *extra_versions])
