"""Stored state tables that later batches merge into.

Each merge adds a new folder next to the previous ones and then adds it to the list of versions
(``versions``), so a failed merge leaves the last good version readable, and a store that is opened
again goes on from there. A merge writes only what it brings; readers combine the folders, and every
``MOST_PARTS`` merges these are written as one. State is kept as merge-friendly aggregates (max,
min, set membership), which makes merging the same input twice a no-op and the result
independent of how the input was split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.operators import listings as L
from lakemirror.operators import transfers as TR


#: Folders that make up a state at most; one more merge writes them as one.
MOST_PARTS = 16
VERSIONS = "version bigint, folder string, first bigint"


class _Versioned:
    def __init__(self, spark: SparkSession, path: str, parts: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts
        self.version, self.folders = 0, []
        try:
            last = (spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
                    .orderBy(F.desc("version")).limit(MOST_PARTS).collect())
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        else:
            if last:
                self.version = last[0]["version"]
                first = last[0]["first"] or self.version  # older stores have a whole state in each folder
                self.folders = [r["folder"] for r in reversed(last) if r["version"] >= first]

    def current(self, part: str) -> DataFrame | None:
        """All rows of the state; keys occur once per merge that brought them."""
        if self.version == 0:
            return None
        return self.spark.read.parquet(*(f"{self.path}/{folder}/{part}" for folder in self.folders))

    def write(self, frames: dict[str, DataFrame], add: bool = False) -> None:
        """Write a new version: ``frames`` alone, or with ``add`` together with the rows there are."""
        version = self.version + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex}"
        for part in self.parts:
            frames[part].write.parquet(f"{self.path}/{folder}/{part}")
        folders = [*self.folders, folder] if add else [folder]
        self.spark.createDataFrame([(version, folder, version - len(folders) + 1)], VERSIONS).write.mode(
            "append").parquet(f"{self.path}/versions")
        self.version, self.folders = version, folders

    def add(self, frames: dict[str, DataFrame], combine: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Add rows to the state. Once it has many folders, ``combine`` makes one of them."""
        full = len(self.folders) >= MOST_PARTS
        if full:
            frames = {p: combine[p](self.current(p).unionByName(frames[p])) for p in self.parts}
        self.write(frames, add=not full)


class InventoryStore(_Versioned):
    """Per-location file inventory merged from successive listings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("files", "locations"))

    def merge(self, listings: DataFrame) -> None:
        self.add({"files": L.merged_inventory(listings), "locations": L.merged_locations(listings)},
                 {"files": L.combined_inventory, "locations": L.combined_locations})

    def read(self) -> DataFrame:
        return L.inventory_view(self.current("files"), self.current("locations"))


class TransferStateStore(_Versioned):
    """Current transfer state per (job, file), merged from attempt events.

    ``seen`` keeps the ids of events already merged, so replayed events are recognised and
    attempts are never counted twice; the latest attempt is a max by (started_at, attempt,
    event_id), so a late event replaces the state only if it is later by start time.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("state", "seen"))

    def merge(self, events: DataFrame) -> None:
        new = TR.distinct_events(events)
        seen = self.current("seen")
        if seen is not None:
            new = new.join(seen, ["job_id", "rel_path", "event_id"], "left_anti")
        new_state = new.groupBy("job_id", "rel_path").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("started_at", "attempt", "event_id", "run_id", "outcome",
                           "finished_at", "bytes_copied")).alias("l"))
        self.add({"state": new_state, "seen": new.select("job_id", "rel_path", "event_id")},
                 {"state": self._combined, "seen": lambda seen: seen})

    @staticmethod
    def _combined(state: DataFrame) -> DataFrame:
        return state.groupBy("job_id", "rel_path").agg(F.sum("attempts").alias("attempts"), F.max("l").alias("l"))

    def read(self) -> DataFrame:
        return TR.state_columns(self._combined(self.current("state")))
