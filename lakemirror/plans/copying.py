"""Queries over copy jobs and storage listings: resolve jobs, inventory locations, plan syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.operators import jobs as J
from lakemirror.operators import listings as L
from lakemirror.operators import packing as P
from lakemirror.operators import run_order as RO
from lakemirror.operators import sync as SY
from lakemirror.operators.inventory_store import InventoryStore
from lakemirror.session import checkpointed, fresh_work_dir
from lakemirror.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def copy_job_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Every copy job with defaults applied, valid or rejected with a reason."""
    return J.resolve_copy_jobs(_t(spark, root, "copy_jobs")).select(*J.COPY_JOB_COLUMNS)


def check_job_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Every table check with defaults applied, valid or rejected with a reason."""
    return J.resolve_check_jobs(_t(spark, root, "check_jobs")).select(*J.CHECK_JOB_COLUMNS)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files of each location's current listing."""
    return L.file_inventory(_t(spark, root, "file_listings"))


def sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """Copy, skip or leave alone: the decision for every file of every valid copy job."""
    return SY.sync_plan(_t(spark, root, "copy_jobs"), _t(spark, root, "file_listings"))


def sync_batch(spark: SparkSession, root: str, batch: str = "wave-1") -> DataFrame:
    """Planned work of each valid job of one batch, in run order."""
    return SY.batch_summary(_t(spark, root, "copy_jobs"), _t(spark, root, "file_listings"), batch)


def sync_dataset(spark: SparkSession, root: str, job_id: int = 1) -> DataFrame:
    """Planned work of one dataset (no row when the job is invalid or unknown)."""
    return SY.dataset_summary(_t(spark, root, "copy_jobs"), _t(spark, root, "file_listings"),
                              job_id)


def sync_restart(spark: SparkSession, root: str) -> DataFrame:
    """Files a resumed sync still has to copy for jobs whose last run was stopped."""
    return SY.restart_plan(_t(spark, root, "copy_jobs"), _t(spark, root, "file_listings"),
                           _t(spark, root, "transfer_events"))


def _pending(spark, root):
    return SY.pending_copies(SY.sync_plan(_t(spark, root, "copy_jobs"),
                                          _t(spark, root, "file_listings")))


def replica_safe_copy_order(spark: SparkSession, root: str) -> DataFrame:
    """Copy phase of each planned file: data, then log commits by version, then checkpoint
    pointer."""
    return SY.copy_phases(SY.sync_plan(_t(spark, root, "copy_jobs"),
                                       _t(spark, root, "file_listings")))


def largest_pending_files(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest files each job still has to copy."""
    return SY.largest_pending(SY.sync_plan(_t(spark, root, "copy_jobs"),
                                           _t(spark, root, "file_listings")))


def copy_task_packing(spark: SparkSession, root: str, tasks: int = 64) -> DataFrame:
    """Each planned copy assigned to one of ``tasks`` tasks with balanced bytes per task."""
    pending = _pending(spark, root).select("job_id", "rel_path", "source_bytes")
    return P.pack(pending, tasks=tasks).select("job_id", "rel_path", "task", "source_bytes")


def checksum_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Copied files of equal size whose checksums differ."""
    return SY.checksum_mismatches(SY.plan_jobs(_t(spark, root, "copy_jobs"),
                                               _t(spark, root, "file_listings")))


def leftover_temp_files(spark: SparkSession, root: str) -> DataFrame:
    """Partial files left in destinations by interrupted copies."""
    return SY.leftover_partials(_t(spark, root, "copy_jobs"), _t(spark, root, "file_listings"))


def path_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Paths of one location that differ only in letter case."""
    return L.case_collisions(_t(spark, root, "file_listings"))


def duplicate_content_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of one location with the same content under different paths."""
    return L.duplicate_content(_t(spark, root, "file_listings"))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Files added, removed or changed between consecutive listings of a location."""
    return L.listing_changes(_t(spark, root, "file_listings"))


def directory_size_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes below every directory of each location."""
    return L.directory_sizes(_t(spark, root, "file_listings"))


def approx_distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct files each location has ever shown."""
    return L.distinct_paths_estimate(_t(spark, root, "file_listings"))


def file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """File size quantiles per location, to size copy tasks."""
    return L.size_quantiles(_t(spark, root, "file_listings"))


def inventory_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the listings, wave by wave in listing order, into a stored inventory table.

    Wave ``k`` holds the k-th listing of every location; each wave is merged into the stored
    table and the last wave is merged a second time, which must change nothing. Rows are never
    removed: files gone from a location's latest listing are marked ``deleted``.
    """
    listings = _t(spark, root, "file_listings")
    order = checkpointed(L.listing_order(listings).select("listing_id", *L.LOCATION, "listing_no"))
    numbered = listings.join(order, ["listing_id", *L.LOCATION])
    waves = order.agg(F.max("listing_no")).first()[0] or 0
    store = InventoryStore(spark, fresh_work_dir(spark, "inventory"))
    for k in range(1, waves + 1):
        store.merge(numbered.where(F.col("listing_no") == k).drop("listing_no"))
    if waves:
        store.merge(numbered.where(F.col("listing_no") == waves).drop("listing_no"))
    return store.read()


def destination_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Copy jobs whose destination another job also writes, nests with, or reads from."""
    return SY.destination_conflicts(_t(spark, root, "copy_jobs"))


def migration_run_order(spark: SparkSession, root: str) -> DataFrame:
    """The step in which each copy job and table check can run, after all copies that write what it reads."""
    return RO.run_order(_t(spark, root, "copy_jobs"), _t(spark, root, "check_jobs"))
