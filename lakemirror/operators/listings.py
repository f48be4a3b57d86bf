"""Storage listings: current inventories, changes between listings and listing-level reports.

A listing is one recursive walk of a location ``(account, container, root_path)``; its rows are
the files it saw. Repeated rows of one listing (retried pages) are exact copies.

The current listing of a location is picked on the listing-level table (one row per listing,
small), and file rows are then filtered by the winning listing ids. That keeps the file rows
out of any shuffle keyed by location, which matters because one location can hold a large share
of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.functions import sketch

LOCATION = ["account", "container", "root_path"]
FILE_KEY = LOCATION + ["rel_path"]


def listing_runs(listings: DataFrame) -> DataFrame:
    """One row per listing: location, listing_id and listed_at."""
    return listings.groupBy(*LOCATION, "listing_id").agg(F.max("listed_at").alias("listed_at"))


def current_listing_ids(listings: DataFrame) -> DataFrame:
    """The current listing of each location: latest listed_at, ties to the greater listing_id."""
    latest = (listing_runs(listings).groupBy(*LOCATION)
              .agg(F.max(F.struct("listed_at", "listing_id")).alias("_k")))
    return latest.select(*LOCATION, F.col("_k.listing_id").alias("listing_id"),
                         F.col("_k.listed_at").alias("listed_at"))


def current_files(listings: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rows of each location's current listing. With ``dedupe`` repeated rows count once."""
    # One row per location goes to all tasks; otherwise Spark, which can't tell how few these are, shuffles all files.
    current = F.broadcast(current_listing_ids(listings).select(*LOCATION, "listing_id"))
    rows = listings.join(current, LOCATION + ["listing_id"], "left_semi")
    return rows.dropDuplicates(["listing_id", "rel_path"]) if dedupe else rows


def file_inventory(listings: DataFrame) -> DataFrame:
    """Every file of each location's current listing, log, hidden, marker and empty files
    included, paths byte for byte as listed."""
    return current_files(listings).select(*FILE_KEY, "size_bytes", "modified_at", "content_md5")


def listing_order(listings: DataFrame) -> DataFrame:
    """Listings of each location numbered in order of listed_at, then listing_id, with the id of
    the previous listing. Computed on the listing-level table (a few rows per location)."""
    w = Window.partitionBy(*LOCATION).orderBy("listed_at", "listing_id")
    return (listing_runs(listings)
            .withColumn("listing_no", F.row_number().over(w))
            .withColumn("previous_listing_id", F.lag("listing_id").over(w))
            .withColumn("is_latest", F.lead("listing_id").over(w).isNull()))


def listing_changes(listings: DataFrame) -> DataFrame:
    """Files added, removed or changed (size or modification time) between each listing and the
    previous listing of the same location."""
    order = listing_order(listings)
    files = listings.select("listing_id", "rel_path", "size_bytes", "modified_at")
    later = files.join(order.where("previous_listing_id IS NOT NULL")
                       .select("listing_id", "previous_listing_id", *LOCATION), "listing_id")
    # Rows of a listing, keyed by the listing that follows it.
    nxt = order.where("previous_listing_id IS NOT NULL").select(
        F.col("previous_listing_id").alias("listing_id"), F.col("listing_id").alias("next_id"),
        *LOCATION)
    earlier = files.join(nxt, "listing_id").select(
        F.col("next_id").alias("listing_id"), F.col("listing_id").alias("previous_listing_id"),
        *LOCATION, "rel_path", "size_bytes", "modified_at")
    tagged = (later.select("listing_id", "previous_listing_id", *LOCATION, "rel_path",
                           F.lit(True).alias("_new"), "size_bytes", "modified_at")
              .unionByName(earlier.withColumn("_new", F.lit(False))))
    per_file = tagged.groupBy("listing_id", "rel_path", *LOCATION, "previous_listing_id").agg(
        F.max(F.when(F.col("_new"), F.struct("size_bytes", "modified_at"))).alias("n"),
        F.max(F.when(~F.col("_new"), F.struct("size_bytes", "modified_at"))).alias("o"))
    change = (F.when(F.col("o").isNull(), F.lit("added"))
              .when(F.col("n").isNull(), F.lit("removed"))
              .when((F.col("n.size_bytes") != F.col("o.size_bytes"))
                    | (F.col("n.modified_at") != F.col("o.modified_at")), F.lit("changed")))
    return (per_file.select("listing_id", "rel_path", *LOCATION, "previous_listing_id",
                            change.alias("change"))
            .where("change IS NOT NULL"))


def merged_inventory(listings: DataFrame) -> DataFrame:
    """Per file ever listed: the state of the last listing containing it, first and last seen
    times, and the key of that last listing. All parts are max/min aggregates, so merging
    listings in any grouping or order, or merging one twice, gives the same rows."""
    return listings.groupBy(*FILE_KEY).agg(
        F.max(F.struct("listed_at", "listing_id", "size_bytes", "modified_at", "content_md5"))
         .alias("last"),
        F.min("listed_at").alias("first_seen_at"),
        F.max("listed_at").alias("last_seen_at"))


def merged_locations(listings: DataFrame) -> DataFrame:
    """Per location: the key (listed_at, listing_id) of its latest listing."""
    return listings.groupBy(*LOCATION).agg(
        F.max(F.struct("listed_at", "listing_id")).alias("latest"))


def combined_inventory(files_state: DataFrame) -> DataFrame:
    """Rows of :func:`merged_inventory` from several merges as one row per file."""
    return files_state.groupBy(*FILE_KEY).agg(F.max("last").alias("last"),
                                              F.min("first_seen_at").alias("first_seen_at"),
                                              F.max("last_seen_at").alias("last_seen_at"))


def combined_locations(locations_state: DataFrame) -> DataFrame:
    """Rows of :func:`merged_locations` from several merges as one row per location."""
    return locations_state.groupBy(*LOCATION).agg(F.max("latest").alias("latest"))


def inventory_view(files_state: DataFrame, locations_state: DataFrame) -> DataFrame:
    """Inventory rows from merged state: ``deleted`` marks files absent from the latest listing
    of their location."""
    f, loc = combined_inventory(files_state), combined_locations(locations_state)
    j = f.join(loc, LOCATION)
    deleted = ~((F.col("last.listed_at") == F.col("latest.listed_at"))
                & (F.col("last.listing_id") == F.col("latest.listing_id")))
    return j.select(*FILE_KEY, F.col("last.size_bytes").alias("size_bytes"),
                    F.col("last.modified_at").alias("modified_at"),
                    F.col("last.content_md5").alias("content_md5"),
                    "first_seen_at", "last_seen_at", deleted.alias("deleted"))


def inventory(listings: DataFrame) -> DataFrame:
    """Inventory of every file ever listed, merged from all listings at once."""
    return inventory_view(merged_inventory(listings), merged_locations(listings))


def current_from_state(files_state: DataFrame, locations_state: DataFrame) -> DataFrame:
    """Current files from merged state: files whose last listing is the location's latest."""
    return (inventory_view(files_state, locations_state).where("NOT deleted")
            .select(*FILE_KEY, "size_bytes", "modified_at", "content_md5"))


def directory_sizes(listings: DataFrame) -> DataFrame:
    """Files and bytes below every directory of each current listing, at every depth.

    Each file contributes to the root '' and to each proper '/'-prefix of its path. Sums are
    aggregated map-side first, so the root of a large location is not a hot key.
    """
    files = current_files(listings).select(*LOCATION, "rel_path", "size_bytes")
    parts = F.split(F.col("rel_path"), "/")
    depth_max = F.size(parts) - 1
    dirs = files.select(
        *LOCATION, "size_bytes",
        F.explode(F.sequence(F.lit(0), F.greatest(depth_max, F.lit(0)))).alias("depth"), parts.alias("_p"),
        depth_max.alias("_dmax"))
    dir_path = F.when(F.col("depth") == 0, F.lit("")).otherwise(
        F.array_join(F.slice(F.col("_p"), 1, F.col("depth")), "/"))
    return (dirs.groupBy(*LOCATION, dir_path.alias("dir_path"), "depth")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
            .select(*LOCATION, "dir_path", F.col("depth").cast("int").alias("depth"),
                    "files", "bytes"))


def case_collisions(listings: DataFrame) -> DataFrame:
    """Paths of one current listing that differ only in letter case."""
    files = current_files(listings).select(*LOCATION, "rel_path").distinct()
    folded = files.withColumn("folded_path", F.lower("rel_path"))
    groups = (folded.groupBy(*LOCATION, "folded_path").agg(F.count(F.lit(1)).alias("group_size"))
              .where("group_size >= 2"))
    return folded.join(groups, LOCATION + ["folded_path"]).select(
        *LOCATION, "rel_path", "folded_path", "group_size")


def duplicate_content(listings: DataFrame) -> DataFrame:
    """Files of one current listing holding the same content (checksum and size) under different
    paths. Group sizes are aggregated first and joined back; a very large group of identical
    files (e.g. empty ones) is split across tasks by adaptive skew handling of that join."""
    files = (current_files(listings).where(F.col("content_md5").isNotNull())
             .select(*LOCATION, "rel_path", F.lower("content_md5").alias("content_md5"),
                     "size_bytes"))
    keys = LOCATION + ["content_md5", "size_bytes"]
    groups = files.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    return files.join(groups, keys).select(*LOCATION, "rel_path", "content_md5", "size_bytes",
                                           "copies")


def distinct_paths_estimate(listings: DataFrame) -> DataFrame:
    """Per location: distinct rel_paths over all its listings, and the number of listings.

    Paths are counted as distinct 64-bit hashes, in two aggregation stages: first by
    (location hash, path hash), which spreads even a location holding most of the files over all
    tasks and shuffles 16 bytes a row, then per location. The count is exact up to hash
    collisions (expected well under one per billion paths). A HyperLogLog sketch would instead
    keep a dense buffer per location and task, which costs more than the data itself when
    locations are many and small.
    """
    loc_hash = F.xxhash64(*LOCATION)
    keys = listings.select(*LOCATION, "listing_id", loc_hash.alias("_loc"),
                           F.xxhash64("rel_path").alias("_path"))
    paths = (keys.select("_loc", "_path").distinct().groupBy("_loc")
             .agg(F.count(F.lit(1)).cast("double").alias("approx_files")))
    locations = keys.groupBy(*LOCATION, "_loc").agg(
        F.countDistinct("listing_id").alias("listings"))
    return locations.join(paths, "_loc").select(*LOCATION, "approx_files", "listings")


def size_quantiles(listings: DataFrame, alpha: float = 0.005) -> DataFrame:
    """Per location: exact file count and p50/p90/p99 of sizes within relative error ``alpha``."""
    files = current_files(listings).select(*LOCATION, "size_bytes")
    return sketch.quantiles(files, LOCATION, "size_bytes",
                            {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99},
                            alpha=alpha, count_name="files")
