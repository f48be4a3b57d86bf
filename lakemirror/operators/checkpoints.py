"""Read long-lived Delta tables: a checkpoint, the commits after it, and deletion vectors.

The early commits of such a table are gone. Its state is the newest checkpoint of which every part
is there, plus all later commits. Deletion vectors name rows of a data file that no longer count; a
file entry is a path together with its vector, so a new vector for a file is a new entry.

``log`` has one row per line of a commit file, ``checkpoints`` one row per action in a part file of a
checkpoint, ``vectors`` the deleted positions per vector, ``rows`` the rows stored in data files and
``files`` the files stored below each table. Repeated rows of any of them count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.functions.text import percent_decode
from lakemirror.operators.delta_log import TABLE

_VECTOR = "deletionVector struct<pathOrInlineDv string>"
_ACTION = (f"add struct<path string, partitionValues map<string, string>, {_VECTOR}>, "
           f"remove struct<path string, {_VECTOR}>")
SOURCE, DESTINATION = "stlakesrc01", "stlakedst01"


def base_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Each table's newest complete checkpoint: ``table, base_version, parts``."""
    whole = checkpoints.groupBy(*TABLE, "version", "parts").agg(F.countDistinct("part").alias("n"))
    newest = whole.where(F.col("n") == F.col("parts")).groupBy(*TABLE).agg(
        F.max(F.struct("version", "parts")).alias("b"))
    return newest.select(*TABLE, F.col("b.version").alias("base_version"), "b.parts")


def file_entries(log: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Live file entries: ``table, path`` (as written), ``file_path`` (its storage name),
    ``vector_id`` and ``region``. An entry is live unless the last action on it is a remove."""
    base = base_checkpoints(checkpoints)
    old = checkpoints.join(base.withColumnRenamed("base_version", "version"), [*TABLE, "version", "parts"]).select(
        *TABLE, "version", F.lit(-1).alias("line_no"), "action")
    new = log.join(base, TABLE, "left").where(F.col("version") > F.coalesce("base_version", F.lit(-1)))
    parsed = old.unionByName(new.select(*old.columns)).withColumn("a", F.from_json("action", _ACTION))
    # What a checkpoint says was removed is gone already.
    parsed = parsed.where(F.col("a.add").isNotNull() | (F.col("a.remove").isNotNull() & (F.col("line_no") >= 0)))
    last = parsed.groupBy(
        *TABLE, F.coalesce("a.add.path", "a.remove.path").alias("path"),
        F.coalesce("a.add.deletionVector.pathOrInlineDv", "a.remove.deletionVector.pathOrInlineDv").alias("vector_id"),
    ).agg(F.max_by(F.struct(F.col("a.add").isNotNull().alias("live"), F.col("a.add.partitionValues").alias("values")),
                   F.struct("version", "line_no")).alias("w"))
    return last.where("w.live").select(*TABLE, "path", percent_decode(F.col("path")).alias("file_path"),
                                       "vector_id", F.col("w.values")["region"].alias("region"))


def table_states(log: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Every table with ``has_gap``: whether a commit after its checkpoint (else after the start) is
    missing, or nothing is there to start from."""
    versions = log.select(*TABLE, "version").unionByName(
        checkpoints.select(*TABLE, F.lit(None).cast("bigint").alias("version"))).distinct()
    base = F.coalesce("base_version", F.lit(-1))
    later = F.when(F.col("version") > base, F.col("version"))
    return (versions.join(base_checkpoints(checkpoints), TABLE, "left").groupBy(*TABLE)
            .agg(F.max(base).alias("base"), F.count(later).alias("n"), F.max(later).alias("latest"))
            .select(*TABLE, (F.coalesce("latest", "base") - F.col("base") != F.col("n")).alias("_missing"),
                    (F.coalesce("latest", "base") < 0).alias("_nothing"))
            .select(*TABLE, (F.col("_missing") | F.col("_nothing")).alias("has_gap")))


def refusals(log: DataFrame, checkpoints: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every table with the ``reason`` why it can't be read: ``missing_commit``, ``missing_vector``, or
    NULL if it can."""
    lost = (file_entries(log, checkpoints).where("vector_id is not null")
            .join(vectors.select(*TABLE, "vector_id"), [*TABLE, "vector_id"], "left_anti")
            .select(*TABLE).distinct().withColumn("lost", F.lit(True)))
    reason = F.when(F.col("has_gap"), "missing_commit").when(F.col("lost"), "missing_vector")
    return table_states(log, checkpoints).join(lost, TABLE, "left").select(*TABLE, reason.alias("reason"))


def current_rows(log: DataFrame, checkpoints: DataFrame, rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rows of each readable table's live files but for those that a vector deletes, with their
    ``region``. Tables that can't be read give no rows and don't keep others from being read."""
    readable = refusals(log, checkpoints, vectors).where("reason is null")
    live = file_entries(log, checkpoints).join(readable, TABLE, "left_semi")
    place = [*TABLE, "file_path", "position"]
    deleted = live.join(vectors, [*TABLE, "vector_id"]).select(
        *TABLE, "file_path", F.explode("deleted_positions").alias("position"))
    found = rows.join(live.select(*TABLE, "file_path", "region"), [*TABLE, "file_path"])
    # Both steps need rows of one place together, so the second one reuses the first one's shuffle.
    return found.dropDuplicates(place).join(deleted, place, "left_anti").select(
        *place, "date", "device_id", "reading", "region")


def copy_plan(log: DataFrame, checkpoints: DataFrame, files: DataFrame) -> DataFrame:
    """What a copy of each table's current version needs: ``rel_path`` with ``status`` ``copy``,
    ``missing`` (needed but not stored) or ``leave`` (stored but not needed), for tables without a gap."""
    whole = table_states(log, checkpoints).where("not has_gap")
    vector = F.concat(F.lit("deletion_vector_"), "vector_id", F.lit(".bin"))
    needed = (file_entries(log, checkpoints).join(whole, TABLE, "left_semi")
              .select(*TABLE, F.explode(F.array_compact(F.array("file_path", vector))).alias("rel_path"))
              .distinct().withColumn("needed", F.lit(True)))
    stored = (files.where(~F.col("rel_path").startswith("_delta_log/")).join(whole, TABLE, "left_semi")
              .groupBy(*TABLE, "rel_path").agg(F.max("size_bytes").alias("size_bytes")).withColumn("stored", F.lit(True)))
    status = F.when(F.col("needed").isNull(), "leave").when(F.col("stored").isNull(), "missing").otherwise("copy")
    return needed.join(stored, [*TABLE, "rel_path"], "full").select(
        *TABLE, "rel_path", status.alias("status"), "size_bytes")


def compare_copies(log: DataFrame, checkpoints: DataFrame, rows: DataFrame, vectors: DataFrame,
                   source: str = SOURCE, destination: str = DESTINATION) -> DataFrame:
    """Validate each table on the account ``source`` against its copy on ``destination``: one row per
    check (total rows, rows per date, remaining history), or one failed ``read`` if a side can't be
    read."""
    pair = ["container", "table_path"]
    state = refusals(log, checkpoints, vectors)
    readable = state.where((F.col("account") == destination) & F.col("reason").isNull())
    pairs = state.where(F.col("account") == source).join(
        readable.select(*pair, F.lit(True).alias("copied")), pair, "left").select(
        *pair, (F.col("reason").isNull() & F.col("copied").isNotNull()).alias("ok"))

    at_source = F.col("account") == source
    both = F.col("account").isin(source, destination)
    dates = (current_rows(log, checkpoints, rows, vectors).where(both).groupBy(*pair, "date")
             .agg(F.count_if(at_source).alias("s"), F.count_if(~at_source).alias("d")))
    counts = dates.groupBy(*pair).agg(F.abs(F.sum("s") - F.sum("d")).alias("total_rows"),
                                      F.count_if(F.col("s") != F.col("d")).alias("rows_per_group"))
    # A variant keeps an object's keys in order, so equal objects have equal text.
    commits = log.where(both & F.get_json_object("action", "$.commitInfo").isNotNull()).select(
        "account", *pair, "version", F.to_json(F.parse_json("action")).alias("info"))
    same = [*pair, "version", "info"]
    history = (commits.where(at_source).select(*same)
               .join(commits.where(~at_source).select(*same), same, "left_anti")
               .groupBy(*pair).agg(F.countDistinct("version").alias("history")))
    names = ("total_rows", "rows_per_group", "history")
    checks = F.when(F.col("ok"), F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("discrepancies"))
        for c in names])).otherwise(F.array(
            F.struct(F.lit("read").alias("check_name"), F.lit(None).cast("bigint").alias("discrepancies"))))
    return (pairs.join(counts, pair, "left").join(history, pair, "left")
            .select(*pair, F.inline(checks))
            .select(*pair, "check_name", F.coalesce(F.col("discrepancies") == 0, F.lit(False)).alias("passed"),
                    "discrepancies"))
