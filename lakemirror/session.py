"""Spark session defaults and the shared working folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution (runtime join selection by
#: measured size, skew splitting, partition coalescing, also of cached frames) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution coalesce the partitions of cached frames too; otherwise a cached
    # frame keeps every shuffle partition, however little data it holds.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Settings for large clusters. Adaptive execution coalesces shuffle partitions toward ~256 MB
#: per task and scans split files at the same size; set ``spark.sql.shuffle.partitions`` to about
#: the largest stage's shuffle bytes / 256 MB (an upper bound that gets coalesced). Joins
#: broadcast a side only when its measured size after the stage that produced it is under 64 MB;
#: estimates before execution keep the default limit. A partition over five times the median
#: and over 256 MB is split for skewed joins.
SCALE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lakemirror", conf: dict | None = None,
                  scale: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``scale`` adds
    :data:`SCALE_CONF` for large clusters."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if scale:
        settings.update(SCALE_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables and streaming checkpoints must live on storage every executor can reach, so
    the cluster's setting is used as is. Only a local-mode session without the setting gets a
    fresh temporary folder (one machine is the whole cluster then); elsewhere the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lakemirror-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the checkpoint folder. It is cached while it is written, as Spark would otherwise
    compute it twice."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint()
    cached.unpersist()
    return stored
