"""Spark session helpers and the shared scratch folder.

Jobs never create their own session: the caller owns it.  ``local_session``
is a convenience for tests and single-machine runs.

Intermediate results that must be materialised (dense row ids, retry
selections) are written once as Parquet into a fresh sub-folder of the folder
named by ``spark.checkpoint.dir``, which every executor can read; outputs that
a query writes for its own later reads go to the same shared location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on: ANSI semantics, a UTC session clock and
#: adaptive execution with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(
    app_name: str = "playledger",
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="playledger-warehouse-"))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; fail loudly when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; a fresh local one serves it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs materialise row ids and retry "
        "attempts there, so it must name a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/playledger-{uuid.uuid4().hex}/{name}"


def materialise(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but stores compressed columns, so
    later reads prune to the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialise_counted(df, name: str):
    """Like ``materialise``, also returning the number of rows written, counted during the same write."""
    observation = Observation(f"materialise_{name}_{uuid.uuid4().hex}")
    path = scratch_path(df.sparkSession, name)
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.parquet(path), observation.get["rows"]
