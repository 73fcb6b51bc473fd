"""Spark session settings the jobs are tuned for, and access to the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on or benefits from.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and switch to broadcast joins when a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Archive chunks travel to Python in Arrow batches; cap their bytes as
    # well as their rows so a batch of large chunks stays small.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "termclick", master: str | None = None) -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    Iterative, incremental and writing jobs keep their state there.  A
    single-machine (``local``) session without one gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termclick-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder set: set spark.checkpoint.dir (or call "
        "spark.sparkContext.setCheckpointDir) to a folder shared by all executors"
    )
