"""Starting streams so that small micro-batches spend their time on clicks and archives, not on keeping progress."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings that hold inside the block; a query keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def start(writer: DataStreamWriter, spark: SparkSession, *folders: str, keeps_state: bool = False) -> StreamingQuery:
    """Start a query that keeps its progress in ``folders``: its checkpoint and, for a sink of files, their folder.

    Every micro-batch writes several small files there.  For folders on a disk, Spark's usual way runs system
    commands for each file where Hadoop's native library is missing, which takes longer than a small
    micro-batch itself; the plain file system does not.  Other stores, and a way that the session names, are left alone.

    A query that ``keeps_state`` splits it over as many partitions as there are cores: every micro-batch opens and
    stores the state of each partition, however few clicks it brings, so the usual number for large shuffles would
    take most of its time.  A restarted query keeps the number it began with.
    """
    values = {}
    if spark.conf.get(CHECKPOINT_FILES, None) is None and all(_is_local(spark, folder) for folder in folders):
        values[CHECKPOINT_FILES] = PLAIN_FILES
    if keeps_state:
        values[SHUFFLE_PARTITIONS] = str(min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism))
    with _settings(spark, values):
        return writer.start()
