"""Stored input tables.

A data set folder holds one parquet table per input: ``archive_data`` and
``archive_index`` (whole archive files as rows: ``path``, ``modified_at``,
``length``, ``content``) and ``click_log`` (one row per log line:
``log_file``, ``line_no``, ``line``, ``ingested_at``); ``user_click_log`` is one
whose lines name the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_DATA = "archive_data"
ARCHIVE_INDEX = "archive_index"
CLICK_LOG = "click_log"
USER_CLICK_LOG = "user_click_log"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from the data set folder ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def archive_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(archive_data, archive_index)`` of a data set folder."""
    return read_table(spark, folder, ARCHIVE_DATA), read_table(spark, folder, ARCHIVE_INDEX)


def click_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``click_log`` table of a data set folder."""
    return read_table(spark, folder, CLICK_LOG)
