"""Delivery checks for archives and click logs, run before the data is used.

Each report is one aggregate over the inputs; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termclick.functions.clicks import click_time_of, file_hour_of, host_of, line_field
from termclick.operators.clicks import _line_col, parsed_clicks, with_validity
from termclick.sources.archive import (
    DEFAULT_BYTES_PER_TASK,
    STATUS_CORRUPT,
    STATUS_OK,
    STATUS_TRUNCATED,
    index_summary,
    read_archive_records,
)

_COUNT_COLUMNS = ["records", "ok", "corrupt", "truncated", "zero_length", "stray_index_bytes", "indexed_bytes"]


def archive_integrity_report(
    data_files: DataFrame, index_files: DataFrame, bytes_per_task: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """One row per data file: its index, record counts by status, and byte coverage.

    A data file without an index is reported (``indexed`` false, counts 0)
    instead of failing.  ``truncated > 0`` exactly when the index lists more
    bytes than the data file holds.
    """
    records = read_archive_records(data_files, index_files, bytes_per_task, require_index=False)
    status = F.col("status")
    by_status = records.groupBy("path").agg(
        F.count_if(status == STATUS_OK).alias("ok"),
        F.count_if(status == STATUS_CORRUPT).alias("corrupt"),
        F.count_if(status == STATUS_TRUNCATED).alias("truncated"),
        F.coalesce(F.sum(F.when(status == STATUS_OK, F.col("inflated_bytes"))), F.lit(0)).alias("inflated_bytes"),
    )
    indexes = index_summary(index_files).withColumn("indexed", F.lit(True))
    report = (
        data_files.select("path", F.col("length").alias("data_bytes"))
        .join(indexes, "path", "left")
        .join(by_status, "path", "left")
    )
    zero = F.lit(0).cast("bigint")
    return report.select(
        "path",
        F.coalesce("indexed", F.lit(False)).alias("indexed"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in _COUNT_COLUMNS[:5]],
        F.coalesce("stray_index_bytes", zero).cast("bigint").alias("stray_index_bytes"),
        F.col("data_bytes").cast("bigint").alias("data_bytes"),
        F.coalesce("indexed_bytes", zero).cast("bigint").alias("indexed_bytes"),
        F.coalesce("inflated_bytes", zero).cast("bigint").alias("inflated_bytes"),
    )


def damaged_records(
    data_files: DataFrame, index_files: DataFrame, bytes_per_task: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """Records that could not be read: ``path, record_no, offset, length, status``.

    The reader already knows each record's place in its file, so no join with
    the index is needed.
    """
    records = read_archive_records(data_files, index_files, bytes_per_task)
    return records.where(F.col("status").isin(STATUS_CORRUPT, STATUS_TRUNCATED)).select(
        "path", "record_no", "offset", "length", "status"
    )


def click_log_validation(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """Per log file: ``rows``, ``malformed``, ``empty_query``, ``empty_host`` and ``untimed`` lines."""
    col = _line_col(lines, line_col)
    checked = with_validity(lines, col)
    valid = F.col("_valid")
    query = line_field(col, 0)
    host = host_of(line_field(col, 1))
    timed = click_time_of(line_field(col, 2)).isNotNull()
    return checked.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & (query == "")).alias("empty_query"),
        F.count_if(valid & (host == "")).alias("empty_host"),
        F.count_if(valid & ~timed).alias("untimed"),
    )


def duplicate_log_deliveries(lines: DataFrame) -> DataFrame:
    """Log files in which some line number occurs on more than one row.

    ``distinct_lines`` counts the file's distinct line numbers, ``rows`` its rows.
    """
    per_line = lines.groupBy("log_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("n").cast("bigint").alias("rows"),
            F.max("n").alias("_most"),
        )
        .where(F.col("_most") > 1)
        .select("log_file", "distinct_lines", "rows")
    )


def late_clicks_report(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """Per log file: clicks timed before the hour the file was written for, and the worst lateness.

    ``file_hour`` comes from the file's date and hour folders; one aggregate
    per file gives the timed and late counts and the earliest click time.
    """
    clicks = parsed_clicks(lines, line_col, on_malformed="drop").where(F.col("click_time").isNotNull())
    hour = file_hour_of("log_file")
    per_file = clicks.withColumn("file_hour", hour).groupBy("log_file", "file_hour").agg(
        F.count(F.lit(1)).alias("timed"),
        F.count_if(F.col("click_time") < F.col("file_hour")).alias("late"),
        F.min("click_time").alias("_earliest"),
    )
    lateness = F.expr("timestampdiff(SECOND, _earliest, file_hour)")
    return per_file.select(
        "log_file",
        "file_hour",
        "timed",
        "late",
        F.when(F.col("late") > 0, lateness).cast("bigint").alias("max_lateness_seconds"),
    )
