"""Whole batch jobs: files in, sorted text files or tables out.

Each job checks everything that can make it fail before it writes anything,
and refuses to write into an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termclick.functions.clicks import click_time_of, file_hour_of, host_of, hour_of, line_field
from termclick.functions.text import crawl_of
from termclick.operators import clicks as C
from termclick.operators.phrases import phrase_counts, phrase_documents, phrase_index, queries_with_terms
from termclick.operators.search import search, search_index
from termclick.operators.terms import document_frequency
from termclick.session import checkpoint_dir
from termclick.operators.components import saved
from termclick.sources.archive import (
    DEFAULT_BYTES_PER_TASK,
    check_indexes,
    read_archive,
    read_archive_file_records,
    read_archive_files,
)
from termclick.sources.archive_writer import packing_plan, write_packed
from termclick.sources.textio import read_click_log, read_tsv, write_tsv

TERM_SCHEMA = "term string, doc_freq bigint"
BEST_QUERY_SCHEMA = "host string, query string, clicks bigint"
DOCUMENT_TABLE_SCHEMA = "path string, record_no bigint, status string, text string, crawl string"


class OutputExistsError(FileExistsError):
    """The output folder of a job already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_new_output(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output folder already exists."""
    for p in paths:
        if path_exists(spark, p):
            raise OutputExistsError(f"output already exists: {p}")


def document_frequency_job(
    spark: SparkSession, input_path: str, output_path: str, bytes_per_task: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """Archives under ``input_path`` in; ``term<TAB>doc_freq`` files sorted by term out.

    Damaged, truncated and zero-length records add nothing.  A data file
    without an index fails the job, naming it, before anything is written.
    Returns the written files read back as ``(term, doc_freq)``.
    """
    require_new_output(spark, output_path)
    records = read_archive_files(spark, input_path, bytes_per_task)
    write_tsv(document_frequency(records), output_path, ["term"])
    return read_tsv(spark, output_path, TERM_SCHEMA)


def _counts_with_malformed_tally(lines: DataFrame) -> DataFrame:
    """Clicks per (host, query) in one pass, malformed lines tallied under a null key.

    The tally row also names the first malformed line's file, so a job can
    fail with a useful message without reading its input twice.
    """
    checked = C.with_validity(lines, "value")
    valid = F.col("_valid")
    keyed = checked.select(
        F.when(valid, host_of(line_field("value", 1))).alias("host"),
        F.when(valid, line_field("value", 0)).alias("query"),
        F.when(~valid, F.col("log_file")).alias("_bad_file"),
    )
    return keyed.groupBy("host", "query").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("_bad_file").alias("_bad_file")
    )


def best_query_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_clicks: int = 1,
    compat: bool = False,
) -> DataFrame:
    """Click logs in; ``host<TAB>query<TAB>clicks`` files sorted by host out.

    Any malformed line fails the job before anything is written, as the
    original did.  ``compat=True`` writes what the original reducer emitted
    (:func:`termclick.operators.clicks.best_query_per_host_compat`) instead of
    the true best query.  Returns the written files read back.

    The input is read once: clicks are counted per (host, query) with
    malformed lines tallied alongside, and that small table is checkpointed to
    the session's checkpoint folder before it is checked and written.
    """
    checkpoint_dir(spark)
    require_new_output(spark, output_path)
    lines = read_click_log(spark, input_path, with_line_numbers=False)
    counts = _counts_with_malformed_tally(lines).checkpoint()
    bad = counts.where(F.col("host").isNull()).select("clicks", "_bad_file").first()
    if bad is not None:
        raise C.MalformedLineError(f"{bad['clicks']} malformed click log line(s), first in {bad['_bad_file']}")
    valid = counts.select("host", "query", "clicks")
    best = C.best_query_per_host_compat(valid, min_clicks) if compat else C.best_query_per_host(valid, min_clicks)
    write_tsv(best, output_path, ["host"])
    return read_tsv(spark, output_path, BEST_QUERY_SCHEMA)


def best_query_job_lenient(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, min_clicks: int = 1
) -> DataFrame:
    """Like :func:`best_query_job`, but malformed lines go to ``quarantine_path`` instead of failing.

    Quarantined lines are written unchanged, one per line, repeats included.
    The output holds the true best query per host over the valid lines.
    """
    require_new_output(spark, output_path, quarantine_path)
    lines = read_click_log(spark, input_path, with_line_numbers=False)
    C.malformed_click_lines(lines, "value").select("line").write.mode("errorifexists").text(quarantine_path)
    counts = C.host_query_clicks(C.parsed_clicks(lines, "value", on_malformed=C.DROP))
    write_tsv(C.best_query_per_host(counts, min_clicks), output_path, ["host"])
    return read_tsv(spark, output_path, BEST_QUERY_SCHEMA)


def best_query_job_compat(spark: SparkSession, input_path: str, output_path: str, min_clicks: int = 1) -> DataFrame:
    """:func:`best_query_job` writing the original reducer's output, bugs included."""
    return best_query_job(spark, input_path, output_path, min_clicks, compat=True)


def archive_to_table(
    spark: SparkSession,
    data_files: DataFrame,
    index_files: DataFrame,
    target: str,
    bytes_per_task: int = DEFAULT_BYTES_PER_TASK,
) -> DataFrame:
    """Convert archives into a parquet document table partitioned by crawl.

    One row per record: ``crawl, path, record_no, status, text``, damaged
    records kept with their status.  Writing again replaces the crawls the
    input covers (dynamic partition overwrite), so nothing is added twice.
    A data file without an index fails before anything is written.
    """
    check_indexes(data_files, index_files)
    records = read_archive(data_files, index_files, bytes_per_task)
    table = records.select(crawl_of("path").alias("crawl"), "path", "record_no", "status", "text")
    # Written straight from the reading tasks: no shuffle of document text.
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("crawl")
        .parquet(target)
    )
    # An explicit schema keeps crawl a string (inference would make it a date).
    stored = spark.read.schema(DOCUMENT_TABLE_SCHEMA).parquet(target)
    return stored.select("crawl", "path", "record_no", "status", "text")


def archive_repack_job(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, target_bytes: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """Rewrite each crawl's archives under ``input_path`` as few large ones of up to ``target_bytes`` under ``output_path``.

    Readable records are copied byte for byte.  The others are left out and listed in a table at ``quarantine_path``:
    ``path, record_no, offset, length, status``.  A data file without an index fails the job before anything is written.
    Returns the new archives read back, with where each record came from:
    ``source_path, source_record_no, crawl, archive, record_no, text``.
    """
    if target_bytes <= 0:
        raise ValueError("target_bytes must be positive")
    require_new_output(spark, output_path, quarantine_path)
    places = read_archive_file_records(spark, input_path).select("path", "record_no", "offset", "length", "status")
    places = saved(places, "record-places")
    places.where("status <> 'ok'").write.parquet(quarantine_path)
    plan = packing_plan(places.where("status = 'ok'").drop("status"), target_bytes)
    moved = saved(write_packed(plan, output_path), "moved-records")
    if moved.isEmpty():
        return moved.selectExpr("source_path", "source_record_no", "crawl", "file as archive", "record_no", "'' as text")
    records = read_archive_files(spark, output_path).select(F.col("path").alias("archive"), "record_no", "text")
    # Spark names the new files in full; folder and file name tell them apart.
    named = records.withColumns({"crawl": crawl_of("archive"), "file": F.element_at(F.split("archive", "/"), -1)})
    back = moved.join(named, ["crawl", "file", "record_no"])
    return back.select("source_path", "source_record_no", "crawl", "archive", "record_no", "text")


def search_results_job(spark: SparkSession, records: DataFrame, queries: DataFrame, target: str) -> DataFrame:
    """Write the ten documents that match each distinct query best as a table; return it read back.

    ``records`` are archive records, ``queries`` has a ``query`` column.  Columns: ``query, rank, path, record_no, score``
    (see :func:`termclick.operators.search.search`).
    """
    require_new_output(spark, target)
    results = search(search_index(records), queries)
    results.write.parquet(target)
    return spark.read.schema(results.schema).parquet(target)


def phrase_search_job(spark: SparkSession, records: DataFrame, queries: DataFrame, positions_path: str, found_path: str) -> DataFrame:
    """Index where every word stands, then find each distinct query there word for word: ``query, documents, occurrences``.

    The word positions are written to ``positions_path`` and can answer later phrases. The documents in which each
    query of two or more terms occurs go to ``found_path``.
    """
    require_new_output(spark, positions_path, found_path)
    index = phrase_index(records, positions_path)
    queries = saved(queries.select("query").distinct(), "queries")
    phrases = queries_with_terms(queries).where("size(phrase) > 1").select("phrase").distinct()
    return phrase_counts(index, queries, saved(phrase_documents(index, phrases), "found", found_path))


def click_log_ingest(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Parse click log lines into a typed parquet click table; malformed lines go to ``quarantine``.

    Click table columns: ``log_file, line_no, query, url, host, click_time,
    ingested_at``; quarantine: ``log_file, line_no, line``.  Both are written
    from one pass over the input: every line is tagged valid or malformed and
    the tagged rows are written once, split into the two tables by a
    partition column.  Returns the click table read back.
    """
    require_new_output(spark, target, quarantine)
    checked = C.with_validity(lines, "line")
    valid = F.col("_valid")
    tagged = checked.select(
        F.when(valid, F.lit("clicks")).otherwise(F.lit("quarantine")).alias("_kind"),
        "log_file",
        "line_no",
        F.when(valid, line_field("line", 0)).alias("query"),
        F.when(valid, line_field("line", 1)).alias("url"),
        F.when(valid, host_of(line_field("line", 1))).alias("host"),
        F.when(valid, click_time_of(line_field("line", 2))).alias("click_time"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.when(~valid, F.col("line")).alias("line"),
    )
    staging = f"{target.rstrip('/')}_staging"
    require_new_output(spark, staging)
    tagged.write.mode("errorifexists").partitionBy("_kind").parquet(staging)
    move_folder(spark, f"{staging}/_kind=clicks", target)
    move_folder(spark, f"{staging}/_kind=quarantine", quarantine)
    _remove_own_folder(spark, staging)
    clicks_cols = ["log_file", "line_no", "query", "url", "host", "click_time", "ingested_at"]
    return spark.read.schema(tagged.select(*clicks_cols).schema).parquet(target)


def click_log_refile_job(
    spark: SparkSession, lines: DataFrame, output: str, quarantine: str, target_bytes: int = 100 * 1024 * 1024
) -> DataFrame:
    """Rewrite many small click log files as few large ones, each line under the hour it was clicked.

    ``lines`` has ``log_file, line_no, line``; rows equal in all three are one line that was delivered
    repeatedly, and are written once.  Malformed lines go to the table ``quarantine``, all others unchanged to text files in
    ``output/clicklog/YYYY-MM-DD/HH``.  The hour is that of the click time or, without one, that of the old file.
    Lines with neither go to ``output/clicklog/undated/00``.  An hour of B bytes has at most
    1 + B / ``target_bytes`` files.  Returns the new files read back: ``hour`` (null if undated) and ``line``.
    """
    staging = f"{output.rstrip('/')}_staging"
    require_new_output(spark, output, quarantine, staging)
    hour = F.coalesce(hour_of(click_time_of(line_field("line", 2))), file_hour_of("log_file")).cast("string")
    checked = C.with_validity(lines.select("log_file", "line_no", "line").distinct(), "line")
    once = saved(
        checked.select(
            "*",
            F.coalesce(F.substring(hour, 1, 10), F.lit("undated")).alias("day"),
            F.coalesce(F.substring(hour, 12, 2), F.lit("00")).alias("hour"),
        ),
        "lines",
    )
    once.where("not _valid").select("log_file", "line_no", "line").write.parquet(quarantine)
    valid = once.where("_valid")
    # One row per hour, so both the join and the list of folders below stay small.
    sizes = valid.groupBy("day", "hour").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    file = F.pmod(F.xxhash64("log_file", "line_no", "line"), F.ceil(F.col("bytes") / target_bytes))
    dealt = valid.join(sizes, ["day", "hour"]).select("day", "hour", "line", file.alias("file"))
    dealt.repartition("day", "hour", "file").drop("file").write.partitionBy("day", "hour").text(staging)
    for day, hh in sizes.select("day", "hour").collect():
        move_folder(spark, f"{staging}/day={day}/hour={hh}", f"{staging}/refiled/{day}/{hh}")
    move_folder(spark, f"{staging}/refiled", f"{output.rstrip('/')}/clicklog")
    _remove_own_folder(spark, staging)
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{output.rstrip('/')}/clicklog")
    return text.select(file_hour_of("_metadata.file_path").alias("hour"), F.col("value").alias("line"))


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder to a new place; an absent one becomes an empty folder there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    if not fs.exists(s):
        fs.mkdirs(d)
        return
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}; the data is still in {src}")


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created itself in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
