"""Keeping stored results current as new data arrives.

Every run adds one folder with its own counts and the record of what it
applied.  The folder joins the store by a single move, so a stop before it
leaves the store as it was, and counts are summed when they are read.  Once a
store holds more than ``MOST_RUNS`` folders, they are merged into one with a
single row for each key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termclick.functions.text import distinct_term_array
from termclick.operators import clicks as C
from termclick.operators.components import saved
from termclick.plans.jobs import move_folder
from termclick.sources.archive import DEFAULT_BYTES_PER_TASK, check_indexes, read_archive

TERMS_SCHEMA = "term string, doc_freq bigint"
ARCHIVES_SCHEMA = "path string, documents bigint, added bigint"
COUNTS_SCHEMA = "host string, query string, clicks bigint"
BEST_SCHEMA = "host string, query string, clicks bigint, host_clicks bigint"
DELIVERIES_SCHEMA = "log_file string, ingested_at timestamp_ntz"
MALFORMED_SCHEMA = "log_file string, line_no bigint, line string"
MOST_RUNS = 20


def document_frequency_incremental(
    spark: SparkSession,
    data_files: DataFrame,
    index_files: DataFrame,
    store: str,
    bytes_per_task: int = DEFAULT_BYTES_PER_TASK,
) -> DataFrame:
    """Add archives to a stored term table and return ``term, doc_freq`` over all archives so far.

    Only archives whose path is not yet recorded are read, so running again or adding archives to a
    crawl later counts each once.
    """
    check_indexes(data_files, index_files)
    pending = data_files.join(applied_archives(spark, store).select("path"), "path", "left_anti")
    if pending.select("path").take(1):
        indexes = index_files.withColumn("data_path", F.regexp_replace("path", r"\.idx$", ""))
        own = indexes.join(pending.select(F.col("path").alias("data_path")), "data_path", "left_semi").drop("data_path")
        read = read_archive(pending, own, bytes_per_task).where("status = 'ok'")
        # The null term stands for the document itself.
        found = F.concat(F.array(F.lit(None).cast("string")), distinct_term_array("text"))
        counts = saved(
            read.select("path", F.explode(found).alias("term")).groupBy("path", "term").agg(F.count("*").alias("n")),
            "archive-terms",
        )
        draft = _draft(store)
        terms = counts.where("term is not null").groupBy("term").agg(F.sum("n").alias("doc_freq"))
        terms.write.parquet(f"{draft}/terms")
        per_archive = counts.groupBy("path").agg(
            F.sum(F.when(F.col("term").isNull(), F.col("n"))).alias("documents"),
            F.sum(F.when(F.col("term").isNotNull(), F.col("n"))).alias("added"),
        )
        record = pending.select("path").join(per_archive, "path", "left").na.fill(0, ["documents", "added"])
        record.write.parquet(f"{draft}/archives")
        _add_run(spark, draft, store)
        if len(live_runs(spark, store)) > MOST_RUNS:
            merge_term_runs(spark, store)
    return _summed_terms(spark, store)


def applied_archives(spark: SparkSession, store: str) -> DataFrame:
    """The archives in a stored term table: ``path``, readable ``documents``, and what each ``added`` to all counts."""
    return _runs(spark, store, "archives", ARCHIVES_SCHEMA)


def _draft(store: str) -> str:
    """A new folder for what a run writes before it joins the store."""
    return f"{store.rstrip('/')}/drafts/{uuid.uuid4().hex}"


def _add_run(spark: SparkSession, draft: str, store: str) -> None:
    move_folder(spark, draft, f"{store.rstrip('/')}/runs/{uuid.uuid4().hex}")


def live_runs(spark: SparkSession, store: str) -> list[str]:
    """The names of the runs that make up a store: all but those merged into another."""
    folder = f"{store.rstrip('/')}/runs"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = {f.getPath().getName() for f in files.globStatus(path(f"{folder}/*")) or []}
    merged = [f.getPath().toString() for f in files.globStatus(path(f"{folder}/*/merged")) or []]
    if merged:
        names -= {row["run"] for row in spark.read.schema("run string").parquet(*merged).collect()}
    return sorted(names)


def _runs(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """One part of all runs that a store holds; empty before the first."""
    paths = [f"{store.rstrip('/')}/runs/{name}/{part}" for name in live_runs(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_term_runs(spark: SparkSession, store: str) -> list[str]:
    """Merge the runs of a term table into one with a row for each term; see :func:`_merge_runs`."""
    return _merge_runs(spark, store, {"terms": _summed_terms(spark, store), "archives": applied_archives(spark, store)})


def merge_click_runs(spark: SparkSession, store: str) -> list[str]:
    """Merge the runs of a best-query store into one with a row for each host and query; see :func:`_merge_runs`."""
    parts = {
        "deliveries": _runs(spark, store, "deliveries", DELIVERIES_SCHEMA),
        "malformed": malformed_lines(spark, store),
        "counts": latest_counts(spark, store),
        "best": _latest_best(spark, store),
    }
    return _merge_runs(spark, store, parts)


def _merge_runs(spark: SparkSession, store: str, parts: dict[str, DataFrame]) -> list[str]:
    """Put ``parts`` in the place of all runs and return the names of the runs that no longer count.

    The new run names those it replaces and joins the store by one move, so readers see either the old runs or the new
    one.  The old folders stay, for readers that began earlier, and may be deleted later.  A store takes one writer at a time.
    """
    old = live_runs(spark, store)
    if len(old) < 2:
        return []
    draft = _draft(store)
    for name, rows in parts.items():
        rows.write.parquet(f"{draft}/{name}")
    spark.createDataFrame([(name,) for name in old], "run string").coalesce(1).write.parquet(f"{draft}/merged")
    _add_run(spark, draft, store)
    return old


def _summed_terms(spark: SparkSession, store: str) -> DataFrame:
    return _runs(spark, store, "terms", TERMS_SCHEMA).groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))


def best_query_incremental(spark: SparkSession, lines: DataFrame, store: str, min_clicks: int = 1) -> DataFrame:
    """Add click log deliveries to stored host-query counts and return each host's best query so far.

    A delivery is what ``lines`` holds of one ``log_file`` with one
    ``ingested_at`` (which may be null).  Deliveries already recorded are left
    out, so running again changes nothing.  All new ones are applied in one
    pass: their counts are added, their malformed lines are set aside, and the best
    query is worked out anew only for the hosts they touch.
    """
    applied = _runs(spark, store, "deliveries", DELIVERIES_SCHEMA).toDF("known_file", "known_time")
    known = F.col("log_file").eqNullSafe(F.col("known_file")) & F.col("ingested_at").eqNullSafe(F.col("known_time"))
    pending = lines.join(applied, known, "left_anti")
    deliveries = saved(pending.select("log_file", "ingested_at").distinct(), "deliveries")
    if deliveries.take(1):
        draft = _draft(store)
        deliveries.write.parquet(f"{draft}/deliveries")
        C.malformed_click_lines(pending).write.parquet(f"{draft}/malformed")
        C.host_query_clicks(C.parsed_clicks(pending, on_malformed=C.DROP)).write.parquet(f"{draft}/counts")
        added = spark.read.schema(COUNTS_SCHEMA).parquet(f"{draft}/counts")
        counts = _summed(_runs(spark, store, "counts", COUNTS_SCHEMA).union(added))
        touched = counts.join(added.select("host").distinct(), "host", "left_semi")
        # A host's clicks only ever grow, so their sum tells which of its stored rows is the latest.
        totals = touched.groupBy("host").agg(F.sum("clicks").alias("host_clicks"))
        C.best_query_per_host(touched).join(totals, "host").write.parquet(f"{draft}/best")
        _add_run(spark, draft, store)
        if len(live_runs(spark, store)) > MOST_RUNS:
            merge_click_runs(spark, store)
    return C.filter_min_clicks(_latest_best(spark, store).drop("host_clicks"), min_clicks)


def _latest_best(spark: SparkSession, store: str) -> DataFrame:
    latest = F.max_by(F.struct("query", "clicks", "host_clicks"), "host_clicks").alias("best")
    return _runs(spark, store, "best", BEST_SCHEMA).groupBy("host").agg(latest).select("host", "best.*")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("host", "query").agg(F.sum("clicks").alias("clicks"))


def latest_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored host-query counts of :func:`best_query_incremental`."""
    return _summed(_runs(spark, store, "counts", COUNTS_SCHEMA))


def malformed_lines(spark: SparkSession, store: str) -> DataFrame:
    """The malformed click log lines that :func:`best_query_incremental` set aside."""
    return _runs(spark, store, "malformed", MALFORMED_SCHEMA)
