"""Every analysis as a function of ``(spark, folder)`` over a stored data set.

A data set folder holds the ``archive_data``, ``archive_index`` and
``click_log`` tables (see :mod:`termclick.sources.tables`).  Each function
reads what it needs and returns a lazy DataFrame; jobs that must write
(tables, sorted text files) write into a new folder under the session's
checkpoint folder, which is shared by all executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termclick.operators import clicks as C
from termclick.operators import bursts, graph, pairs, quality, sessions, spelling, suggestions, terms
from termclick.operators.clustering import document_clusters as _document_clusters
from termclick.plans import incremental, jobs
from termclick.session import checkpoint_dir
from termclick.sources import archive
from termclick.sources.tables import USER_CLICK_LOG, archive_tables, click_log_table, read_table
from termclick.sources.textio import read_tsv_lines, write_tsv

FILTER_MIN_CLICKS = 5


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a table in a new folder and read it back."""
    target = new_output_folder(rows.sparkSession, name)
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


# ---------------------------------------------------------------------------
# Archives and terms


def records(spark: SparkSession, folder: str, bytes_per_task: int = archive.DEFAULT_BYTES_PER_TASK) -> DataFrame:
    data, index = archive_tables(spark, folder)
    return archive.read_archive(data, index, bytes_per_task)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    return archive.read_archive_index(archive_tables(spark, folder)[1])


def read_archive(spark: SparkSession, folder: str, bytes_per_task: int = archive.DEFAULT_BYTES_PER_TASK) -> DataFrame:
    return records(spark, folder, bytes_per_task)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return terms.tokenize(records(spark, folder))


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.document_terms(records(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return terms.document_frequency(records(spark, folder))


def term_collection_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return terms.term_collection_frequency(records(spark, folder))


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.top_terms(records(spark, folder))


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    return terms.term_idf(records(spark, folder))


def document_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return terms.document_tfidf(records(spark, folder))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return terms.document_lengths(records(spark, folder))


def document_frequency_by_crawl(spark: SparkSession, folder: str) -> DataFrame:
    return terms.document_frequency_by_crawl(records(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return terms.vocabulary_growth(records(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the inverted index in blocks partitioned by term bucket; return it one row per term."""
    target = new_output_folder(spark, "inverted_index")
    terms.write_inverted_index(terms.inverted_index_blocks(records(spark, folder)), target)
    stored_blocks = spark.read.parquet(target).select("term", "path", "record_nos", "n")
    return terms.assemble_postings(stored_blocks)


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_distinct_terms(records(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_top_terms(records(spark, folder))


def doc_freq_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return terms.doc_freq_quantiles(records(spark, folder))


def term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that stand next to each other far more often than by chance in the stored archives."""
    return pairs.term_pairs(records(spark, folder))


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _document_clusters(records(spark, folder))


def archive_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    data, index = archive_tables(spark, folder)
    return quality.archive_integrity_report(data, index)


def damaged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the list of damaged records as a quarantine table; return it read back."""
    data, index = archive_tables(spark, folder)
    return _written(quality.damaged_records(data, index), "damaged-records")


def archive_to_table(spark: SparkSession, folder: str) -> DataFrame:
    data, index = archive_tables(spark, folder)
    return jobs.archive_to_table(spark, data, index, new_output_folder(spark, "documents"))


def search_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every clicked query from the stored archives; return the written results."""
    queries = parse_clicks(spark, folder).select("query")
    return jobs.search_results_job(spark, records(spark, folder), queries, new_output_folder(spark, "search-results"))


def phrase_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count where each clicked query stands word for word in the stored archives."""
    target, queries = new_output_folder(spark, "phrases"), parse_clicks(spark, folder).select("query")
    return jobs.phrase_search_job(spark, records(spark, folder), queries, target + "-positions", target + "-found")


# ---------------------------------------------------------------------------
# Click logs


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return click_log_table(spark, folder)


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid click lines with query, url, host and click time; malformed lines left out."""
    return C.parsed_clicks(lines(spark, folder), on_malformed=C.DROP)


def counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.host_query_clicks(clicks(spark, folder))


def read_click_log(spark: SparkSession, folder: str) -> DataFrame:
    return lines(spark, folder).select("log_file", "line_no", F.col("line").alias("value"))


def parse_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_clicks(lines(spark, folder), on_malformed=C.DROP)


def malformed_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the malformed lines as a quarantine table; return it read back."""
    return _written(C.malformed_click_lines(lines(spark, folder)), "malformed-lines")


def click_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return C.click_hosts(lines(spark, folder))


def host_query_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return counts(spark, folder)


def best_query_per_host(spark: SparkSession, folder: str, min_clicks: int = 1) -> DataFrame:
    return C.best_query_per_host(counts(spark, folder), min_clicks)


def filter_min_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_min_clicks(best_query_per_host(spark, folder), FILTER_MIN_CLICKS)


def best_query_per_host_compat(spark: SparkSession, folder: str, min_clicks: int = 1) -> DataFrame:
    return C.best_query_per_host_compat(counts(spark, folder), min_clicks)


def best_query_compat_diff(spark: SparkSession, folder: str) -> DataFrame:
    return C.best_query_compat_diff(counts(spark, folder))


def cluster_by_host(spark: SparkSession, folder: str, num_partitions: int | None = None) -> DataFrame:
    n = num_partitions or spark.sparkContext.defaultParallelism
    return C.cluster_by_host(clicks(spark, folder), n)


def host_click_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.host_click_summary(counts(spark, folder))


def top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_hosts(counts(spark, folder))


def top_queries(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_queries(counts(spark, folder))


def best_host_per_query(spark: SparkSession, folder: str) -> DataFrame:
    return C.best_host_per_query(counts(spark, folder))


def top_queries_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_queries_per_host(counts(spark, folder))


def host_query_clicks_daily(spark: SparkSession, folder: str) -> DataFrame:
    return C.host_query_clicks_daily(clicks(spark, folder))


def best_query_per_host_daily(spark: SparkSession, folder: str) -> DataFrame:
    return C.best_query_per_host_daily(host_query_clicks_daily(spark, folder))


def host_hourly_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return C.host_hourly_clicks(clicks(spark, folder))


def query_term_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return C.query_term_clicks(clicks(spark, folder))


def related_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.related_hosts(counts(spark, folder))


def keyword_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each host ten queries without clicks there that suit it, learnt from the stored clicks."""
    return suggestions.keyword_suggestions(counts(spark, folder))


def query_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """For each misspelt query of the stored click log the most clicked one that is spelt almost the same."""
    return spelling.query_corrections(clicks(spark, folder))


def click_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.click_graph_components(counts(spark, folder))


def approx_distinct_queries_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_distinct_queries_per_host(clicks(spark, folder))


def bursts_of_lines(log: DataFrame) -> DataFrame:
    """Traffic bursts in click log lines; a line delivered repeatedly counts once."""
    once = log.select("log_file", "line_no", "line").distinct()
    return bursts.traffic_bursts(C.parsed_clicks(once, on_malformed=C.DROP))


def traffic_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Per host the periods with far more clicks than usual in the stored click log."""
    return bursts_of_lines(lines(spark, folder))


def click_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.click_log_validation(lines(spark, folder))


def duplicate_log_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_log_deliveries(lines(spark, folder))


def late_clicks_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_clicks_report(lines(spark, folder))


def write_tsv_round_trip(spark: SparkSession, folder: str, num_files: int | None = None) -> DataFrame:
    """Write host_query_clicks as sorted tab-separated files and read the lines back."""
    target = new_output_folder(spark, "host_query_clicks_tsv")
    write_tsv(counts(spark, folder), target, ["host", "query"], num_files)
    return read_tsv_lines(spark, target)


def click_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    target = new_output_folder(spark, "clicks")
    return jobs.click_log_ingest(spark, lines(spark, folder), target, target + "-quarantine")


def click_log_refile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored click log as few large files by hour; return their lines."""
    output = new_output_folder(spark, "refiled")
    return jobs.click_log_refile_job(spark, lines(spark, folder), output, output + "-quarantine")


def document_frequency_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored archives to a new term table; return the table."""
    data, index = archive_tables(spark, folder)
    return incremental.document_frequency_incremental(spark, data, index, new_output_folder(spark, "terms"))


def applied_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored archives to a new term table; return its record of them."""
    data, index = archive_tables(spark, folder)
    store = new_output_folder(spark, "terms")
    incremental.document_frequency_incremental(spark, data, index, store)
    return incremental.applied_archives(spark, store)


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Click sessions per host and user in the stored user click log."""
    return sessions.click_sessions(sessions.user_clicks(read_table(spark, folder, USER_CLICK_LOG)))


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Which query users click on next after another, in the stored user click log."""
    return sessions.query_reformulations(sessions.user_clicks(read_table(spark, folder, USER_CLICK_LOG)))


def frequent_query_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of queries that many visits in the stored user click log go through."""
    return sessions.frequent_query_sequences(sessions.user_clicks(read_table(spark, folder, USER_CLICK_LOG)))


def best_query_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored click log to a new store of counts; return the best queries."""
    return incremental.best_query_incremental(spark, lines(spark, folder), new_output_folder(spark, "best"))
