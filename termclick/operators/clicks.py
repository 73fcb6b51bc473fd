"""Click log analytics: from raw ``query<TAB>url`` lines to best queries per host.

The input is a table of log lines with ``log_file``, ``line_no`` and a line
column (``line`` for stored click logs, ``value`` for files read with
:func:`termclick.sources.textio.read_click_log`).  All parsing is built-in
string expressions; every aggregate is a combining hash aggregate, so the hot
host is reduced to one row per task and query before
any shuffle.

"Best" follows the click count, with ties going to the smallest query in
unsigned UTF-8 byte order, which is Spark's ordering of strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termclick.functions.clicks import click_time_of, hour_of, host_of, is_valid_line, line_field
from termclick.functions.text import distinct_term_array
from termclick.operators.terms import _ranked

FAIL = "fail"
DROP = "drop"


class MalformedLineError(RuntimeError):
    """A click log line has no query and URL field."""


def _line_col(lines: DataFrame, line_col: str | None) -> str:
    if line_col:
        return line_col
    return "line" if "line" in lines.columns else "value"


def with_validity(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """Add ``_valid``: whether the line has a query and a URL field."""
    return lines.withColumn("_valid", is_valid_line(_line_col(lines, line_col)))


def _malformed_message(lines: DataFrame) -> Column:
    where = [F.lit("malformed click log line")]
    if "log_file" in lines.columns:
        where += [F.lit(" in "), F.coalesce(F.col("log_file"), F.lit("?"))]
    if "line_no" in lines.columns:
        where += [F.lit(" at line "), F.coalesce(F.col("line_no").cast("string"), F.lit("?"))]
    return F.concat(*where)


def parsed_clicks(lines: DataFrame, line_col: str | None = None, on_malformed: str = FAIL) -> DataFrame:
    """Valid lines with ``query``, ``url``, ``host`` and ``click_time`` added.

    Keeps the input's other columns (``log_file``, ``line_no``, ``ingested_at``
    and so on).  ``on_malformed='fail'`` raises on the first malformed line;
    ``'drop'`` leaves malformed lines out.
    """
    if on_malformed not in (FAIL, DROP):
        raise ValueError(f"on_malformed must be '{FAIL}' or '{DROP}'")
    col = _line_col(lines, line_col)
    df = with_validity(lines, col)
    line = F.col(col)
    if on_malformed == FAIL:
        # In a filter, the check also runs where no column of the result is read.
        failed = F.raise_error(_malformed_message(lines)).cast("boolean")
        df = df.where(F.when(F.col("_valid"), True).otherwise(failed))
    else:
        df = df.where("_valid")
    keep = [c for c in lines.columns if c != col]
    return df.select(
        *keep,
        line_field(line, 0).alias("query"),
        line_field(line, 1).alias("url"),
        host_of(line_field(line, 1)).alias("host"),
        click_time_of(line_field(line, 2)).alias("click_time"),
    )


def parse_clicks(lines: DataFrame, line_col: str | None = None, on_malformed: str = FAIL) -> DataFrame:
    """Split lines into ``query`` and ``url``: ``log_file, line_no, query, url``."""
    return parsed_clicks(lines, line_col, on_malformed).select("log_file", "line_no", "query", "url")


def malformed_click_lines(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """The lines that have no query and URL field: ``log_file, line_no, line``."""
    col = _line_col(lines, line_col)
    return with_validity(lines, col).where(~F.col("_valid")).select(
        "log_file", "line_no", F.col(col).alias("line")
    )


def with_host(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, the raw authority of ``url_col``, to any table of URLs."""
    return df.withColumn("host", host_of(url_col))


def click_hosts(lines: DataFrame, line_col: str | None = None, on_malformed: str = DROP) -> DataFrame:
    """Parsed clicks with the URL's raw authority: ``log_file, line_no, url, host``."""
    return parsed_clicks(lines, line_col, on_malformed).select("log_file", "line_no", "url", "host")


def host_query_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(host, query)``, repeated rows counted each time.

    ``clicks`` has ``host`` and ``query`` columns (for example from
    :func:`parsed_clicks`, which never gives nulls).  Spark combines counts
    within each task before the shuffle, so a hot host moves one row per
    task and query, not one per click.
    """
    return clicks.groupBy("host", "query").agg(F.count(F.lit(1)).alias("clicks"))


def _first_per_group(df: DataFrame, group: list[str], order: list[Column], n: int = 1) -> DataFrame:
    """Rows ranked 1..n within each group; Spark keeps a partial top-n per task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)


def filter_min_clicks(best: DataFrame, min_clicks: int = 1) -> DataFrame:
    """Rows whose ``clicks`` is at least ``min_clicks`` (inclusive)."""
    return best.where(F.col("clicks") >= F.lit(min_clicks))


def best_query_per_host(counts: DataFrame, min_clicks: int = 1) -> DataFrame:
    """Each host's most-clicked query by true count, where it reaches ``min_clicks``.

    ``counts`` is :func:`host_query_clicks` output.  Ties go to the smallest query.
    """
    top = _first_per_group(counts, ["host"], [F.desc("clicks"), F.asc("query")])
    return filter_min_clicks(top.select("host", "query", "clicks"), min_clicks)


def compat_scores(counts: DataFrame, min_clicks: int = 1) -> DataFrame:
    """The queries of each host that can win, scored the way the original sort-based reducer counted them.

    Within a host, queries are visited in byte order.  A query's first click
    was never added, so it scores ``clicks - 1``; the empty query sorts first
    and matched the reducer's initial state, so it keeps all its clicks; the
    host's last query was never compared, so it scores 0.

    Only one query scores less for being last, so the two queries that lead
    before that rule hold both the winner and the truly most-clicked query.  They are picked
    per task before the shuffle, and the last query is a maximum, so a host's
    queries are never gathered.  Hosts with fewer than ``min_clicks`` clicks are left out.
    """
    plain = F.when(F.col("query") == "", F.col("clicks")).otherwise(F.col("clicks") - 1)
    top = _first_per_group(counts.withColumn("score", plain), ["host"], [F.desc("score"), F.asc("query")], 2)
    hosts = counts.groupBy("host").agg(F.max("query").alias("_last"), F.sum("clicks").alias("_total"))
    score = F.when(F.col("query") == F.col("_last"), F.lit(0)).otherwise(F.col("score"))
    return top.join(hosts.where(F.col("_total") >= min_clicks), "host").select(
        "host", "query", "clicks", score.cast("bigint").alias("score")
    )


def best_query_per_host_compat(counts: DataFrame, min_clicks: int = 1) -> DataFrame:
    """What the original reducer emits: the earliest query with the highest positive score.

    A host where nothing scores above 0 gets ``('', 0)``, which only passes a
    ``min_clicks`` of 0 or less.
    """
    scored = compat_scores(counts, min_clicks)
    top = _first_per_group(scored, ["host"], [F.desc("score"), F.asc("query")])
    positive = F.col("score") > 0
    result = top.select(
        "host",
        F.when(positive, F.col("query")).otherwise(F.lit("")).alias("query"),
        F.when(positive, F.col("score")).otherwise(F.lit(0)).cast("bigint").alias("clicks"),
    )
    return filter_min_clicks(result, min_clicks)


def best_query_compat_diff(counts: DataFrame) -> DataFrame:
    """Hosts whose compatible result names a different query than the true best query.

    ``best_query`` and ``best_clicks`` are the true best; ``compat_query`` and
    ``compat_clicks`` the original reducer's row (at a threshold of 1), null
    where it emits none.  Both rankings see at most two queries per host.
    """
    host = Window.partitionBy("host")
    ranked = (
        compat_scores(counts)
        .withColumn("_true", F.row_number().over(host.orderBy(F.desc("clicks"), F.asc("query"))))
        .withColumn("_compat", F.row_number().over(host.orderBy(F.desc("score"), F.asc("query"))))
        .where((F.col("_true") == 1) | (F.col("_compat") == 1))
    )
    is_true, is_compat = F.col("_true") == 1, F.col("_compat") == 1
    picked = ranked.groupBy("host").agg(
        F.max(F.when(is_true, F.col("query"))).alias("best_query"),
        F.max(F.when(is_true, F.col("clicks"))).alias("best_clicks"),
        F.max(F.when(is_compat, F.col("query"))).alias("_top_query"),
        F.max(F.when(is_compat, F.col("score"))).alias("_top_score"),
    )
    # The reducer emits a row only for a positive score (threshold 1).
    emitted = F.col("_top_score") > 0
    compat_query = F.when(emitted, F.col("_top_query"))
    compat_clicks = F.when(emitted, F.col("_top_score"))
    return picked.where(~emitted | (F.col("_top_query") != F.col("best_query"))).select(
        "host",
        "best_query",
        "best_clicks",
        compat_query.alias("compat_query"),
        compat_clicks.cast("bigint").alias("compat_clicks"),
    )


def cluster_by_host(clicks: DataFrame, num_partitions: int) -> DataFrame:
    """All clicks of a host in one partition, each partition sorted by host then query.

    ``pos`` is the row's 1-based position among its host's rows in that
    physical order.  The numbering window needs exactly the partitioning and
    order laid out here, so Spark adds no further shuffle or sort for it.
    """
    laid_out = clicks.select("host", "query").repartition(num_partitions, "host").sortWithinPartitions(
        "host", "query"
    )
    pos = F.row_number().over(Window.partitionBy("host").orderBy("query")).cast("bigint")
    return laid_out.withColumn("pos", pos)


def host_click_summary(counts: DataFrame) -> DataFrame:
    """Per host: ``clicks``, ``distinct_queries`` and ``best_share`` (top query's share of clicks)."""
    return (
        counts.groupBy("host")
        .agg(
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.count(F.lit(1)).alias("distinct_queries"),
            F.max("clicks").alias("_best"),
        )
        .select("host", "clicks", "distinct_queries", (F.col("_best") / F.col("clicks")).alias("best_share"))
    )


def top_hosts(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` hosts with the most clicks: ``rank, host, clicks``."""
    per_host = counts.groupBy("host").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    return _ranked(per_host, [F.desc("clicks"), F.asc("host")], n)


def top_queries(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` queries with the most clicks over all hosts: ``rank, query, clicks, hosts``."""
    per_query = counts.groupBy("query").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("hosts")
    )
    return _ranked(per_query, [F.desc("clicks"), F.asc("query")], n)


def best_host_per_query(counts: DataFrame, min_clicks: int = 1) -> DataFrame:
    """For every query, the host with the most of its clicks (ties to the smallest host)."""
    top = _first_per_group(counts, ["query"], [F.desc("clicks"), F.asc("host")])
    return filter_min_clicks(top.select("query", "host", "clicks"), min_clicks)


def top_queries_per_host(counts: DataFrame, n: int = 10) -> DataFrame:
    """Each host's ``n`` most-clicked queries: ``host, rank, query, clicks``."""
    top = _first_per_group(counts, ["host"], [F.desc("clicks"), F.asc("query")], n)
    return top.select("host", F.col("_rank").cast("int").alias("rank"), "query", "clicks")


def host_query_clicks_daily(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day of click time, host and query; rows without a click time are left out."""
    timed = clicks.where(F.col("click_time").isNotNull())
    return (
        timed.groupBy(F.to_date("click_time").alias("day"), "host", "query")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def best_query_per_host_daily(daily: DataFrame, min_clicks: int = 1) -> DataFrame:
    """Each host's best query per day, from :func:`host_query_clicks_daily` rows."""
    top = _first_per_group(daily, ["day", "host"], [F.desc("clicks"), F.asc("query")])
    return filter_min_clicks(top.select("day", "host", "query", "clicks"), min_clicks)


def host_hourly_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per host and UTC hour of click time (``timestamp_ntz``); empty hours give no row."""
    timed = clicks.where(F.col("click_time").isNotNull())
    return timed.groupBy("host", hour_of("click_time").alias("hour")).agg(F.count(F.lit(1)).alias("clicks"))


def query_term_clicks(clicks: DataFrame) -> DataFrame:
    """Per query term: ``clicks`` (rows whose query contains it) and ``queries`` (distinct queries).

    Each distinct query is split once, after counting its rows, so the term
    split never runs per click.
    """
    per_query = clicks.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    terms = per_query.select(F.explode(distinct_term_array("query")).alias("term"), "n")
    return terms.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("queries")
    )


def approx_distinct_queries_per_host(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct queries per host, as a double.

    A HyperLogLog sketch (Apache DataSketches) per host, combined across
    tasks before the shuffle: about 0.8% relative standard error at
    ``lg_config_k=14``, and exact for small query sets.
    """
    # The sketch ignores empty strings; a fixed prefix keeps queries distinct
    # and lets the empty query count like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("q"), F.col("query")), lg_config_k)
    return clicks.groupBy("host").agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_queries"))
