"""Host relations through shared clicked queries.

Both operators work on the distinct (host, query) pairs of
:func:`termclick.operators.clicks.host_query_clicks`, whose size follows the
host and query populations rather than the click volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termclick.operators.clicks import _first_per_group
from termclick.operators.components import connected_components
from termclick.session import checkpoint_dir


def _pairs(counts: DataFrame) -> DataFrame:
    """The distinct (host, query) pairs, written once to the checkpoint folder.

    Both operators use the pairs several times; checkpointing them means the
    raw input is read once, and the later joins start from a small table.
    """
    checkpoint_dir(counts.sparkSession)
    return counts.select("host", "query").distinct().checkpoint()


def related_hosts(counts: DataFrame, min_shared: int = 3) -> DataFrame:
    """Unordered host pairs sharing at least ``min_shared`` distinct queries.

    Returns ``host_a < host_b`` (byte order) and ``shared_queries``.

    Exact, without pairing every two hosts of a popular query (prefix
    filtering for set-overlap joins): order all queries globally from rarest
    to most common.  Two hosts sharing at least t queries must share one of
    the first ``n - t + 1`` queries of each host's list, where n is the host's
    query count.  Only those prefixes are paired into candidates, so common
    queries, which sort last, rarely pair anything; each candidate is then
    checked by counting its shared queries exactly.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    pairs = _pairs(counts)
    popularity = pairs.groupBy("query").agg(F.count(F.lit(1)).alias("_hosts"))
    ranked = pairs.join(popularity, "query")
    sizes = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= min_shared)
    # The first n - t + 1 queries are all but the t - 1 most common, and those are few: no host's list is sorted whole.
    if min_shared > 1:
        common = _first_per_group(ranked, ["host"], [F.desc("_hosts"), F.desc("query")], min_shared - 1)
        ranked = ranked.join(common.select("host", "query"), ["host", "query"], "left_anti")
    prefix = ranked.join(sizes, "host").select("query", F.struct("_size", "host").alias("_host"))
    fewer, more = prefix.withColumnRenamed("_host", "fewer"), prefix.withColumnRenamed("_host", "more")
    candidates = fewer.join(more, "query").where(F.col("fewer") < F.col("more"))
    candidates = candidates.select(F.col("fewer.host").alias("fewer"), F.col("more.host").alias("more")).distinct()
    # The host with fewer queries is expanded, so a host with very many is only looked up by (host, query).
    shared = (
        candidates.join(pairs.withColumnRenamed("host", "fewer"), "fewer")
        .join(pairs.withColumnRenamed("host", "more"), ["more", "query"])
        .groupBy(F.least("fewer", "more").alias("host_a"), F.greatest("fewer", "more").alias("host_b"))
        .agg(F.count(F.lit(1)).alias("shared_queries"))
    )
    return shared.where(F.col("shared_queries") >= min_shared).select("host_a", "host_b", "shared_queries")


def click_graph_components(counts: DataFrame) -> DataFrame:
    """Connected components of the host-query graph, labelled by their smallest host.

    Returns ``host``, ``component`` and ``hosts_in_component``.  Each query
    links its hosts to its smallest one, which keeps the components and needs
    one row per click pair however popular the query is.
    """
    pairs = _pairs(counts)
    smallest = pairs.groupBy("query").agg(F.min("host").alias("smallest"))
    labels = connected_components(pairs.join(smallest, "query").select("host", "smallest").distinct())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("hosts_in_component"))
    return labels.join(sizes, "component").select(F.col("node").alias("host"), "component", "hosts_in_component")
