"""Ranked search: the documents that match each query best, from a stored index.

The index keeps a term's documents in blocks of similar weight.  A query reads
only the blocks that can still change its first results, so a term found in
nearly every document does not make a query score them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termclick.functions.text import distinct_term_array, term_array
from termclick.operators.components import saved
from termclick.operators.terms import readable

SATURATION, LENGTH_SHARE = 1.2, 0.75  # how soon repeats of a term stop to count; how much long documents lose
LEVELS = 16  # blocks per unit of weight; weights are below 1 + SATURATION
DOCUMENTS_PER_BLOCK = 4096
SLACK = 1e-5  # scores this close may tie after rounding
DOCUMENT = ["archive", "record_no"]


@dataclass(frozen=True)
class SearchIndex:
    """Stored tables that answer queries.

    ``archives``: ``archive, path``, numbered in the order of the paths.  ``terms``: ``term, rarity, most, sure``: the
    factor of the term's rarity, no document's weight is above ``most``, and ``sure`` is reached by as many documents as
    a query returns.  ``levels``: ``term, level``.  ``blocks``: ``term, level, part, docs``: documents with their weights,
    dealt to ``parts`` parts.
    """

    archives: DataFrame
    terms: DataFrame
    levels: DataFrame
    blocks: DataFrame
    parts: int
    results: int


def _part(parts: int) -> Column:
    """The part of a document. Neighbours share one, so that looking some up touches few blocks."""
    return F.pmod(F.xxhash64("archive", F.floor(F.col("record_no") / 64)), F.lit(parts)).cast("int")


def search_index(records: DataFrame, results: int = 10) -> SearchIndex:
    """Index the 'ok' documents of ``records`` for queries that return up to ``results`` documents.

    Archives are decoded once.  Each document also counts once for a null term, which
    gives the number of documents and their mean length, empty ones included.
    """
    terms = readable(records).select("path", "record_no", term_array("text").alias("terms"))
    none = F.array(F.lit(None).cast("string"))
    found = terms.select("path", "record_no", F.size("terms").alias("length"), F.explode(F.concat(none, "terms")).alias("term"))
    counts = found.groupBy("path", "record_no", "term").agg(F.count("*").alias("times"), F.first("length").alias("length"))
    counts = saved(counts, "term-counts")
    documents = counts.where("term is null")
    total = documents.agg(F.count("*").alias("n"), F.avg("length").alias("length")).first()
    paths = documents.select("path").distinct().repartitionByRange("path").sortWithinPartitions("path")
    archives = saved(paths.select(F.monotonically_increasing_id().alias("archive"), "path"), "archives")

    relative = F.col("length") / F.lit(total["length"] or 1.0)
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative)
    weight = (1 + SATURATION) * F.col("times") / (F.col("times") + damping)
    parts = total["n"] // DOCUMENTS_PER_BLOCK + 1
    weighted = counts.where("term is not null").join(archives, "path").select("term", *DOCUMENT, weight.alias("weight"))
    blocks = weighted.groupBy("term", F.floor(F.col("weight") * LEVELS).cast("int").alias("level"), _part(parts).alias("part")).agg(
        F.collect_list(F.struct(*DOCUMENT, "weight")).alias("docs")
    )
    blocks = saved(blocks.sortWithinPartitions("term", "level"), "blocks")

    sizes = saved(blocks.groupBy("term", "level").agg(F.sum(F.size("docs")).alias("n")), "levels")
    above = W.partitionBy("term").orderBy(F.desc("level"))  # a term has few levels
    enough = F.when(F.col("upto") >= results, F.col("level") / F.lit(float(LEVELS)))
    ranked = sizes.withColumn("upto", F.sum("n").over(above)).groupBy("term").agg(
        F.sum("n").alias("n"), ((F.max("level") + 1) / F.lit(float(LEVELS))).alias("most"), F.coalesce(F.max(enough), F.lit(0.0)).alias("sure")
    )
    rarity = F.log1p((F.lit(total["n"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    known = saved(ranked.select("term", rarity.alias("rarity"), "most", "sure"), "terms")
    return SearchIndex(archives, known, sizes.select("term", "level"), blocks, parts, results)


def _query_plan(index: SearchIndex, keys: DataFrame) -> DataFrame:
    """For each query and known term how much of the index has to be read: ``key, term, rarity, leading, level, spare, reach``.

    ``reach`` is a score that enough documents are sure to have.  Terms that cannot reach it even
    together do not lead to documents; their weights, at most ``spare`` in total, are only looked up for documents that other
    terms lead to.  A leading term counts from ``level`` on: with less, a document stays below ``reach`` whatever else it has.
    """
    words = keys.select("key", F.explode(F.split("key", " ")).alias("term")).join(index.terms, "term")
    query, weakest_first = W.partitionBy("key"), W.partitionBy("key").orderBy("best", "term")
    best = F.col("rarity") * F.col("most")
    scored = words.withColumn("best", best).withColumns(
        {
            "reach": F.max(F.col("rarity") * F.col("sure")).over(query) - SLACK,
            "all": F.sum("best").over(query),
            "upto": F.sum("best").over(weakest_first),
        }
    )
    leading = F.col("upto") >= F.col("reach")
    level = F.floor((F.col("reach") - F.col("all") + F.col("best")) / F.col("rarity") * LEVELS)
    spare = F.coalesce(F.max(F.when(~leading, F.col("upto"))).over(query), F.lit(0.0))
    return scored.select("key", "term", "rarity", leading.alias("leading"), level.alias("level"), spare.alias("spare"), "reach")


def _best(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows of each key, with their ``rank``; limited in each task before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(W.partitionBy("key").orderBy(*order))).where(F.col("rank") <= n)


def search(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """``query, rank, path, record_no, score``: the documents that match each distinct ``query`` best.

    A score adds up, over the query's distinct terms in the document, the term's rarity times a weight that
    grows with its occurrences and falls with the document's length (Okapi BM25).  Documents are ranked by the score rounded to 6
    decimals, then by path and record.  Queries that match nothing, null ones included, give no row.
    Queries with the same terms are answered once.
    """
    words = F.concat_ws(" ", F.array_sort(distinct_term_array("query")))
    keyed = saved(queries.select("query", words.alias("words")).where("query is not null and words <> ''").distinct(), "queries")
    numbered = keyed.select("words").distinct().select(F.monotonically_increasing_id().alias("key"), "words")
    numbered = saved(numbered, "query-numbers")
    plan = _query_plan(index, numbered.select(F.col("words").alias("key"))).withColumnRenamed("key", "words")
    plan = saved(plan.join(numbered, "words").drop("words"), "query-terms")

    levels = index.levels.withColumnRenamed("level", "own")
    read = plan.where("leading").join(levels, "term").where("own >= level").select("key", "term", "rarity", F.col("own").alias("level"))
    hits = read.join(index.blocks, ["term", "level"]).select("key", "rarity", F.inline("docs"))
    # There are far more hits than anything else, so they move once, as numbers only: all that follows up to the
    # close ones is done where a query's hits are.  Most can't reach the first results and are dropped before any sorting.
    hits = hits.select("key", *DOCUMENT, (F.col("rarity") * F.col("weight")).alias("score")).repartition("key")
    bounds = plan.groupBy("key").agg(F.first("spare").alias("spare"), F.first("reach").alias("reach")).hint("shuffle_hash")
    found = hits.groupBy("key", *DOCUMENT).agg(F.sum("score").alias("score")).join(bounds, "key").where("score + spare >= reach")

    # What the last of the first results has already is more than was sure before.
    query = W.partitionBy("key")
    ranked = found.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"))))
    last = F.max(F.when(F.col("rank") == index.results, F.col("score"))).over(query)
    close = ranked.withColumn("last", last).where(F.col("last").isNull() | (F.col("score") + F.col("spare") >= F.col("last") - SLACK))
    close = saved(close.select("key", *DOCUMENT, _part(index.parts).alias("part"), "score"), "close-hits")
    wanted = close.join(plan.where("not leading").select("key", "term", "rarity"), "key")
    touched = index.blocks.join(wanted.select("term", "part").distinct(), ["term", "part"], "left_semi")
    added = wanted.drop("score").join(touched.select("term", "part", F.inline("docs")), ["term", "part", *DOCUMENT])
    scores = close.select("key", *DOCUMENT, "score").union(added.select("key", *DOCUMENT, F.col("rarity") * F.col("weight")))
    whole = scores.groupBy("key", *DOCUMENT).agg(F.sum("score").alias("score"))
    first = _best(whole, index.results, F.desc(F.round("score", 6)), *DOCUMENT)
    return keyed.join(numbered, "words").join(first, "key").join(index.archives, "archive").select("query", "rank", "path", "record_no", "score")
