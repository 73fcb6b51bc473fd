"""Term statistics over decoded documents.

Every function takes a table of documents with ``path``, ``record_no``,
``text`` and ``status`` columns (as :func:`termclick.sources.archive.read_archive`
gives it) and returns a DataFrame; nothing is collected.  Only documents with
status 'ok' are read.  A document is identified by ``(path, record_no)``, so
equal texts in different records, and copies of whole archives, each count.

Splitting into terms is a per-row projection (no shuffle).  Counting by term
shuffles once on ``term``; Spark combines partial counts before the shuffle,
so a term found in nearly every document still moves only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termclick.functions.text import crawl_of, distinct_term_array, term_array, term_counts
from termclick.operators.components import saved

DOC_KEY = ["path", "record_no"]


def readable(records: DataFrame) -> DataFrame:
    """Documents whose status is 'ok'."""
    return records.where(F.col("status") == "ok")


def tokenize(records: DataFrame) -> DataFrame:
    """One row per term occurrence: ``path``, ``record_no``, ``pos`` (0-based), ``term``."""
    return readable(records).select(
        *DOC_KEY, F.posexplode(term_array("text")).alias("pos", "term")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def document_terms(records: DataFrame) -> DataFrame:
    """One row per document and distinct term it contains: ``path``, ``record_no``, ``term``.

    Terms are de-duplicated inside each document's row, so this needs no shuffle.
    """
    return readable(records).select(*DOC_KEY, F.explode(distinct_term_array("text")).alias("term"))


def document_frequency(records: DataFrame) -> DataFrame:
    """For every term, ``doc_freq``: the number of documents containing it at least once."""
    return document_terms(records).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def term_collection_frequency(records: DataFrame) -> DataFrame:
    """For every term, ``occurrences``: how often it occurs over all documents."""
    return tokenize(records).groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))


def _ranked(df: DataFrame, order: list[Column], n: int, rank_first: bool = True) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, with a consecutive int ``rank``.

    The limit runs first as a per-task top-n merged on one task, so only
    ``n`` rows per task ever move; ranking those is then trivial.
    """
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    cols = [rank, *df.columns] if rank_first else [*df.columns, rank]
    return top.select(*cols)


def top_terms(records: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` terms in the most documents: ``rank``, ``term``, ``doc_freq``.

    Ordered by ``doc_freq`` descending, then term in byte order; ties at the cut
    are settled by that order.
    """
    df = document_frequency(records)
    return _ranked(df, [F.desc("doc_freq"), F.asc("term")], n)


def term_idf(records: DataFrame) -> DataFrame:
    """Every term with ``doc_freq`` and ``idf = ln(N / doc_freq)``, N the number of 'ok' documents.

    Each document also counts once for a null term, whose frequency is N, so the
    documents are read once; the counts are stored before N is taken from them.
    """
    none = F.array(F.lit(None).cast("string"))
    return _idf(readable(records).select(F.explode(F.concat(none, distinct_term_array("text"))).alias("term")))


def _idf(found: DataFrame) -> DataFrame:
    """:func:`term_idf` from one row per document and distinct term, null once a document."""
    counts = saved(found.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")), "document-frequency")
    n = counts.where("term is null").select("doc_freq").scalar()
    return counts.where("term is not null").select("term", "doc_freq", F.ln(n / F.col("doc_freq")).alias("idf"))


def document_tfidf(records: DataFrame) -> DataFrame:
    """Every document's terms with ``tf`` (occurrences) and ``weight = tf * idf``.

    Terms are counted inside each document's row and stored once, for both factors.  The join
    keeps a task's part of the vocabulary in memory, never the documents' terms, which need no sorting.
    """
    docs = readable(records).select(*DOC_KEY, F.sort_array(term_array("text")).alias("terms"))
    none = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(1).cast("bigint").alias("tf")))
    found = saved(docs.select(*DOC_KEY, F.inline(F.concat(none, term_counts("terms")))), "term-counts")
    idf = _idf(found.select("term")).select("term", "idf").hint("shuffle_hash")
    return found.where("term is not null").join(idf, "term").select(
        *DOC_KEY, "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def document_lengths(records: DataFrame) -> DataFrame:
    """Per 'ok' document: ``chars`` (code points), ``terms`` and ``distinct_terms``.

    All three are computed within the document's row, so no shuffle is needed.
    """
    terms = term_array("text")
    return readable(records).select(
        *DOC_KEY,
        F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("chars"),
        F.size(terms).cast("bigint").alias("terms"),
        F.size(F.array_distinct(terms)).cast("bigint").alias("distinct_terms"),
    )


def document_frequency_by_crawl(records: DataFrame) -> DataFrame:
    """``doc_freq`` of each term within each crawl folder (``crawl=YYYY-MM-DD`` in the path)."""
    return (
        document_terms(records)
        .withColumn("crawl", crawl_of("path"))
        .groupBy("crawl", "term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def vocabulary_growth(records: DataFrame) -> DataFrame:
    """Per crawl in date order: ``terms``, ``new_terms`` and ``cumulative_terms``.

    A term is new in the first crawl (smallest crawl string) that contains it.
    Both counts are per-crawl aggregates, so the final running sum only sees
    one row per crawl.
    """
    by_crawl = document_frequency_by_crawl(records)
    terms = by_crawl.groupBy("crawl").agg(F.count(F.lit(1)).alias("terms"))
    first_seen = by_crawl.groupBy("term").agg(F.min("crawl").alias("crawl"))
    new = first_seen.groupBy("crawl").agg(F.count(F.lit(1)).alias("new_terms"))
    running = Window.orderBy("crawl").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        terms.join(new, "crawl", "left")
        .select("crawl", "terms", F.coalesce("new_terms", F.lit(0)).cast("bigint").alias("new_terms"))
        .withColumn("cumulative_terms", F.sum("new_terms").over(running).cast("bigint"))
    )


def inverted_index_blocks(records: DataFrame) -> DataFrame:
    """The inverted index in bounded blocks: one row per term and archive.

    Columns: ``term``, ``path``, ``record_nos`` (ascending) and ``n``.  A
    block never holds more than one archive's records, however common the
    term, and grouping by (term, path) spreads a common term over many tasks.
    Blocks of a term, taken in path order, list its documents in index order.
    """
    return (
        document_terms(records)
        .groupBy("term", "path")
        .agg(F.sort_array(F.collect_list("record_no")).alias("record_nos"))
        .withColumn("n", F.size("record_nos").cast("bigint"))
    )


def assemble_postings(blocks: DataFrame) -> DataFrame:
    """One row per term from :func:`inverted_index_blocks`: ``term``, ``doc_freq``, ``postings``.

    ``postings`` lists every (path, record_no) sorted by path, then record_no.
    This gathers a term's whole list into one row, so it suits lookups and
    terms of bounded frequency; the blocks are the form to store and scan.
    """
    per_block = blocks.select(
        "term",
        "path",
        "n",
        F.transform("record_nos", lambda r: F.struct(F.col("path").alias("path"), r.alias("record_no"))).alias(
            "entries"
        ),
    )
    return per_block.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("doc_freq"),
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("path", "entries"))), lambda b: b.getField("entries")
            )
        ).alias("postings"),
    )


def inverted_index(records: DataFrame) -> DataFrame:
    """For every term, ``doc_freq`` and ``postings``: its documents sorted by path, then record_no."""
    return assemble_postings(inverted_index_blocks(records))


def write_inverted_index(blocks: DataFrame, path: str, buckets: int = 64) -> None:
    """Store inverted index blocks as parquet partitioned by a hash bucket of the term.

    A lookup computes the term's bucket, reads one partition folder and
    filters on the term (files are sorted by term, so parquet statistics
    skip most row groups).
    """
    (
        blocks.withColumn("term_bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
        .repartition("term_bucket")
        .sortWithinPartitions("term", "path")
        .write.partitionBy("term_bucket")
        .mode("errorifexists")
        .parquet(path)
    )


def approx_distinct_terms(records: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated vocabulary size, as ``distinct_terms`` double.

    Uses a HyperLogLog sketch (Apache DataSketches) built per task and merged:
    with ``lg_config_k=16`` the relative standard error is about 0.4%, and
    memory stays at one 64 KB sketch per task whatever the vocabulary size.
    """
    sketch = F.hll_sketch_agg("term", lg_config_k)
    return document_terms(records).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_terms"))


def approx_top_terms(records: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` terms in the most documents, with ``doc_freq_estimate``.

    The counts come from the combining aggregate, which spills to disk rather
    than growing memory, and the top ``n`` are kept per task before merging,
    so memory stays bounded; the estimates are exact.
    """
    df = document_frequency(records)
    top = df.orderBy(F.desc("doc_freq"), F.asc("term")).limit(n)
    return top.select("term", F.col("doc_freq").cast("double").alias("doc_freq_estimate"))


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def doc_freq_quantiles(records: DataFrame, probabilities=None, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of ``doc_freq`` over terms: one row per ``p``.

    The rank error is at most about 1/accuracy of the number of terms; the
    sketch is built per task and merged, so no task sees every term.
    """
    ps = list(probabilities or QUANTILES)
    df = document_frequency(records)
    q = df.agg(F.percentile_approx("doc_freq", ps, accuracy).alias("q"))
    p_values = F.array(*[F.lit(float(p)) for p in ps])
    return q.select(F.posexplode("q").alias("i", "doc_freq")).select(
        F.element_at(p_values, F.col("i") + 1).alias("p"), F.col("doc_freq").cast("bigint")
    )
