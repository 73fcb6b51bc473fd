"""Column expressions for splitting text into terms.

A term is a maximal run of Unicode letters (general category L), lower-cased
after it is matched.  Matching first and lower-casing second matters: the
lower-case form of some letters is not a letter run of the same shape
(``İstanbul`` lower-cases to ``i`` + U+0307 + ``stanbul``), and a word-final
capital sigma only becomes ``ς`` when the word is lower-cased on its own.

Everything here is a built-in JVM expression, so it runs inside Spark's
generated code with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one term: a maximal run of code points in Unicode category L
# (Lu, Ll, Lt, Lm, Lo).  Digits, '_', '-', apostrophes, combining marks,
# U+FFFD and emoji all fall outside it and separate terms.
TERM_PATTERN = r"\p{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_array(text: str | Column) -> Column:
    """Every term occurrence of ``text`` in order, lower-cased; null text gives []."""
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def distinct_term_array(text: str | Column) -> Column:
    """The distinct terms of ``text``, in order of first occurrence."""
    return F.array_distinct(term_array(text))


def term_counts(terms: str) -> Column:
    """Each distinct term of the sorted array column ``terms`` with how often it stands there: ``array<struct<term, tf>>``.

    ``terms`` must be a column's name: an expression would be worked out again for every term.
    """
    size = F.size(terms)
    places = F.sequence(F.lit(0), size)  # one more than there are terms, which ends the last run
    starts = F.filter(places, lambda i: (i == 0) | (i == size) | (F.get(terms, i) != F.get(terms, i - 1)))
    runs = F.zip_with(starts, F.slice(starts, 2, size + 1), lambda a, b: F.struct(F.get(terms, a).alias("term"), (b - a).cast("bigint").alias("tf")))
    return F.filter(runs, lambda r: r["tf"].isNotNull())


def crawl_of(path: str | Column) -> Column:
    """The crawl folder of an archive path: the text after ``crawl=`` up to the next ``/``."""
    return F.regexp_extract(_col(path), r"crawl=([^/]*)", 1)
