"""Words that belong together: neighbouring terms that meet far more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termclick.functions.text import term_array
from termclick.operators.components import saved
from termclick.operators.terms import readable


def adjacent_pairs(records: DataFrame) -> DataFrame:
    """``first, second, n``: how often two terms stand next to each other in 'ok' documents, in this order."""
    terms = readable(records).select(term_array("text").alias("t"))
    rest = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("t", F.lit(1), rest), F.slice("t", F.lit(2), rest), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return terms.select(F.inline(pairs)).groupBy("first", "second").agg(F.count("*").alias("n"))


def term_pairs(records: DataFrame, least: int = 5, lift: int = 2) -> DataFrame:
    """``first, second, occurrences, score``: pairs found at least ``least`` times and ``lift`` times as often as by chance.

    The score is the log-likelihood ratio against independent terms.  Whatever separates two terms in the text
    doesn't matter, and both may be the same.  Copies of documents count.
    """
    counts = saved(adjacent_pairs(records), "term-pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    sides = [counts.groupBy(c).agg(F.sum("n").alias(name)) for c, name in (("first", "a"), ("second", "b"))]
    found = counts.where(F.col("n") >= least).join(sides[0], "first").join(sides[1], "second")
    # Products of counts can be larger than 64 bits hold.
    n, a, b = (F.col(c).cast("decimal(19,0)") for c in ("n", "a", "b"))
    found = found.where(n * F.lit(total).cast("decimal(19,0)") >= F.lit(lift) * (a * b))

    def term(seen: Column, first: Column, second: Column) -> Column:
        expected = first.cast("double") * second / total
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    n, a, b = F.col("n"), F.col("a"), F.col("b")
    score = term(n, a, b) + term(a - n, a, total - b) + term(b - n, total - a, b) + term(total - a - b + n, total - a, total - b)
    return found.select("first", "second", n.alias("occurrences"), (2 * score).alias("score"))
