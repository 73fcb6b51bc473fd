"""Corrections of misspelt queries, learnt from what most people click on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termclick.operators.components import saved, sorted_side

PARTS = 10  # blocks that a query is cut into; any two of them may differ
MOST_EDITS = 2


def allowed_edits(length: Column) -> Column:
    """Edits that a query of ``length`` code points may need: one for every three, two at most."""
    return F.least(F.lit(MOST_EDITS), F.floor(length / 3).cast("int"))


def block_shapes(own: bool, parts: int = PARTS) -> list[tuple[int, int, int, int, int]]:
    """``(edits, first, second, shift, longer)``: where equal text stands in two strings a few edits apart.

    Edits touch at most two blocks of the misspelt string, ``first`` and ``second`` (the same for a single edit).  What
    stands before them is at the same place in the other string, what stands between is moved by ``shift`` and what
    follows by ``longer``, the difference of the lengths.  ``own`` gives the shapes for the misspelt string itself.
    """
    one = [(1, i, i, 0, d) for i in range(parts) for d in ((0,) if own else (-1, 0, 1))]
    two = []
    for i in range(parts):
        for j in range(i + 1, parts):
            for d in (0,) if own else range(-2, 3):
                shifts = [s for s in (-1, 0, 1) if abs(d - s) <= 1]
                two += [(2, i, j, s, d) for s in ((0,) if own or j == i + 1 else shifts)]
    return one + two


def block_keys(queries: DataFrame, own: bool) -> DataFrame:
    """``key`` and the columns of ``queries``, a row for every way to leave out the blocks that edits touch.

    Strings have a key in common, one as misspelt string (``own``) and one as its correction, if they are
    within the allowed edits.  The number of keys does not grow with a query's length.
    """
    shape = "array<struct<edits:int,i:int,j:int,shift:int,longer:int>>"
    shapes = ",".join(f"({','.join(map(str, s))})" for s in block_shapes(own))
    rows = queries.select("*", F.explode(F.expr(f"cast(array({shapes}) as {shape})")).alias("s"))
    length = F.char_length("query") - F.col("s.longer")  # of the misspelt string
    rows = rows.withColumn("length", length).withColumn("blocks", F.least(F.lit(PARTS), "length"))
    rows = rows.where((F.col("s.edits") == allowed_edits(F.col("length"))) & (F.col("s.j") < F.col("blocks")))

    def cut(block: Column) -> Column:
        return F.floor(block * F.col("length") / F.col("blocks")).cast("int")

    def piece(start: Column, end: Column) -> Column:
        return F.substring("query", start + 1, F.greatest(end - start, F.lit(0)))

    i, j, shift, longer = (F.col(f"s.{n}") for n in ("i", "j", "shift", "longer"))
    key = F.xxhash64(
        "length",
        i,
        j,
        piece(F.lit(0), cut(i)),
        piece(cut(i + 1) + shift, cut(j) + shift),
        piece(cut(j + 1) + longer, F.char_length("query")),
    )
    return rows.select(key.alias("key"), *queries.columns)


def query_corrections(clicks: DataFrame) -> DataFrame:
    """For each query that is spelt almost like a more clicked one: ``query, clicks, correction, correction_clicks, edits``.

    ``clicks`` has one row per click with its ``query``.  A correction has more clicks and differs by one edit for every
    three code points of the query, two at most; an edit inserts, deletes or replaces a code point.  The one with the most clicks
    wins, then the nearest, then the smallest.  Null queries are ignored, and queries are compared exactly as written.

    Queries meet through keys of the text that edits leave alone, so not all are compared with all, and only pairs that
    meet are measured.
    """
    counts = clicks.where("query is not null").groupBy("query").agg(F.count("*").alias("clicks"))
    known = saved(counts.withColumn("id", F.monotonically_increasing_id()), "queries")
    # A correction needs more clicks than another query, so two at least.
    wrong = block_keys(known, own=True).select("key", "id", "clicks")
    right = block_keys(known.where("clicks > 1"), own=False).select("key", F.col("id").alias("right_id"), F.col("clicks").alias("correction_clicks"))
    met = wrong.join(sorted_side(right), "key").where("correction_clicks > clicks").select("id", "right_id").distinct()
    texts = known.select(F.col("id").alias("right_id"), F.col("query").alias("correction"), F.col("clicks").alias("correction_clicks"))
    pairs = met.join(sorted_side(known), "id").join(sorted_side(texts), "right_id")
    near = pairs.withColumn("edits", F.levenshtein("query", "correction", MOST_EDITS)).where(
        (F.col("edits") > 0) & (F.col("edits") <= allowed_edits(F.char_length("query")))
    )
    best = F.min(F.struct((-F.col("correction_clicks")).alias("fewest"), "edits", "correction")).alias("best")
    return near.groupBy("query", "clicks").agg(best).select(
        "query", "clicks", "best.correction", (-F.col("best.fewest")).alias("correction_clicks"), "best.edits"
    )
