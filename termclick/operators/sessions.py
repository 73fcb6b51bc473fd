"""What single users do in a click log whose lines name the user in a fourth field."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termclick.functions.clicks import click_time_of, host_of, is_valid_line, line_field
from termclick.operators.components import saved

PAUSE = "interval 30 minutes"


def user_clicks(lines: DataFrame) -> DataFrame:
    """``host, user, query, click_time`` of the valid lines that have a click time and a user."""
    clicks = lines.where(is_valid_line("line")).select(
        host_of(line_field("line", 1)).alias("host"),
        line_field("line", 3).alias("user"),
        line_field("line", 0).alias("query"),
        click_time_of(line_field("line", 2)).alias("click_time"),
    )
    return clicks.where("click_time is not null and user <> ''")


def click_sessions(clicks: DataFrame) -> DataFrame:
    """Sessions per host and user: clicks less than 30 minutes apart from one to the next.

    Returns ``host, user, session_start, session_end, clicks``.  Clicks at one time are counted before
    the sort, so repeated rows do not lengthen a user's list.
    """
    times = clicks.groupBy("host", "user", "click_time").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("host", "user").orderBy("click_time")
    new = F.col("click_time") >= F.lag("click_time").over(own) + F.expr(PAUSE)
    numbered = times.withColumn("new", F.coalesce(new, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("new").over(own)
    )
    return (
        numbered.groupBy("host", "user", "session")
        .agg(F.min("click_time").alias("session_start"), F.max("click_time").alias("session_end"), F.sum("n").alias("clicks"))
        .drop("session")
    )


def clicks_in_order(clicks: DataFrame) -> DataFrame:
    """Each user's distinct clicks by time, then query: ``user, day, click_time, query, before``.

    ``before`` is the click before, as ``click_time, query``, null for a user's first.  Clicks are sorted within a user's
    days, and only the last click of each day is carried over, so a very busy user is dealt over many tasks.
    """
    rows = clicks.select("user", "click_time", "query").distinct().withColumn("day", F.to_date("click_time"))
    click = F.struct("click_time", "query")
    daily = Window.partitionBy("user", "day").orderBy("click_time", "query")
    last = rows.groupBy("user", "day").agg(F.max(click).alias("last"))
    carried = last.select("user", "day", F.lag("last").over(Window.partitionBy("user").orderBy("day")).alias("carried"))
    ordered = rows.withColumn("before", F.lag(click).over(daily)).join(carried, ["user", "day"])
    return ordered.select("user", "day", "click_time", "query", F.coalesce("before", "carried").alias("before"))


def query_reformulations(clicks: DataFrame) -> DataFrame:
    """How often users click on a result of another query within 30 minutes: ``query, next_query, steps, users``.

    A user's clicks are ordered by time, then by query; repeated rows count once.
    """
    soon = F.col("click_time") < F.col("before.click_time") + F.expr(PAUSE)
    steps = clicks_in_order(clicks).where(soon).select("user", F.col("before.query").alias("query"), F.col("query").alias("next_query"))
    # By user first, so that a common step is counted in parts.
    by_user = steps.where("query <> next_query").groupBy("query", "next_query", "user").agg(F.count("*").alias("n"))
    return by_user.groupBy("query", "next_query").agg(F.sum("n").alias("steps"), F.count("*").alias("users"))


def visits(clicks: DataFrame) -> DataFrame:
    """What users search for in one go, over all hosts: ``user, start, queries``.

    A visit ends where the next click is 30 minutes or more away.  ``queries`` are in order, and neighbouring equal ones are one.
    """
    ordered = clicks_in_order(clicks)
    first = F.col("before").isNull() | (F.col("click_time") >= F.col("before.click_time") + F.expr(PAUSE))
    daily = Window.partitionBy("user", "day").orderBy("click_time", "query")
    begun = ordered.withColumn("start", F.max(F.when(first, F.col("click_time"))).over(daily))
    # A visit that runs past midnight began on an earlier day.
    days = begun.groupBy("user", "day").agg(F.max("start").alias("start"))
    earlier = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user", "day", F.max("start").over(earlier).alias("carried"))
    known = begun.join(carried, ["user", "day"]).withColumn("start", F.coalesce("start", "carried"))
    changed = known.where(first | (F.col("query") != F.col("before.query")))
    queries = F.transform(F.array_sort(F.collect_list(F.struct("click_time", "query"))), lambda c: c["query"])
    return changed.groupBy("user", "start").agg(queries.alias("queries"))


def frequent_query_sequences(clicks: DataFrame, least: int = 3, one_in: int = 5000) -> DataFrame:
    """Sequences of two or more queries that many visits go through in that order: ``queries, visits``.

    Other queries may stand between.  A sequence needs ``least`` visits and one in ``one_in`` of all visits, which also
    bounds how many queries can be frequent.  Each visit counts once for a sequence.
    """
    found = saved(visits(clicks).where("size(queries) > 0").select("queries"), "visits")
    total = found.count()
    if not total:
        return found.select("queries", F.lit(0).cast("bigint").alias("visits"))
    needed = max(least, -(-total // one_in))
    if needed > total:
        return found.limit(0).select("queries", F.lit(0).cast("bigint").alias("visits"))
    sequences = found.select(F.transform("queries", lambda q: F.array(q)).alias("sequence"))
    # The share is half a visit lower, as it is rounded up to whole visits again.
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=2**31 - 1)
    patterns = miner.findFrequentSequentialPatterns(sequences).where("size(sequence) > 1")
    return patterns.select(F.flatten("sequence").alias("queries"), F.col("freq").alias("visits"))
