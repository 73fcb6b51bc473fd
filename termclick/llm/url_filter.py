"""Allow and block decisions for web pages, from rules and from trust over the host graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termclick.operators.components import saved

# (verdict, host, path): a rule covers its host, all subdomains and every path that starts with its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a page, as ``rule, verdict``; null if none does."""
    found = None
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        covers = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(covers, rule) if found is None else found.when(covers, rule)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, share``: links between hosts, ``share`` being the part of the host's links that go there.

    Hosts link where their pages do.  A host and the host above it (without its first
    label) belong to one site and link to each other.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
    url = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    out = links.select(F.col("host").alias("src"), host_of(url).alias("dst"))
    up = pages.select("host").distinct().select(F.col("host").alias("src"), F.regexp_replace("host", r"^[^.]*\.", "").alias("dst"))
    up = up.where(F.col("dst").contains("."))
    counts = out.union(up).union(up.select("dst", "src")).where("src <> dst and src <> '' and dst <> ''")
    counts = counts.groupBy("src", "dst").agg(F.count("*").alias("n"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("all"))
    return counts.join(totals, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share"))


def _reversed(links: DataFrame) -> DataFrame:
    totals = links.groupBy("dst").agg(F.sum("share").alias("all"))
    return links.join(totals, "dst").select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), (F.col("share") / F.col("all")).alias("share")
    )


def personalised_rank(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``host, rank``: PageRank that restarts at the seeds (``host, weight``) only.

    Runs until every host that links lead to has a rank and all ranks together change by less than ``tolerance``.
    """
    total = seeds.agg(F.sum("weight").alias("total"))
    # One row: the sum of all weights.
    start = saved(seeds.join(F.broadcast(total)).select("host", (F.col("weight") / F.col("total")).alias("rank")), "seeds")
    rank, reached = start, -1
    while True:
        before = rank.select("host", F.col("rank").alias("before"))
        for _ in range(4):
            moved = links.join(rank, F.col("src") == F.col("host")).select(
                F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")
            )
            restart = start.select("host", F.col("rank") * (1 - damping))
            rank = moved.union(restart).groupBy("host").agg(F.sum("rank").alias("rank"))
        rank = saved(rank, "ranks")
        change = F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
        moved_by, hosts = rank.join(before, "host", "full").agg(F.sum(change), F.count("*")).first()
        if hosts == reached and (moved_by or 0.0) < tolerance or not hosts:
            return rank
        reached = hosts


def judged_urls(pages: DataFrame, rules=RULES, threshold: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    The longest fitting rule decides.  Where none fits, the host does: trust flows
    along links from hosts with allowed pages, distrust against links from hosts with
    blocked ones, and a host is blocked if its distrust exceeds ``threshold`` times its
    trust.  Hosts that neither reaches are allowed.

    A null URL or one without ``://`` has an empty host and path and is allowed.  Every row
    gets a verdict, repeated ones too.  Null ``html`` has no links.  Other columns are ignored.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    links = saved(host_links(parsed), "host-links")
    judged = parsed.drop("html").withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    seeds = saved(
        judged.where("found is not null").groupBy("host", "found.verdict").agg(F.count("*").cast("double").alias("weight")),
        "seed-hosts",
    )
    trust = personalised_rank(links, seeds.where("verdict = 'allow'").drop("verdict")).toDF("host", "trust")
    distrust = personalised_rank(_reversed(links), seeds.where("verdict = 'block'").drop("verdict")).toDF("host", "distrust")
    known = judged.join(trust, "host", "left").join(distrust, "host", "left").na.fill(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return known.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", own).alias("verdict"),
        "trust",
        "distrust",
    )


def pages_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Allow and block decisions for the stored ``pages``."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"))
