"""Judging pages by rules on their address, and by links where no rule fits.

Trust starts at hosts whose pages the rules allow and follows the links between hosts; distrust
starts at hosts whose pages they block and follows links backwards, to the hosts that link there.
Both are personalised PageRanks: each step passes on the share DAMPING of a host's score, so after
STEPS steps all but a thousandth of the score has settled. A host is blocked if distrust makes up
most of what reached it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import saved

DAMPING = 0.5
STEPS = 10
BLOCKED_SHARE = 0.75


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Second-level domains of countries that are open for registration.
REGISTRY = r"^(ac|co|com|edu|go|gob|gov|gv|ltd|ne|net|nom|or|org|plc|sch)\.[a-z]{2}$"
_ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What lies between the first :// and the next / ? or #, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _fitting(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add rule and ruled, the text and verdict of the longest rule that fits host and path.

    Rules are looked up once for each host under every domain it belongs to.
    """
    names = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    known = pages.select("host").distinct().select("host", F.explode(domains).alias("domain")).join(rules, "domain")
    known = known.groupBy(F.col("host").alias("_host")).agg(F.collect_set(F.struct("size", "rule", "ruled", "start")).alias("_rules"))
    known = saved(known, "rules")  # Spark can then split the pages of a large host when it joins them.
    fit = F.array_max(F.filter("_rules", lambda rule: F.startswith("path", rule["start"])))
    joined = pages.join(known, F.col("host") == F.col("_host"), "left").withColumn("_fit", fit)
    return joined.withColumns({"rule": F.col("_fit.rule"), "ruled": F.col("_fit.ruled")}).drop("_host", "_rules", "_fit")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target.

    pages: host, html. Reads the absolute addresses in href attributes. A subdomain and the domain
    above it count as linked both ways, since the owner of one controls the other. Domains like co.uk,
    under which anyone can register a name, have no owner in this sense.
    """
    found = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    linked = pages.select(F.col("host").alias("source"), F.explode(found).alias("target"))
    linked = linked.withColumn("target", F.translate("target", string.ascii_uppercase, string.ascii_lowercase)).distinct()
    above = pages.select("host").distinct().select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("parent"))
    above = above.where((F.col("parent") != "") & ~F.rlike("parent", F.lit(REGISTRY)))
    both = linked.union(above).union(above.select("parent", "host"))
    return both.where("source <> target and source <> '' and target <> ''").distinct()


def _spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank: host, score. seeds: host, score; links: source, target."""
    degree = links.groupBy("source").agg(F.count("*").alias("degree"))
    links = saved(links.join(degree, "source").select("source", "target", (DAMPING / F.col("degree")).alias("share")), "shares")
    start = seeds.select("host", F.col("score") * (1 - DAMPING))
    start = scores = saved(start.toDF("host", "score"), "seeds")
    for step in range(1, STEPS + 1):
        passed = scores.join(links, F.col("host") == F.col("source")).select(F.col("target").alias("host"), F.col("score") * F.col("share"))
        scores = start.union(passed).groupBy("host").agg(F.sum("score").alias("score"))
        scores = saved(scores, "scores") if step % 5 == 0 else scores
    return scores


def host_trust(links: DataFrame, trusted: DataFrame, blocked: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    links: source, target, without repeats; trusted, blocked: host, score, one row for each host.
    Returns host, trust, distrust; a host that only one of them reaches has 0 for the other.
    """
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    trust = _spread(trusted, links).withColumnRenamed("score", "trust")
    distrust = _spread(blocked, back).withColumnRenamed("score", "distrust")
    return trust.join(distrust, "host", "full").na.fill(0.0, ["trust", "distrust"])


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allow or block every page.

    pages: url, html and other columns. Adds host, path, rule (host and path of the longest rule
    that fits, else null), trust and distrust of the host, and verdict: that of the rule, else
    ``block`` where distrust is at least BLOCKED_SHARE of the host's scores. A host that no score
    reaches is allowed, and so is a page without an address. html is not returned. A null html
    has no links. Repeated pages count as often as they occur. Columns of the added names are
    replaced.
    """
    pages = pages.drop("host", "path", "rule", "ruled", "trust", "distrust", "verdict")
    spark = pages.sparkSession
    table = _table(spark, rules)
    judged = _fitting(pages.withColumns({"host": host_of("url"), "path": path_of("url")}), table)
    hosts = judged.drop("html")
    counts = saved(hosts.groupBy("host").agg(*(F.sum((F.col("ruled").eqNullSafe(x)).cast("double")).alias(x) for x in ("allow", "block"))), "counts")
    seeds = (counts.where(F.col(x) > 0).select("host", F.col(x).alias("score")) for x in ("allow", "block"))
    links = saved(host_links(pages.select(host_of("url").alias("host"), "html")), "links")
    scores = saved(host_trust(links, *seeds).withColumnRenamed("host", "_host"), "scores")
    out = hosts.join(scores, F.col("host") == F.col("_host"), "left").na.fill(0.0, ["trust", "distrust"]).drop("_host")
    bad = (F.col("distrust") > 0) & (F.col("distrust") >= BLOCKED_SHARE * (F.col("trust") + F.col("distrust")))
    return out.withColumn("verdict", F.coalesce("ruled", F.when(bad, "block").otherwise("allow"))).drop("ruled")


def _table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    rows = [(rule.host, len(rule.host + rule.path), rule.host + rule.path, rule.verdict, rule.path) for rule in rules]
    return spark.createDataFrame(rows, "domain string, size int, rule string, ruled string, start string")
