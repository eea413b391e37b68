"""URL verdicts: explicit rules first, then trust that flows along links between hosts.

Hosts whose pages the rules mostly allow are trusted seeds, hosts whose pages
they mostly block are blocked seeds.  Trust follows links forwards from the
trusted seeds (personalised PageRank).  Distrust follows them backwards from the
blocked ones, as a host that links to bad hosts is suspect, by the share of its links
that lead there.  Every seed sends out the same amount, however many there are.  A
host that gets more distrust than trust has its remaining pages blocked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.shared import written

#: Action, host and start of the path.  A rule also fits all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
#: Scores are final when no host's changes by more than this share of the average host's.
TOLERANCE = 1e-6
#: Distrust counts so many times as much as trust.
CAUTION = 1.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its name and action, else null."""
    chosen = F.lit(None).cast("struct<rule: string, action: string>")
    for action, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(action).alias("action"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the share of the source's links.

    Links without a host stay on their own and are left out.  Links are counted
    before they are shuffled, so a host with very many pages is no burden.
    """
    urls = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), 1)
    found = pages.select("host", F.explode(F.array_distinct(urls)).alias("url"))
    absolute = F.when(F.startswith("url", F.lit("//")), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    links = found.select(F.col("host").alias("source"), host_and_path(absolute)[0].alias("target"))
    links = links.where("source != target and source != '' and target != ''").groupBy("source", "target").count()
    totals = links.groupBy("source").agg(F.sum("count").alias("total"))
    return links.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``score`` of each host reached from the seeds (``host``, ``seed``: shares that sum to 1).

    A host passes on the ``share`` of its score along each link.  Scores shrink as hosts
    are added, and so does the change that still counts.
    Each step is written, so a lost executor costs one step at most.
    """
    hosts = links.select(F.explode(F.array("source", "target")).alias("host")).union(seeds.select("host"))
    tolerance = TOLERANCE / max(hosts.distinct().count(), 1)
    scores = seeds.select("host", F.col("seed").alias("score"))
    # All changes of a step add up to 2 * DAMPING**step at most, so the last step is always within the tolerance.
    for _ in range(math.ceil(math.log(tolerance / 2, DAMPING)) + 1):
        passed = scores.join(links, scores["host"] == links["source"]).select(
            F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score")
        )
        start = seeds.select("host", ((1 - DAMPING) * F.col("seed")).alias("score"))
        now = passed.union(start).groupBy("host").agg(F.sum("score").alias("score"))
        old = scores.select("host", F.col("score").alias("old"))
        now = written(now.join(old, "host", "left").withColumn("old", F.coalesce("old", F.lit(0.0))), "trust")
        change = now.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        scores = now.select("host", "score")
        if change is None or change <= tolerance:
            break
    return scores


def host_verdicts(pages: DataFrame) -> DataFrame:
    """Trust, distrust and ``blocked`` of every host that has any.

    ``pages`` has ``host``, ``html`` and the ``action`` of its rule, if any.
    """
    links = written(host_links(pages), "links")
    totals = pages.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("action") == "allow").alias("allow"), F.count_if(F.col("action") == "block").alias("block")
    )
    totals = written(totals, "hosts")
    # Read backwards, a link carries its share of the linking host's links, so a host is as bad as what it links to.
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    scores = []
    for action, name, edges in (("allow", "trust", links), ("block", "distrust", backwards)):
        chosen = totals.where(F.col(action) * 2 > F.col("pages"))
        n = chosen.count()
        seeds = chosen.select("host", F.lit(1.0 / max(n, 1)).alias("seed"))
        scores.append(propagate(seeds, edges).select("host", (n * F.col("score")).alias(name)))
    both = reduce(lambda a, b: a.join(b, "host", "full"), scores).na.fill(0.0)
    return both.withColumn("blocked", CAUTION * F.col("distrust") > F.col("trust"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page.

    Pages without a host, and hosts that neither trust nor distrust reaches,
    are allowed.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html").cast("string"))
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    found = found.select("page_id", "host", "path", "found.rule", "found.action", "html")
    hosts = host_verdicts(found).select("host", "trust", "distrust", "blocked")
    by_host = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return found.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", by_host).alias("verdict"), "trust", "distrust"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of all pages."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
