"""URL verdicts from rules and from the link graph.

Rules name a host and a path prefix and hold for the host's subdomains; the longest
fitting rule decides. Pages that no rule covers are judged by their host: trust spreads
along links from hosts with pages that the rules allow (a site that trusted sites link
to), distrust spreads against the links from hosts with pages they block (a site that
links to blocked sites). Both are personalised PageRank over the host graph. A host is
blocked if its distrust reaches ``threshold`` of an even share and exceeds its trust.

Links are counted per pair of hosts before anything is joined, so a host with many pages
is one node with at most as many edges as there are hosts. Everything is a DataFrame
expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
#: Hosts with more than this share of all pages are joined by broadcast; there are fewer
#: than 1,000 of them.
LARGE_HOST = 0.001
#: The host of an absolute or protocol-relative link.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for NULL and for text without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``urls(host, path)`` with ``rule`` and ``rule_verdict`` of the longest fitting rule,
    NULL where none fits. A list of rules is configuration, so they become one expression,
    the longest first."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.name)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def host_edges(pages: DataFrame) -> DataFrame:
    """``source, target, links`` for links between different hosts in ``pages(host, html)``."""
    links = pages.where(F.col("host") != "").select(
        F.col("host").alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"),
    )
    links = links.withColumn("target", F.translate("target", UPPER, LOWER)).where(F.col("source") != F.col("target"))
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3) -> DataFrame:
    """``kind, host, score``: personalised PageRank of each kind of seed.

    ``edges(kind, source, target, links)`` hold a graph for each kind, ``seeds(kind, host,
    share)`` where its walks start. A walk goes on with probability ``damping`` and ends at
    hosts without links. The scores are the sum of all walks' steps; those beyond the last
    round weigh less than ``tolerance`` together, which sets the number of rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    steps = edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all_links") * damping).alias("weight")
    )
    steps = steps.checkpoint()
    start = seeds.select("kind", "host", (F.col("share") * (1 - damping)).alias("score")).checkpoint()
    if steps.isEmpty():
        return start
    scores = start
    for i in range(math.ceil(math.log(tolerance) / math.log(damping))):
        moved = scores.join(steps, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("weight")).alias("score")
        )
        scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % 4 == 3:
            scores = scores.checkpoint()
    return scores.checkpoint()


def host_verdicts(hosts: DataFrame, edges: DataFrame, threshold: float = 0.1) -> DataFrame:
    """``host, trust, distrust, host_verdict`` for ``hosts(host, pages, allowed, blocked)``.

    Walks start at every host with allowed, or blocked, pages, as often as their share of
    its pages. A rule on one folder says little about the rest of a site, so what starts at
    a host counts in its own verdict only if the rules so judge more than half of its
    pages. Hosts that no seed reaches have no score and are allowed.
    """
    kinds = {"trust": "allowed", "distrust": "blocked"}
    judged = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(n).alias("n")) for k, n in kinds.items()]))
    seeds = hosts.select("host", "pages", judged.alias("judged")).where(F.col("judged.n") > 0)
    seeds = seeds.select("judged.kind", "host", (F.col("judged.n") / F.col("pages")).alias("part"))
    total = seeds.groupBy("kind").agg(F.sum("part").alias("total"))
    seeds = seeds.join(total, "kind").select("kind", "host", "part", (F.col("part") / F.col("total")).alias("share")).checkpoint()
    forward = edges.select(F.lit("trust").alias("kind"), "source", "target", "links")
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    scores = spread(forward.unionByName(backward), seeds)
    own = seeds.where(F.col("part") <= 0.5).select("kind", "host", (F.col("share") * (DAMPING - 1)).alias("score"))
    by_host = scores.unionByName(own).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in kinds]
    )
    even_share = F.lit(threshold / max(hosts.count(), 1))
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= even_share)
    return by_host.withColumn("host_verdict", F.when(bad, "block").otherwise("allow"))


def _with_verdicts(judged: DataFrame, hosts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``judged`` with ``known``, what ``verdicts`` say of its host. Pages of large hosts get
    it by broadcast and are spread evenly in the join that serves the others."""
    known = verdicts.select("host", F.struct("host_verdict", "trust", "distrust").alias("known")).checkpoint()
    pages = hosts.agg(F.sum("pages")).first()[0] or 0
    large = hosts.where(F.col("pages") > pages * LARGE_HOST).select("host")
    large = large.join(known, "host", "left").select("host", F.col("known").alias("large"), F.lit(True).alias("done"))
    # No host has a slash, so these keys meet nothing.
    spare = F.concat(F.lit("/"), F.xxhash64("page_id", "path").cast("string"))
    done = F.col("done").isNotNull() | (F.col("host") == "")
    keyed = judged.join(F.broadcast(large), "host", "left").withColumn("key", F.when(done, spare).otherwise(F.col("host")))
    found = keyed.join(known.withColumnRenamed("host", "key"), "key", "left")
    return found.withColumn("known", F.coalesce("large", "known"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``trust`` and ``distrust`` for
    every row of ``pages(page_id, url, html)``. URLs without a host are allowed."""
    ensure_checkpoint_dir(pages.sparkSession)
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = match_rules(urls, rules)
    hosts = judged.where(F.col("host") != "").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("rule_verdict") == "allow").alias("allowed"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked"),
    )
    edges = host_edges(pages.select(host_of(F.col("url")).alias("host"), "html")).checkpoint()
    hosts = hosts.checkpoint()
    return _with_verdicts(judged, hosts, host_verdicts(hosts, edges)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", "known.host_verdict", F.lit("allow")).alias("verdict"),
        "known.trust",
        "known.distrust",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus?"""
    return judge_pages(read_table(spark, data_dir, "pages"))
