"""Judge urls by rules, and by how trust and distrust reach their hosts through links.

Hosts link where a page of one refers to the other, and each host links with its
parent domain in both directions. From the pages that rules allow, trust
follows the links; from those that rules block, distrust follows them backwards, to
hosts that lead there. Both are personalised PageRanks. Each is
set against the rank that the same walk gives a host when it starts from all pages, so a
host's share of distrust says how much of its standing comes from blocked pages. Each host has to
pass two thresholds: distrust is a good part of its standing, and well above its trust.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import unused_name
from stratus.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_PATTERN = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
RANKS = ("trust", "reach", "distrust", "lead")  # with links from allowed and from all pages, against links from blocked and from all


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with the rule's; ``text`` is host and path."""

    text: str
    verdict: str

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return self.text[len(self.host):]


def url_host(url: Column) -> Column:
    """Lower-case host; empty if the url is null or has no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to a query or fragment; empty if the url is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of the ``rule`` that fits and its ``verdict``; null if none does. The longest text wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html: str) -> DataFrame:
    """(source, target, n) between different hosts: pages of ``host`` that link to it, and once for each parent domain."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK_PATTERN)))).alias("target"))
    linked = linked.select("source", F.translate("target", UPPER, LOWER).alias("target"))
    hosts = pages.select("host").distinct()
    # each name above a host's own, down to two labels
    labels = F.split("host", r"\.")
    above = hosts.select(F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size(labels) - 2, F.lit(0))),
                                               lambda i: F.struct(F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("low"), F.array_join(F.slice(labels, i + 2, F.size(labels)), ".").alias("high")))).alias("x"))
    above = above.where("x.low != x.high and size(split(x.high, '[.]')) >= 2").select("x.low", "x.high").distinct()
    both = above.select(F.col("low").alias("source"), F.col("high").alias("target")).unionAll(above.select("high", "low"))
    return linked.unionAll(both).where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def host_ranks(links: DataFrame, seeds: DataFrame, follow: float = 0.7, tolerance: float = 0.01) -> DataFrame:
    """(host, trust, reach, distrust, lead): ranks that start at the ``allowed``, all, ``blocked`` and all ``pages`` of each host.

    The first two follow links, the others follow them backwards. As a walk
    goes on with probability ``follow``, the number of steps makes what is left
    less than ``tolerance``.
    """
    def share(end: str) -> Column:
        return F.col("n") / F.col(f"n_{end}")

    out = links.groupBy("source").agg(F.sum("n").alias("n_source"))
    into = links.groupBy("target").agg(F.sum("n").alias("n_target"))
    links = links.join(out, "source").join(into, "target")
    steps = cut_lineage(links.select(F.col("source").alias("host"), F.col("target").alias("to"), share("source").alias("ahead"), F.lit(0.0).alias("back"))
                        .unionAll(links.select("target", "source", F.lit(0.0), share("target"))))
    start = cut_lineage(seeds.select("host", *[(F.col(c) * (1 - follow)).cast("double").alias(r) for r, c in zip(RANKS, ("allowed", "pages", "blocked", "pages"))]))
    ranks = start
    for i in range(math.ceil(math.log(tolerance) / math.log(follow))):
        moved = steps.join(ranks, "host").select(F.col("to").alias("host"), *[
            (F.col(r) * F.col("ahead" if r in RANKS[:2] else "back") * follow).alias(r) for r in RANKS])
        ranks = start.unionAll(moved).groupBy("host").agg(*[F.sum(r).alias(r) for r in RANKS])
        if i % 3 == 2:
            ranks = cut_lineage(ranks)
    return ranks


def distrusted(trust: Column, distrust: Column, most_distrust: float = 0.7, margin: float = 2.0) -> Column:
    """Whether a host's distrust is above ``most_distrust`` and above ``margin`` times its trust.

    Both are relative to the average host. With the rules of half the pages hidden, these values blocked a good
    part of the hosts that the hidden rules block, and none that they allow.
    """
    return F.coalesce((distrust > most_distrust) & (distrust > margin * F.coalesce(trust, F.lit(0.0))), F.lit(False))


def host_shares(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust): each rank as a share of what the same walk gives the host from all pages, 1 being the average."""
    ranks = cut_lineage(host_ranks(links, seeds))
    total = ranks.agg(*[F.sum(r).alias(r) for r in RANKS]).first()

    def relative(rank: str, whole: str) -> Column:
        return F.try_divide(F.col(rank) * (total[whole] or 0.0), F.col(whole) * (total[rank] or 0.0)).alias(rank)

    return ranks.select("host", relative("trust", "reach"), relative("distrust", "lead"))


def judge_pages(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", most_distrust: float = 0.7, margin: float = 2.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``distrust`` to all pages, replacing columns with these names.

    A rule's verdict stands. Without one, a page is blocked if its host is :func:`distrusted`. A
    page whose url is null or has no host is allowed.
    """
    fit, of_host, trust, distrust = (unused_name(pages, c) for c in ("fit", "of_host", "trust_share", "distrust_share"))
    links = pages.select(url_host(F.col(url)).alias("host"), F.col(html).alias("html"))
    named = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    ruled = named.withColumn(fit, longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col(fit)["verdict"]
    seeds = ruled.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("blocked")).where("host != ''")
    shares = host_shares(host_links(links, "html"), seeds).toDF(of_host, trust, distrust)
    judged = ruled.join(shares, F.col("host") == F.col(of_host), "left")
    bad = distrusted(F.col(trust), F.col(distrust), most_distrust, margin)
    return (judged.withColumns({"rule": F.col(fit)["rule"], "verdict": F.coalesce(verdict, F.when(bad, "block").otherwise("allow")),
                                "distrust": F.coalesce(distrust, F.lit(0.0))}).drop(fit, of_host, trust, distrust))
