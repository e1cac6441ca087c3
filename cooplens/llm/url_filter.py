"""Judging pages by the host and path of their url, and by who links to whom.

Rules settle the hosts they name.  Trust and distrust spread from those to
the others over the link graph: trust flows from allowed hosts along their
links, since a good host links to good ones, and distrust flows from
blocked hosts against the links, since who links to a bad host is suspect.
Both are personalised PageRanks that restart at their seeds.  A host whose
distrust clearly outweighs its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.llm.frames import saved, sized

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules as (verdict, host, start of the path).
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
#: A host is blocked when its distrust exceeds its trust by more than this: the
#: distrust of a host that has half of its pages blocked and no links.
MARGIN = 0.5 * (1 - DAMPING)
#: Most that a host's trust or distrust may lack when the passes end.
TOLERANCE = MARGIN / 100
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for NULL and for a url without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for :func:`url_host`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("name"), F.lit(verdict).alias("verdict")))
            for verdict, name, start in longest]
    return F.coalesce(*fits, F.lit(None).cast("struct<name:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links``: how often pages of a host link to another host."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.select(url_host("url").alias("source"), targets.alias("url"))
    return (links.select("source", url_host("url").alias("target"))
            .where("source <> target AND source <> '' AND target <> ''")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE,
           damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: ``kind``, ``host`` and ``rank``.

    ``edges`` (``kind``, ``source``, ``target``, ``links``) may hold several graphs
    by ``kind``; ``seeds`` (``kind``, ``host``, ``rank``) is where each restarts.

    Every pass moves on what the last one brought, and is saved to the shared
    checkpoint folder.  Passes end when all that is still to come, even if it
    went to a single host, is at most ``tolerance``.
    """
    totals = edges.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    shares = saved(edges.join(totals, ["kind", "source"])
                   .select("kind", "source", "target", (F.col("links") / F.col("all")).alias("share")))
    restart = seeds.select("kind", "host", (F.col("rank") * F.lit(1 - damping)).alias("rank"))
    if shares.isEmpty():
        return restart
    ranks = saved(restart.withColumn("new", F.col("rank")))
    while True:
        news = ranks.groupBy("kind").agg(F.sum("new").alias("new")).agg(F.max("new")).first()[0] or 0.0
        if news * damping / (1 - damping) <= tolerance:
            return ranks.select("kind", "host", "rank")
        moved = (ranks.where("new > 0").withColumnRenamed("host", "source").join(shares, ["kind", "source"])
                 .select("kind", F.col("target").alias("host"),
                         (F.col("new") * F.col("share") * damping).alias("new")))
        ranks = saved(ranks.select("kind", "host", "rank", F.lit(0.0).alias("new"))
                      .unionByName(moved.select("kind", "host", F.col("new").alias("rank"), "new"))
                      .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("new").alias("new")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                margin: float = MARGIN) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of each page.

    The verdict is that of the longest fitting rule.  Without one, a page is
    blocked if its host's distrust exceeds its trust by more than ``margin``.

    - A seed's weight is the share of its pages that rules allow, or block.
    - A host that no seed reaches has trust and distrust 0 and is allowed; so
      are pages without a host.
    - Repeated rows are judged alike.  Other columns are ignored, and an empty
      table gives an empty result.
    """
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = saved(judged.where("host <> ''").groupBy("host").agg(
        (F.count_if(F.col("fit.verdict") == "allow") / F.count(F.lit(1))).alias("allowed"),
        (F.count_if(F.col("fit.verdict") == "block") / F.count(F.lit(1))).alias("blocked")))
    seeds = (hosts.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), "host", F.col("allowed").alias("rank")),
        F.struct(F.lit("distrust").alias("kind"), "host", F.col("blocked").alias("rank")))).alias("s"))
        .select("s.*").where("rank > 0"))
    links = host_links(pages)
    both = saved(links).select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), "source", "target", "links"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("source"),
                 F.col("source").alias("target"), "links"))).alias("e")).select("e.*")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    scores = saved(spread(both, seeds).groupBy(F.col("host").alias("of"))
                   .agg(of("trust").alias("trust"), of("distrust").alias("distrust")))
    score = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    learned = F.when(score("distrust") - score("trust") > margin, "block").otherwise("allow")
    return (judged.join(sized(scores), F.col("host") == F.col("of"), "left")
            .select("page_id", "host", "path", F.col("fit.name").alias("rule"),
                    F.coalesce("fit.verdict", learned).alias("verdict"),
                    score("trust").alias("trust"), score("distrust").alias("distrust")))
