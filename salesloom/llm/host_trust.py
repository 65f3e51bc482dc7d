"""Verdicts on urls: hand-written rules first, then trust and distrust passed along links between hosts.

Urls that a rule allows make their host a source of trust, which flows along
its links. Urls that a rule blocks make their host a source of distrust, which
flows against the links: who links to a blocked host is suspect. Both are
personalised PageRank sums over weighted links between hosts.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.session import materialize, release

#: Share of a host's score that its links pass on in each step.
DAMPING = 0.85
#: Stop once this share of all that started is still on its way.
LEFT_OVER = 1e-3

_LINKS = r"(?i)\shref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty if it is NULL or has no ``://``."""
    parts = [F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    host, path = [F.coalesce(p, F.lit("")) for p in parts]
    return lower_ascii(host), path


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or NULL.

    A rule is a host with the start of a path, such as ``example.org/shop/``.
    It fits that host and its subdomains. Of rules equally long, the first by
    text wins.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source``, ``target`` and ``links``: how often pages of one host link to another."""
    source = host_and_path(F.col(url_col))[0].alias("source")
    found = pages.select(source, F.explode(F.regexp_extract_all(html_col, F.lit(_LINKS), 1)).alias("target"))
    between = found.select("source", lower_ascii(F.col("target")).alias("target")).where("source <> '' and source <> target")
    return between.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, left_over: float = LEFT_OVER) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that seeds reach.

    ``seeds`` has ``host``, ``kind`` (``trust`` or ``distrust``) and
    ``weight``; ``links`` has ``source``, ``target`` and ``links``. Each step
    passes on only what the last one brought, so its cost follows the hosts
    just reached, and what is on its way shrinks by ``damping`` or more.
    """
    ways = []
    for kind, start, end in (("trust", "source", "target"), ("distrust", "target", "source")):
        total = links.groupBy(start).agg(F.sum("links").alias("_all"))
        share = (F.col("links") / F.col("_all")).alias("share")
        ways.append(links.join(total, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to"), share))
    ways = materialize(ways[0].unionByName(ways[1]), "host-links")
    moving = materialize(seeds.select("kind", "host", F.col("weight").cast("double").alias("weight")), "host-trust")
    steps, started = [moving], moving.agg(F.sum("weight")).first()[0] or 0.0
    while True:
        passed = moving.join(ways, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
        moving = materialize(passed.agg((F.sum(F.col("weight") * F.col("share")) * damping).alias("weight")), "host-trust")
        steps.append(moving)
        if (moving.agg(F.sum("weight")).first()[0] or 0.0) <= left_over * started:
            break
    every = steps[0]
    for step in steps[1:]:
        every = every.unionByName(step)
    sums = [F.sum(F.when(F.col("kind") == k, F.col("weight")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]
    scores = materialize(every.groupBy("host").agg(*sums), "host-scores")
    for copy in (ways, *steps):
        release(copy)
    return scores


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    most_distrust: float = 0.5,
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every row.

    ``rules`` maps rules to ``allow`` or ``block``. A url that no rule fits is
    blocked if more than ``most_distrust`` of its host's score is distrust;
    a host that neither reaches is allowed. Rows with a NULL or broken url
    have an empty host and path and are allowed. Repeated rows appear once
    each and count once each as seeds and links.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    ruled = ruled.withColumn("verdict", verdict)
    kind = F.when(F.col("verdict") == "block", "distrust").otherwise("trust").alias("kind")
    seeds = ruled.where(F.col("verdict").isNotNull()).groupBy("host", kind).agg(F.count(F.lit(1)).alias("weight"))
    scores = spread(seeds, host_links(pages, url_col, html_col))
    suspect = F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))
    learnt = F.when(suspect, "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        id_col,
        "host",
        "path",
        "rule",
        F.coalesce("verdict", learnt).alias("verdict"),
        *[F.coalesce(F.col(k), F.lit(0.0)).alias(k) for k in ("trust", "distrust")],
    )
