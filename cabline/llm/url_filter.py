"""Allows or blocks pages by URL: given rules first, then learned path templates.

A rule names a host and the beginning of a path.  It covers the host and all
its subdomains; of several rules that fit, the longest wins.

Pages without a rule are judged by a tree of path templates.  Per host, the
path is followed segment by segment.  A segment stays as it is only where its
share of blocked pages differs significantly from that of its siblings.  All
others, variable ids above all, are statistically alike and merge into a
wildcard.  Where no branch can differ any more, only wildcards
follow.

Only pages with a rule are labels.  A template's purity is the blocked share of
its labels, smoothed towards the share of blocked pages in its host and in all
pages.  Templates that are mostly blocked reject their other pages too; without
a blocked label, a template rejects nothing.

A URL that is null or has no "://" has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabline.llm.frames import materialize
from cabline.session import bounded_broadcast

# Standard deviations between the blocked shares of a segment and its siblings.
DIFFERENT = 3.0
# Pages' worth of weight of a host's share in a template's, and of the corpus's
# in a host's.
SMOOTHING = 5.0


class Rule(NamedTuple):
    """A verdict for all URLs of a host and its subdomains under a path."""

    verdict: str
    host: str
    path: str


def parse_rules(lines: Sequence[str]) -> list[Rule]:
    """Reads rules like ``block example.com/en/``."""
    rules = []
    for line in lines:
        verdict, place = line.split()
        host, slash, path = place.partition("/")
        rules.append(Rule(verdict, host, slash + path))
    return rules


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
        F.lit(r.verdict).alias("verdict"))) for r in rules]
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(nothing, *fits))


def path_templates(urls: DataFrame) -> tuple[DataFrame, list[DataFrame | None]]:
    """Learns the template tree of (host, path, blocked) rows; without a label,
    blocked is null.

    Returns (host, template, pages, labels, blocked) and, per level, the segments
    that keep their own branch: (host, template, segment), or None without any.
    """
    level = materialize(urls.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labels"), F.count_if("blocked").alias("blocked"))
        .withColumn("template", F.lit("")), "paths")
    kept = []
    for depth in count(1):
        deeper = level.withColumn("segment", segment(depth)).where("segment is not null")
        # Only a parent with blocked and other pages can have branches that differ,
        # and n pages differ by at most sqrt(n) standard deviations.
        mixed = materialize(
            deeper.groupBy("host", "template").agg(F.sum("pages").alias("all_n"), F.sum("blocked").alias("all_x"))
            .where((F.col("all_x") > 0) & (F.col("all_x") < F.col("all_n")) & (F.col("all_n") > DIFFERENT**2)), "parents")
        if mixed.isEmpty():
            break
        branches = (deeper.join(bounded_broadcast(mixed), ["host", "template"])
                    .groupBy("host", "template", "segment", "all_n", "all_x")
                    .agg(F.sum("pages").alias("n"), F.sum("blocked").alias("x")))
        others = F.nullif(F.col("all_n") - F.col("n"), F.lit(0))
        pooled = F.col("all_x") / F.col("all_n")
        gap = F.abs(F.col("x") / F.col("n") - (F.col("all_x") - F.col("x")) / others)
        spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / others))
        own = materialize(branches.where(gap > DIFFERENT * spread).select("host", "template", "segment"), "branches")
        kept.append(None if own.isEmpty() else own)
        level = follow(level, kept[-1], depth)
    return below(level, len(kept)).groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "labels", "blocked")]), kept


def segment(depth: int) -> Column:
    """The path's segment at a depth, or null below its end."""
    return F.get(F.split("path", "/"), F.lit(depth))


def follow(rows: DataFrame, own: DataFrame | None, depth: int) -> DataFrame:
    """Extends each row's template by its segment, or by a wildcard."""
    if own is None:
        return rows.withColumn("template", F.concat("template", F.when(segment(depth).isNull(), "").otherwise("/*")))
    branch = bounded_broadcast(own.withColumn("kept", F.lit(True)))
    step = (F.when(F.col("segment").isNull(), "").when(F.col("kept"), F.concat(F.lit("/"), "segment"))
            .otherwise("/*"))
    return (rows.withColumn("segment", segment(depth)).join(branch, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("segment", "kept"))


def below(rows: DataFrame, depth: int) -> DataFrame:
    """Extends each row's template by a wildcard for every segment below ``depth``."""
    n = F.greatest(F.size(F.split("path", "/")) - 1 - depth, F.lit(0))
    return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), n)))


def rejected_templates(templates: DataFrame, least: float) -> DataFrame:
    """Templates whose smoothed purity, the blocked share of labels, is at least ``least``."""
    hosts = templates.groupBy("host").agg(F.sum("pages").alias("host_pages"), F.sum("blocked").alias("host_blocked"))
    total = templates.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("pages")), F.lit(0.0))).first()[0]
    host_share = (F.col("host_blocked") + SMOOTHING * total) / (F.col("host_pages") + SMOOTHING)
    purity = (F.col("blocked") + SMOOTHING * host_share) / (F.col("labels") + SMOOTHING)
    return templates.where("blocked > 0").join(hosts, "host").where(purity >= least).select("host", "template")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], least_blocked: float = 0.5,
                url_col: str = "url") -> DataFrame:
    """Adds host, path, rule, verdict (allow or block) and template to each page.

    Columns of these names in ``pages`` are replaced.
    """
    keep = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "template")]
    placed = (pages.select(F.struct(*pages.columns).alias("page"), host_of(F.col(url_col)).alias("host"),
                           path_of(F.col(url_col)).alias("path"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    templates, kept = path_templates(placed.select("host", "path", (F.col("fit.verdict") == "block").alias("blocked")))
    rejected = materialize(rejected_templates(templates, least_blocked), "rejected")
    rows = placed.withColumn("template", F.lit(""))
    for depth, own in enumerate(kept, 1):
        rows = follow(rows, own, depth)
    judged = below(rows, len(kept)).join(bounded_broadcast(rejected.withColumn("rejected", F.lit(True))), ["host", "template"], "left")
    return judged.select(*[F.col("page").getField(c).alias(c) for c in keep], "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("rejected"), "block"), F.lit("allow")).alias("verdict"),
                         "template")
