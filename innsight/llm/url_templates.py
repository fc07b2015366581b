"""URL filter with one tree of path templates per host.

A path segment that is rare below its parent is an id of some kind and becomes a
wildcard; frequent ones stay. Branches of like shape whose labelled URLs are
allowed about equally often are merged. A template is rejected if the smoothed
share of its labelled URLs that are allowed is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Segments below this depth are one wildcard.
DEPTH = 3

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """The host in lower case; empty without a ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str = "url") -> Column:
    """The path without query and fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest of the rules (``host/path``) that fits a URL, else null.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        below = (F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))
        fits.append(F.when(below & F.startswith(F.col(path), F.lit(f"/{start}")), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _generalised(urls: DataFrame, min_share: float, min_urls: int) -> DataFrame:
    """Add each URL's ``template``, level by level: frequent segments as they are, ``*`` for others."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumn("segments", segments).withColumn("template", F.lit(""))
    for level in range(DEPTH):
        urls = urls.withColumn("segment", F.get("segments", F.lit(level)))
        children = urls.where("segment IS NOT NULL").groupBy("host", "template", "segment").count()
        parents = children.groupBy("host", "template").agg(F.sum("count").alias("all"))
        frequent = (
            children.join(parents, ["host", "template"])
            .where((F.col("count") >= min_urls) & (F.col("count") >= F.col("all") * min_share))
            .select("host", "template", "segment", F.lit(True).alias("frequent"))
        )
        step = F.when(F.col("frequent"), F.concat(F.lit("/"), "segment")).when(F.col("segment").isNotNull(), "/*").otherwise("")
        urls = urls.join(frequent, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("frequent")
    rest = F.when(F.size("segments") > DEPTH, F.lit("/**")).otherwise("")
    return urls.withColumn("template", F.concat("template", rest)).drop("segments", "segment")


def template_purity(urls: DataFrame, prior: float = 0.5, prior_urls: float = 2, deviations: float = 2) -> DataFrame:
    """``purity`` and ``branch`` of each (host, template), from the URLs whose ``allowed`` is not null.

    Templates of a host with the same shape are branches of one node. Those whose
    allowed share lies within ``deviations`` standard errors of the node's are
    merged into it. Unlabelled branches have nothing to compare and stay alone.
    """
    shape = F.regexp_replace("template", "/[^/]+", "/*")
    counts = urls.groupBy("host", "template").agg(F.count("allowed").alias("labelled"), F.count_if("allowed").alias("good")).withColumn("shape", shape)
    nodes = counts.groupBy("host", "shape").agg((F.sum("good") / F.nullif(F.sum("labelled"), F.lit(0))).alias("usual"))
    compared = counts.join(nodes, ["host", "shape"])
    error = F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("good") / F.greatest("labelled", F.lit(1)) - F.col("usual")) <= error * deviations)
    branches = compared.withColumn("branch", F.when(alike, F.col("shape")).otherwise(F.col("template"))).withColumn("merged", F.coalesce(alike, F.lit(False)))
    merged = branches.groupBy("host", "branch", "merged").agg(F.sum("labelled").alias("n"), F.sum("good").alias("k"))
    purity = (F.col("k") + prior * prior_urls) / (F.col("n") + prior_urls)
    return branches.join(merged, ["host", "branch", "merged"]).select("host", "template", "branch", purity.alias("purity"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], min_purity: float = 0.3, min_share: float = 0.05, min_urls: int = 3
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every row of (page_id, url).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The longest rule that
    fits decides, and its URLs are the labelled examples for the templates, which
    decide on all others. A template without labelled URLs has the prior purity
    and is allowed. A null URL has an empty host and path.
    """
    split = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    split = split.withColumn("rule", matching_rule(rules))
    known = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    urls = _generalised(split.withColumn("known", known).withColumn("allowed", F.col("known") == "allow"), min_share, min_urls)
    judged = urls.join(template_purity(urls), ["host", "template"])
    by_template = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("known", by_template).alias("verdict"), F.col("branch").alias("template"), "purity")
