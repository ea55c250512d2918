"""Host and path rules for URLs, found by hashed expressions.

Each URL is expanded into the expressions a rule could have named: suffixes of
its host at label boundaries, each with prefixes of its path.  Expressions and
rules meet in an equi-join on a short prefix of their digest, which keeps the
join key small; the full digest then confirms the match, and the longest
matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that the join compares first.
PREFIX = 8


def url_host(url: Column) -> Column:
    """Host after the first ``://``, ``A``-``Z`` lower-cased; empty without ``://`` or URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty without ``://`` or URL."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Each distinct URL that a rule fits, with its ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).  A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's.  The rule with the most characters wins; among equals the one with
    the longer host, then ``block``.  Rules with a NULL never fit; URLs that no
    rule fits are absent."""
    named = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"), "verdict")
    sizes = named.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("path_length"))).first()
    if not sizes[0]:
        return pages.select(F.col(url).alias("url"), F.lit("").alias("rule"), F.lit(default).alias("verdict")).limit(0)

    digest = F.sha2(F.col("rule").cast("binary"), 256)
    listed = named.distinct().select("*", digest.alias("digest"), F.substring(digest, 1, PREFIX).alias("prefix"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.filter(F.array(*map(F.lit, sizes[0])), lambda n: n <= F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, sizes[1])), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (
        pages.select(F.col(url).alias("url")).distinct()
        .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .select("url", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("url", "suffix", F.explode("prefixes").alias("head"))
        .select("url", F.sha2(F.concat("suffix", "head").cast("binary"), 256).alias("full"))
        .withColumn("prefix", F.substring("full", 1, PREFIX))
    )
    found = expressions.join(listed, "prefix").where(F.col("full") == F.col("digest"))
    best = F.max(F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict"))
    return found.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every page with ``host``, ``path``, the ``rule`` that decided (or NULL) and the ``verdict``.

    Pages that no rule fits, NULL and malformed URLs among them, get ``default``.
    Repeated pages stay repeated; input columns named like a result are replaced."""
    results = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in results]
    page = pages.select(F.struct(*kept).alias("page"), F.col(url).alias("url"))
    judged = judge(page, rules, "url", default)
    return (
        page.join(judged, "url", "left")
        .select("page.*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
