"""URL rules that follow redirects and canonical links.

A rule allows or blocks a host with its subdomains below a path.  Pages that
redirect to each other, or name each other as the canonical address, are
aliases: connected components of those links.  A page without a rule of its
own takes the decision made for its aliases, where an explicit allow outweighs
any block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobranza.llm.components import connected_components

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Scheme, host and path: the host ends at the first slash, question mark or hash.
PARTS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)"
# Scheme and host, and what follows up to the hash.
ORIGIN = r"(?s)^((?:.*?://[^/?#]*)?)([^#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 3)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """What identifies a page: its URL without the fragment, scheme and host in lower case."""
    start = F.translate(F.regexp_extract(url, ORIGIN, 1), CAPITALS, CAPITALS.lower())
    return F.concat(start, F.regexp_extract(url, ORIGIN, 2))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each page's address to those it names: canonical links and refresh redirects.

    Targets are absolute, or relative to the scheme, the host, the page's folder
    or the page; a mere fragment names no other page.
    """
    origin = F.concat(F.regexp_extract("url", PARTS, 1), F.lit("://"), F.regexp_extract("url", PARTS, 2))
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(F.col("url")), "(?s)^(.*/)", 1), F.lit("")), F.lit("/"))
    named = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    absolute = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("url", PARTS, 1), F.lit(":"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, path_of(F.col("url")), target))
        .when(~target.startswith("#"), F.concat(origin, folder, target))
    )
    # Most pages name nothing: two plain searches spare them the patterns.
    mentions = F.lower("html").contains("canonical") | F.lower("html").contains("refresh")
    return (
        pages.where(F.col("url").contains("://") & mentions)
        .select("url", F.explode(named).alias("target"))
        .where("target != ''")
        .select(_address(F.col("url")).alias("a"), _address(absolute).alias("b"))
        .where("b is not null")
    )


def judge(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page row.

    ``links`` are pairs of addresses that show the same page.  ``rule`` is null
    where no rule fits; such a page is blocked if an alias is blocked by a rule
    and none is allowed by one.  A null URL, or one without ``://``, has an
    empty host and path and no aliases.  Of fitting rules of the same length the
    last one counts.  Repeated rows get the same verdict.
    """
    groups = connected_components(links)
    members = groups.union(groups.select("component", "component")).distinct().withColumn(
        "said", matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    )
    says = lambda verdict: F.max(F.coalesce(F.col("said") == verdict, F.lit(False)))
    blocked = members.groupBy("component").agg(says("block").alias("block"), says("allow").alias("allow"))
    blocked = members.join(blocked.where("block and not allow"), "component", "left_semi").select(F.col("node").alias("address"))
    parts = pages.select("page_id", _address(F.col("url")).alias("address"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = parts.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return own.join(blocked.withColumn("blocked", F.lit(True)), "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
    )
