"""Deciding which web pages to use by rules on their addresses, shared between aliases.

A rule names a host, with all its subdomains, and the start of a path; the longest rule
that fits decides. Pages that redirect to each other or name each other as canonical are
aliases of one page: if a rule blocks one of them, those that no rule allows are blocked too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components

# The verdict of each rule, written as host and path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for a host and path, null if none fits."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def address(url: Column) -> Column:
    """An address without scheme and fragment, which don't tell pages apart; null without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host(url), F.when(rest == "", "/").otherwise(rest)))


def _without_dots(url: Column) -> Column:
    """An address whose path has no ``.`` and ``..`` folders left."""
    parts = F.split(F.substring(path(url), 2, 1 << 30), "/")
    left = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(part))))
    folder = F.when(F.element_at(parts, -1).isin(".", "..") & (F.size(left) > 0), "/").otherwise("")
    start, rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1)
    return F.when(path(url).contains("/."), F.concat(start, F.lit("/"), F.array_join(left, "/"), folder, rest)).otherwise(url)


def resolve(target: Column, url: Column) -> Column:
    """The whole address of a link's target, as written in the HTML of the page ``url``; null if it names no web page."""
    target = F.regexp_replace(target, r"(?i)&(amp|#38|#x26);", "&")
    site = F.concat(F.lit("http://"), host(url))
    page = F.when(path(url) == "", "/").otherwise(path(url))
    whole = F.when(target == "", None).when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target).when(
        target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), None).when(
        target.startswith("//"), F.concat(F.lit("http:"), target)).when(
        ~url.contains("://"), None).when(
        target.startswith("/"), F.concat(site, target)).when(
        target.startswith("#"), url).when(
        target.startswith("?"), F.concat(site, page, target)).otherwise(
        F.concat(site, F.regexp_extract(page, r"(?s)^.*/", 0), target))
    return _without_dots(whole)


def alias_edges(pages: DataFrame) -> DataFrame:
    """Addresses ``a, b`` that a page of ``url, html`` ties together by a canonical link or a redirect.

    Targets may be whole addresses or relative to the page's.
    """
    html = F.col("html")
    targets = F.array(F.regexp_extract(F.regexp_extract(html, _LINK, 0), _HREF, 1), F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _TARGET, 1))
    # Most pages have neither tag; a plain search is much cheaper than the patterns.
    tagged = pages.where(F.lower(html).contains("canonical") | F.lower(html).contains("refresh"))
    return tagged.select("url", F.explode(targets).alias("target")).select(
        "url", resolve(F.col("target"), F.col("url")).alias("target")).select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))


def judge(pages: DataFrame, keep: Callable[[DataFrame, str], DataFrame], rules: dict[str, str] = RULES, edges: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``verdict`` is the rule's. Without a rule it is ``block`` if a rule blocks an alias, else
    ``allow``; so an explicit allow always comes before a block that aliases pass on.
    ``edges`` (``a, b``, as :func:`address` writes them) adds redirects known from elsewhere,
    such as a crawl log. Addresses that only links mention count as aliases and are judged
    by the rules too.

    A null address, or one without ``://``, has an empty host and path and no aliases.
    Repeated pages stay; other columns are ignored.
    """
    links = alias_edges(pages)
    links = links.unionByName(edges.select("a", "b")) if edges is not None else links
    groups = connected_components(links, keep)
    url = F.concat(F.lit("x://"), "node")
    blocked = groups.withColumn("rule", matching_rule(host(url), path(url), rules)).where(
        F.col("rule").isin([r for r, v in rules.items() if v == "block"])).select("component").distinct()
    inherited = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))
    url = F.col("url")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).join(inherited, "address", "left")
    own = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items())) if rules else F.lit(None).cast("string")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(own, F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"))
