"""URL filtering by host and path rules, carried over to a page's other addresses.

A block rule is easily passed by: the same page often has further addresses that
redirect to it or name it as canonical. Redirects and canonical links are edges
between addresses; all addresses in one connected component are the same page. An
address without a rule of its own is blocked if a rule blocks another address of
its component, unless a rule explicitly allows one of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.components import connected_components, cut_lineage

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
_REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*url\s*=\s*([^\"'\s>]+)", 1)


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _address(url: Column) -> Column:
    """One spelling of an address: its host in lower case, no fragment."""
    whole = F.regexp_extract(url, r"(?s)^(.*?://)[^/?#]*([^#]*)", 2)
    return F.concat(F.lower(F.substring_index(url, "://", 1)), F.lit("://"), host_of(url), whole)


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges (``a``, ``b``) from each page's address to its canonical address and its redirect."""
    url, html = F.col(url_col), F.col(html_col)
    targets = F.array(*[F.regexp_extract(html, pattern, group) for pattern, group in (_CANONICAL, _REFRESH)])
    links = pages.where(url.contains("://")).select(url.alias("url"), F.explode(targets).alias("to")).where("to != ''")
    scheme = F.substring_index("url", "://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(F.col("url")))
    folder = F.regexp_extract(path_of(F.col("url")), r"(?s)^.*/", 0)
    to = F.col("to")
    whole = (
        F.when(to.contains("://"), to)
        .when(to.startswith("//"), F.concat(scheme, F.lit(":"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), to))
    )
    return links.select(_address(F.col("url")).alias("a"), _address(whole).alias("b"))


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rule`` is the longest rule that fits, and decides. Without one, the page is
    blocked if a block rule fits an address that ``links`` (pairs of addresses)
    connect with it and no allow rule fits any of them; else it is allowed.
    Columns that already have these names are replaced.

    Null urls and those without ``://`` have an empty host and path and are
    allowed. Repeated rows are judged alike. An empty table stays empty.
    """
    parts = connected_components(links)
    own = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    marks = parts.withColumn("own", own).groupBy("root").agg(F.max(F.col("own") == BLOCK).alias("blocked"), F.max(F.col("own") == ALLOW).alias("allowed"))
    blocked = marks.where("blocked and not coalesce(allowed, false)").select("root")
    blocked = cut_lineage(parts.join(blocked, "root").select(F.col("node").alias("__node"), F.lit(True).alias("__blocked")))
    url = F.col("__url")
    rows = pages.withColumn("__url", F.col(url_col)).withColumns({"host": host_of(url), "path": path_of(url)})
    rows = rows.withColumn("__own", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.join(blocked, F.when(F.col("__own").isNull(), _address(url)) == F.col("__node"), "left")
    inherited = F.when(F.col("__blocked"), BLOCK).otherwise(ALLOW)
    judged = rows.withColumns({"rule": F.col("__own.rule"), "verdict": F.coalesce(F.col("__own.verdict"), inherited)})
    return judged.drop("__url", "__own", "__node", "__blocked")
