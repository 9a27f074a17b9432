"""Filter pages by URL rules, and pass decisions on to other addresses of a page.

A page may be reached under several addresses: by redirect, by a canonical
link, or spelled differently (scheme, ``www.``, fragment, trailing slash). Linked
addresses form a component; pages that no rule fits take its decision. Addresses
that differ in their query are different pages unless a link says otherwise.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.components import connected_components
from rewardseg.settings import materialize

# (verdict, host and path): the longest rule that fits a URL decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*(\?[^#]+)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What stands between the host and a query, fragment or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits; NULL if none does."""
    best = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda pair: len(pair[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        best = F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def plain_path(path: Column) -> Column:
    """A path without ``.`` and ``..`` segments."""
    parts = F.split(path, "/", -1)

    def add(done: Column, part: Column) -> Column:
        above = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", above).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    done = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), add)
    end = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.array_join(done, "/"), end)).otherwise(path)


def linked_url(url: Column, link: Column) -> Column:
    """Where a link on the page at ``url`` leads; NULL for a relative link on a page without a host."""
    site = F.nullif(F.regexp_extract(url, r"(?s)^.*?://[^/?#]+", 0), F.lit(""))
    folder = F.regexp_extract(url_path(url), r"(?s)^.*/", 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(site, r"(?s)^.*?:", 0), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike("^[?#]"), F.concat(site, url_path(url), link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )


def page_address(url: Column) -> Column:
    """One spelling for the addresses of a page; NULL without a host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(plain_path(url_path(url)), r"(/|/index\.html?|\.html?)$", "")
    return F.when(host != "", F.concat(host, path, F.regexp_extract(url, _QUERY, 1)))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A page that no rule fits is blocked if a rule blocks one of its aliases and
    none allows any; else it is allowed. Aliases needn't be pages of the table. A NULL url, or one without a host, has
    no aliases and is allowed. Repeated rows are judged alike; other columns
    than ``page_id``, ``url`` and ``html`` are ignored.
    """
    url, base = F.col("url"), F.col("base")
    texts = [F.nullif(F.regexp_extract("html", pattern, 1), F.lit("")) for pattern in (_BASE, _CANONICAL, _REFRESH)]
    linked = pages.select("page_id", "url", texts[0].alias("base"), F.filter(F.array(*texts[1:]), lambda link: link.isNotNull()).alias("links"))
    # Relative links start from the page's own address, unless it names another base.
    linked = linked.withColumn("base", F.coalesce(linked_url(url, base), url))

    def judged(target: Column) -> Column:
        rule = fitting_rule(url_host(target), url_path(target), rules)
        return F.struct(page_address(target).alias("address"), rule.alias("best"))

    links = F.filter(F.transform("links", lambda link: judged(linked_url(base, link))), lambda link: link.address.isNotNull())
    read = linked.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), judged(url).alias("page"), links.alias("links"))
    read = materialize(read.select("page_id", "host", "path", "page.*", "links"), "page-addresses")
    targets = read.select("address", F.explode("links").alias("link"))
    roots = connected_components(targets.select("address", F.col("link.address").alias("link")))
    named = read.select("address", "best").unionByName(targets.select("link.*"))
    said = named.where("address IS NOT NULL").groupBy("address").agg(
        F.coalesce(F.bool_or(F.col("best.verdict") == "allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(F.col("best.verdict") == "block"), F.lit(False)).alias("blocked"),
    )
    rooted = materialize(said.join(roots, F.col("address") == F.col("node"), "left").withColumn("root", F.coalesce("root", "address")), "page-components")
    blocked = rooted.groupBy("root").agg(F.bool_or("allowed").alias("allowed"), F.bool_or("blocked").alias("blocked")).where("blocked AND NOT allowed")
    aliases = rooted.select("address", "root").join(blocked.select("root"), "root", "left_semi").select("address", F.lit("block").alias("inherited"))
    verdict = F.coalesce("best.verdict", "inherited", F.lit("allow"))
    return read.join(aliases, "address", "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
