"""URL filters that carry block decisions over to redirects and canonical aliases."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A decision for a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: A policy that blocks two sections of allowed domains and one section of another.
POLICY = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
          Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    Of equally long rules an allowing one wins.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def address_of(url: Column) -> Column:
    """A page's identity: its URL without scheme and fragment, the host in lower case. Null if it has no host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments resolved."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    above = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", above(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))), "/")


def resolved(target: Column, url: Column) -> Column:
    """The absolute form of an address that stands in the page at ``url``."""
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    own = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    folder = F.regexp_extract(own, r"(?s)^.*/", 0)
    local = (F.when(path == "", own).when(path.startswith("/"), _without_dots(path))
             .otherwise(_without_dots(F.concat(folder, path))))
    return (F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("#"), url)
            .when(host_of(url) != "", F.concat(F.lit("http://"), host_of(url), local, rest)))


def page_aliases(pages: DataFrame) -> DataFrame:
    """Links from pages to the address that they redirect to or name as canonical.

    Read from ``<link rel=canonical>`` and ``<meta http-equiv=refresh>`` in
    the html. An address without a host is resolved against the page's own.
    """
    canonical = F.regexp_extract("html", r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    target = F.explode(F.array(canonical, refresh))
    found = pages.select("url", target.alias("target")).where("target <> ''")
    decoded = F.regexp_replace("target", "(?i)&(amp|#0*38|#x0*26);", "&")
    return found.select(address_of(F.col("url")).alias("a"),
                        address_of(resolved(decoded, F.col("url"))).alias("b")).dropna()


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = POLICY, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its longest rule, or else by what its aliases are.

    Pages joined by redirects or canonical links, over any number of steps,
    are one resource. Where no rule fits a page, an explicit allow anywhere
    in its resource lets it pass, else an explicit block blocks it, else it
    passes. ``redirects`` may add links with columns from_url and to_url.

    Returns a row for every row of ``pages``: page_id, host, path, rule (null
    if none fits), verdict. A URL that is null or has no ``://`` has an empty
    host and path, and passes.
    """
    links = page_aliases(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address_of(F.col("from_url")).alias("a"),
                                                   address_of(F.col("to_url")).alias("b")).dropna())
    members = connected_components(links)
    ruled = members.withColumn("_url", F.concat(F.lit("http://"), "node")).select(
        "component", longest_rule(host_of(F.col("_url")), path_of(F.col("_url")), rules)["verdict"].alias("_verdict"))
    # "allow" sorts before "block", so the least verdict of a resource gives allows precedence.
    decided = ruled.groupBy("component").agg(F.min("_verdict").alias("inherited")).where("inherited IS NOT NULL")
    inherited = members.join(decided, "component").select(F.col("node").alias("_address"), "inherited")
    url = F.col("url")
    return (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                         address_of(url).alias("_address"))
            .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
            .join(inherited, "_address", "left")
            .select("page_id", "host", "path", F.col("_rule")["rule"].alias("rule"),
                    F.coalesce(F.col("_rule")["verdict"], "inherited", F.lit("allow")).alias("verdict")))
