"""Judge web pages by rules on their addresses, and carry the decisions over to other addresses of the same page.

Redirects and canonical links say that two addresses mean one page. All addresses joined in this way, directly or
through others, are one component. A component without a rule of its own for an address takes its decision from its
other members, and a rule that allows one of them outweighs any that blocks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_components
from rosterflow.llm.staging import Staging

_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"
_REFERENCE = re.compile(r"&(?:#(?:[0-9]+|[xX][0-9a-fA-F]+);?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))")
_CAPITALS, _SMALL = (bytes(range(first, first + 26)).decode() for first in (65, 97))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ://."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def address(url: Column) -> Column:
    """The address as links are compared: scheme and host with A-Z in lower case, at least / as path, and no fragment."""
    start = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    rest = F.regexp_replace(url.substr(F.length(start) + 1, F.length(url)), "#.*", "")
    root = F.when((start != "") & ~rest.startswith("/"), "/").otherwise("")
    return F.concat(F.translate(start, _CAPITALS, _SMALL), root, rest)


def _decoded(text: str) -> str:
    """An HTML attribute without character references; in ?a=1&copy=2 there is none."""
    return _REFERENCE.sub(lambda m: html5.get(m[1], m[0]) if m[1] else unescape(m[0]), text)


def _resolved(url: str, base: str, target: str) -> str | None:
    try:
        return urljoin(urljoin(url, _decoded(base)), _decoded(target))
    except ValueError:
        return None


def resolve(url: Column, base: Column, target: Column) -> Column:
    """Where a link leads from url, as browsers read it; NULL if it is no address. base is the page's base element or empty."""

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(map(_resolved, *(c.to_pylist() for c in columns)), pa.string())

    return F.arrow_udf(run, "string")(url, base, target)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL if none does.

    A rule is a host and the start of a path, such as example.com/shop/, and fits subdomains of the host too. Of equally
    long rules the last counts.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """url and target of all redirects and canonical links in the pages, both in the form that address gives."""

    def targets(tag: str, value: str) -> Column:
        return F.transform(F.regexp_extract_all(html, F.lit(tag), F.lit(0)), lambda found: F.regexp_extract(found, value, 1))

    links = pages.where(F.col(url).isNotNull() & F.col(html).rlike(r"(?i)canonical|http-equiv")).select(
        F.col(url).alias("url"),
        F.regexp_extract(html, _BASE, 1).alias("base"),
        F.explode(F.concat(targets(_CANONICAL, _HREF), targets(_REFRESH, _TARGET))).alias("target"),
    )
    target = resolve(F.col("url"), F.col("base"), F.col("target"))
    return links.where("target != ''").select(address(F.col("url")).alias("url"), address(target).alias("target"))


def judge(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", html: str = "html", default: str = "allow"
) -> DataFrame:
    """pages with host, path, rule and verdict (allow or block) in place of columns of these names.

    An address that a rule fits gets the verdict of the longest. Any other gets allow if a rule allows another
    address of its component, else block if one is blocked, else the default. A missing address has an empty host and
    path and gets the default. Repeated rows are judged alike.
    """
    staging = Staging(pages.sparkSession, "aliases")
    members = connected_components(page_links(pages, url, html), "url", "target")
    verdict = longest_rule(*host_and_path(F.col("node")), rules)[1]
    judged = members.withColumn("verdict", verdict)
    decisions = judged.groupBy("component").agg(
        F.when(F.bool_or(F.col("verdict") == "allow"), "allow").when(F.bool_or(F.col("verdict") == "block"), "block").alias("shared")
    )
    aliases = staging.write(
        members.join(decisions.where("shared IS NOT NULL"), "component").select(F.col("node").alias("__node"), F.col("shared").alias("__shared"))
    )
    host, path = host_and_path(F.col(url))
    rule, own = longest_rule(host, path, rules)
    return (
        pages.withColumn("__node", address(F.col(url)))
        .join(aliases, "__node", "left")
        .withColumns({"host": host, "path": path, "rule": rule, "verdict": F.coalesce(own, "__shared", F.lit(default))})
        .drop("__node", "__shared")
    )
