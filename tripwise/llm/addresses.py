"""Judge web addresses by rules, and carry blocks over to their redirects and canonical pages."""

from __future__ import annotations

import html
import re
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components
from tripwise.llm.extraction import MARKUP
from tripwise.llm.storage import saved, table


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, from a path prefix on."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_JUMP = re.compile(r"""\s*[\d.]+(?:\s*[;,]\s*|\s+)(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(\S.*))""", re.I | re.S)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, a question mark, a hash or the end; A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, a hash or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """What follows the first question mark, up to a hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), F.lit(""))


def _matched(rules: tuple[Rule, ...], part) -> Column:
    """``part`` of the longest rule that fits ``host`` and ``path``, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.lit(part(rule))).otherwise(out)
    return out


def _joined(base: str, target: str) -> str:
    try:
        return urljoin(base, target.strip())
    except ValueError:  # such as a broken IPv6 host
        return ""


def targets_of(url: str, page: str) -> list[str]:
    """The full addresses that a page's canonical links and refresh redirects name."""
    base, found = None, []
    for token in MARKUP.finditer(page):
        tag = (token["tag"] or "").lower()
        if tag not in ("link", "meta", "base") or token["close"]:
            continue
        values: dict[str, str] = {}
        for name, *value in _ATTRIBUTE.findall(token["rest"]):
            values.setdefault(name.lower(), html.unescape("".join(value)))
        if tag == "base" and base is None:
            base = values.get("href")
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            found.append(values.get("href", ""))
        elif tag == "meta" and values.get("http-equiv", "").strip().lower() == "refresh":
            jump = _JUMP.match(values.get("content", ""))
            found.append(jump[1] or jump[2] or jump[3] or "" if jump else "")
    start = _joined(url, base or "") or url
    return [full for target in found if target.strip() and "://" in (full := _joined(start, target))]


def stated_aliases(pages: DataFrame) -> DataFrame:
    """Pairs of addresses (``url``, ``target``) that a page's own markup declares the same.

    These are its canonical link and its refresh redirect. Relative targets are
    resolved against the page's address, or its ``base`` element if it has one.
    """
    def find(batches):
        for batch in batches:
            pairs = [(url, target) for url, page in zip(*(c.to_pylist() for c in batch.columns)) for target in targets_of(url, page)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["url", "target"])

    source = pages.select(F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return source.where(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|refresh")).mapInArrow(find, "url string, target string")


def judged_addresses(pages: DataFrame, aliases: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest rule that fits decides. An address that no rule fits is blocked
    if a chain of ``aliases`` (``url``, ``target``), followed either way, links
    it to one that a rule blocks; otherwise it is allowed. So an explicit allow
    always holds, while a block reaches all other names of the same page.
    Addresses are compared by host, path and query. Like a rule, a block on an
    address without a query holds for the same path with any query; one on an
    address with a query holds for that query alone.

    A null address, or one without ``://``, has an empty host and path, no
    alias, and is allowed. Repeated rows are each judged; other columns are
    ignored.
    """
    def parts(df: DataFrame, url: str, *others) -> DataFrame:
        named = df.select(*others, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), query_of(F.col(url)).alias("query"))
        node = lambda query: F.when(F.col("host") != "", F.xxhash64("host", "path", query))
        return named.withColumn("node", node("query")).withColumn("whole", node(F.lit(""))).drop("query")

    judge = lambda df: df.withColumn("rule", _matched(rules, lambda r: r.host + r.path)).withColumn("stated", _matched(rules, lambda r: r.verdict))
    aliases = saved(aliases.select("url", "target").distinct())
    edges = (parts(parts(aliases, "url", "target").withColumnRenamed("node", "src"), "target", "src")
             .select("src", F.col("node").alias("dst")))
    groups = saved(connected_components(edges))
    ends = saved(judge(parts(aliases, "url").union(parts(aliases, "target"))).select("node", "whole", "stated").distinct().join(groups, "node"))
    blocked, n = saved(ends.where("stated = 'block'").select("component").distinct()), -1
    while n != (n := blocked.count()):  # a block may reach a path whose queries have aliases of their own
        reached = saved(groups.join(blocked, "component").select("node").distinct())
        under = ends.join(reached.withColumnRenamed("node", "whole"), "whole").select("component")
        blocked = saved(blocked.union(under).distinct())
    named = lambda node: reached.select(F.col("node").alias(node), F.lit("block").alias(f"by_{node}"))
    return (judge(parts(pages, "url", "page_id")).join(named("node"), "node", "left").join(named("whole"), "whole", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("stated", "by_node", "by_whole", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by the site rules and the pages' own redirects."""
    pages = table(spark, root, "pages")
    return judged_addresses(pages, stated_aliases(pages), SITE_RULES)
