"""Allow and block rules for URLs, looked up in a trie.

The trie's first levels are host labels read from the right (``com``,
``example``, ...), so a rule covers its host and every subdomain; below a host
hang path segments. Walking a URL down the trie meets every rule that fits it,
and the longest one decides."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.tables import read_table

#: The production rule list: (verdict, host, path prefix).
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

RESULT = "host string, path string, rule string, verdict string"


@dataclass
class Node:
    """A host label or a path segment. ``ends`` maps the unfinished last piece
    of a path prefix (often empty) to the rule that ends here."""

    below: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    ends: dict[str, tuple] = field(default_factory=dict)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """Trie of (verdict, host, path prefix) rules. Of two rules on the same host
    and path, block wins. Hosts are matched in lower case."""
    root = Node()
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {verdict!r}")
        host = ascii_lower(host)
        node = root
        for label in reversed(host.split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *whole, last = path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        rank = (len(host) + len(path), len(host), verdict == "block")
        if last not in node.ends or rank > node.ends[last][0]:
            node.ends[last] = (rank, host + path, verdict)
    return root


def ascii_lower(text: str) -> str:
    return text.lower() if text.isascii() else "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (between ``://`` and the first ``/``, ``?`` or ``#``, A-Z
    lower-cased) and path (from there to ``?`` or ``#``)."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return ascii_lower(host), slash + path


def longest_rule(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits, or None."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        place = node.paths
        for segment in segments:
            if place is None:
                break
            for start, found in place.ends.items():
                if segment.startswith(start) and (best is None or found[0] > best[0]):
                    best = found
            place = place.below.get(segment)
    return best and best[1:]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, *,
               key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: ``key``, host, path, rule and verdict.

    A URL that no rule fits gets ``default`` and a null rule. A null URL, or one
    without ``://``, has an empty host and path. The rule list is a Python list
    that the caller holds, so the trie broadcast to the tasks is as small. Rows
    may repeat, and other columns of ``pages`` are not looked at."""
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(RESULT)
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for address in urls:
            host, path = split_url(address)
            rule, verdict = longest_rule(trie.value, host, path) or (None, default)
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.select(F.col(key), judge(F.col(url)).alias("judged")).select(key, "judged.*")


def url_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every crawled page's URL by the production rules."""
    return judge_urls(read_table(spark, tables, "pages"))
