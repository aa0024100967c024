"""Allow and block lists for URLs: the longest entry that fits decides."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvec.llm.staging import staged

# Entries in one broadcast trie, about 100 MB in each Python worker.  Longer lists take several passes.
ENTRIES_PER_PASS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The more host labels an entry has, the greater its weight; then the longer its path.
FITTING = "weight long, entry string, verdict string"
NOTHING = (-1, None, None)


class Node:
    """A place in the trie: what follows it, and the entry that ends here.

    ``stems`` are path ends without a slash, which need only begin the next
    segment.
    """

    __slots__ = ("found", "hosts", "longest_stem", "segments", "stems")

    def __init__(self) -> None:
        self.hosts, self.segments, self.stems = {}, {}, {}
        self.longest_stem, self.found = 0, None


def trie_of(entries: Iterable[tuple[str, str, str]]) -> Node:
    """A trie of ``(host, path, verdict)``: host labels from the last to the first, then path segments."""
    root = Node()
    for host, path, verdict in entries:
        labels = host.split(".") if host else []
        *segments, stem = path.split("/")
        node = root
        for label in reversed(labels):
            node = node.hosts.setdefault(label, Node())
        for segment in segments:
            node = node.segments.setdefault(segment, Node())
        found = ((len(labels) << 32) + len(path), host + path, verdict)
        if stem:
            node.stems[stem], node.longest_stem = found, max(node.longest_stem, len(stem))
        else:
            node.found = found
    return root


def longest_on_path(node: Node, path: str) -> tuple | None:
    """The entry with the longest fitting path below one host."""
    best, start = None, 0
    while node is not None:
        best = node.found or best
        end = path.find("/", start)
        segment = path[start:] if end < 0 else path[start:end]
        lengths = range(min(len(segment), node.longest_stem), 0, -1)
        best = next((node.stems[segment[:n]] for n in lengths if segment[:n] in node.stems), best)
        node, start = node.segments.get(segment) if end >= 0 else None, end + 1
    return best


def longest_entry(root: Node, host: str, path: str) -> tuple:
    """``(weight, entry, verdict)`` of the entry that decides, or ``NOTHING``."""
    best, node = longest_on_path(root, path), root
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        best = longest_on_path(node, path) or best
    return best or NOTHING


def _matcher(trie: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf(FITTING)
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_entry(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["weight", "entry", "verdict"])

    return match


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, entries: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``entries`` has an ``entry`` like ``example.com/en/`` and its ``verdict``,
    ``allow`` or ``block``.  An entry fits its host and all hosts below it,
    where the path begins with the entry's; without a host it fits every one.
    Of several, that with the most host labels decides, then that with the
    longest path; an entry listed with both verdicts allows.  Where none fits,
    ``rule`` is null and ``default`` holds.  Ports and user names count as
    part of the host.  Null and malformed URLs have an empty host and path.
    Every row stays, repeated ones too; input columns named like the new ones
    are replaced.

    Lists of any length work: a trie holds about ``ENTRIES_PER_PASS`` entries,
    and longer lists are matched part by part, with the result written between.
    """
    host = F.substring_index("entry", "/", 1)
    listed = (
        entries.where("entry is not null and verdict is not null")
        .select(F.translate(host, UPPER, LOWER).alias("host"), F.expr("substr(entry, length(substring_index(entry, '/', 1)) + 1)").alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("verdict"))
    )
    passes = -(-listed.count() // ENTRIES_PER_PASS)
    host, path = host_and_path(F.col("url"))
    nothing = F.struct(F.lit(-1).alias("weight"), F.lit(None).alias("entry"), F.lit(None).alias("verdict"))
    rows = pages.withColumns({"host": host, "path": path, "rule": nothing.cast("struct<weight:bigint,entry:string,verdict:string>")})
    for number in range(passes):
        part = listed.where(F.pmod(F.xxhash64("host", "path"), F.lit(passes)) == number).collect()
        match = _matcher(pages.sparkSession.sparkContext.broadcast(trie_of(part)))
        rows = rows.withColumn("rule", F.greatest("rule", match("host", "path")))
        if number + 1 < passes:
            rows = staged(rows, "url-filter")
    return rows.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.entry")})
