"""Find passages of benchmark items in documents, word for word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvec.llm.staging import staged

WINDOW = 10
# Benchmark windows held by a task at once; larger benchmarks take several passes.
WINDOWS_PER_PASS = 200_000
# Places compared at once, which bounds memory on long texts full of benchmark words.
COMPARED = 1 << 18

# Words are runs of ASCII digits and letters, in one case, and of all bytes of other characters.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(content: bytes) -> list[bytes]:
    return content.translate(_TO_WORDS).split()


@dataclass
class Windows:
    """Item windows as word numbers, found by the rarest word of each."""

    numbers: dict[bytes, int]
    windows: np.ndarray  # (windows, WINDOW), filled up with -1
    sizes: np.ndarray
    items: list[list[str]]  # of each window
    place: np.ndarray  # of the rarest word in its window
    order: np.ndarray  # windows by the number of their rarest word
    first: np.ndarray  # where each word's windows start in that order


def _numbered(content: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    found = words(content)
    return np.fromiter(map(numbers.get, found, repeat(-1)), np.int32, len(found))


def _indexed(windows: list[tuple[tuple[bytes, ...], list[str]]], numbers: dict[bytes, int], frequency: np.ndarray) -> Windows:
    table = np.full((len(windows), WINDOW), -1, np.int32)
    for i, (window, _) in enumerate(windows):
        table[i, : len(window)] = [numbers[w] for w in window]
    rarity = np.where(table >= 0, frequency[table], np.iinfo(np.int64).max)
    place = rarity.argmin(axis=1)
    rarest = table[np.arange(len(table)), place]
    order = np.argsort(rarest, kind="stable")
    first = np.searchsorted(rarest[order], np.arange(len(numbers) + 1))
    return Windows(numbers, table, (table >= 0).sum(axis=1), [items for _, items in windows], place, order, first)


def _matches(index: Windows, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(start, window)`` of every occurrence of a window in ``text``, in batches."""
    places = np.flatnonzero(text >= 0)
    places = places[index.first[text[places] + 1] > index.first[text[places]]]
    begin, end = index.first[text[places]], index.first[text[places] + 1]
    for cut in np.split(np.arange(len(places)), np.flatnonzero(np.diff(np.cumsum(end - begin) // COMPARED)) + 1):
        many = (end - begin)[cut]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window = index.order[np.repeat(begin[cut], many) + within]
        start = np.repeat(places[cut], many) - index.place[window]
        fits = (start >= 0) & (start + index.sizes[window] <= len(text))
        start, window = start[fits], window[fits]
        for i in range(WINDOW):
            wanted = index.windows[window, i]
            same = (wanted < 0) | (text[np.minimum(start + i, len(text) - 1)] == wanted)
            start, window = start[same], window[same]
        yield start, window


def _hits(index: Windows, content: bytes, earlier: list[dict], items: list[str]) -> tuple[int, list[dict], list[str]]:
    """Word count, merged stretches of hit words, and items, with those of earlier passes."""
    text = _numbered(content, index.numbers)
    change = np.zeros(len(text) + 1, np.int64)
    for stretch in earlier:
        change[stretch["start"]] += 1
        change[stretch["end"]] -= 1
    found = set(items)
    for start, window in _matches(index, text):
        np.add.at(change, start, 1)
        np.add.at(change, start + index.sizes[window], -1)
        for w in np.unique(window):
            found.update(index.items[w])
    if not change.any():
        return len(text), [], sorted(found)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)))
    return len(text), [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)], sorted(found)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``window, items``: the distinct windows of all items, words joined by blanks.

    A window is ``WINDOW`` consecutive words of an item; an item of fewer
    words, but not none, is one window.  ``items`` are the ids as text.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                found = words(text)
                if found:
                    starts = range(max(1, len(found) - WINDOW + 1))
                    yield pd.DataFrame({"window": [b" ".join(found[i : i + WINDOW]) for i in starts], "item": item})

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    split = items.where("text is not null").mapInPandas(windows, "window binary, item string")
    return split.groupBy("window").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item window (see
    ``item_windows``), and ``items`` lists the ids of the items they come
    from, sorted as text.  A word is a run of digits, letters and characters
    beyond ASCII, with A-Z in lower case.

    A window can only occur where its rarest word does.  So the benchmark's
    words are first counted in all documents; then each document's words are
    looked up among the rarest words, and the windows found there are held
    against the text, where they fit into it.  Tasks hold
    about ``WINDOWS_PER_PASS`` windows; a larger benchmark takes several passes
    over the documents, with the same result.

    A null text has no words.  An item without an id counts towards
    ``n_hit``, but isn't listed.  Rows that repeat a ``doc_id`` are judged one
    by one.  Other columns are ignored.
    """
    found = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    windows = staged(item_windows(benchmark), "benchmark-windows")
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    for number in range(passes):
        held = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == number).collect()
        index = _pass_index(found, [(tuple(bytes(r["window"]).split()), r["items"]) for r in held])
        found = found.withColumn("found", _searched(index)("text", "hits", "items")).select("doc_id", "text", "found.*")
        if number < passes - 1:
            # Written, so that tasks of the next pass don't hold this one's windows, too.
            found = staged(found, "benchmark-passes")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items")


def _searched(index: Windows) -> Callable[..., Column]:
    @F.pandas_udf("n_words long, hits array<struct<start:long,end:long>>, items array<string>")
    def searched(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_hits(index, *row) for row in zip(texts, hits, items)], columns=["n_words", "hits", "items"])

    return searched


def _pass_index(docs: DataFrame, windows: list[tuple[tuple[bytes, ...], list[str]]]) -> Windows:
    numbers = {w: i for i, w in enumerate(sorted({w for window, _ in windows for w in window}))}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(numbers) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(_numbered(text, numbers) + 1, minlength=len(total))
        yield pd.DataFrame({"word": np.flatnonzero(total[1:]), "n": total[1:][total[1:] > 0]})

    frequency = np.zeros(max(1, len(numbers)), np.int64)
    if numbers:
        counts = docs.select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        for row in counts.collect():
            frequency[row["word"]] = row["n"]
    return _indexed(windows, numbers, frequency)
