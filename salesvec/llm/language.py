"""Guess a text's language from the ranks of its most frequent letter sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequences of one to three letters, with a blank on either side of each word.
LONGEST = 3
RANKS = 300
UNDETERMINED = "und"
CODE_BITS = 21  # of a Unicode code point
# Stands for all that isn't a letter.  Above 0, so that " a" and "a" are different numbers, and below every letter.
BLANK = 1
# Texts are split at this many letters for counting, which bounds memory.
PART = 1 << 20

_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter sequences of ``text`` as sorted integers, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_IS_LETTER[codes], codes, BLANK)
    codes = np.concatenate([[BLANK], codes, [BLANK]])
    codes = codes[np.concatenate([[True], (codes[1:] != BLANK) | (codes[:-1] != BLANK)])]
    found, counts = [], []
    for start in range(0, len(codes), PART):
        part = codes[start : start + PART + LONGEST - 1]
        grams = part[:PART]
        for n in range(1, LONGEST + 1):
            if n > 1:
                grams = (grams[: len(part) - n + 1] << CODE_BITS) | part[n - 1 : n - 1 + len(grams)]
            values, times = np.unique(grams, return_counts=True)
            found.append(values)
            counts.append(times)
    values, times = np.concatenate(found), np.concatenate(counts)
    if len(codes) > PART:
        values, inverse = np.unique(values, return_inverse=True)
        times = np.bincount(inverse, times).astype(np.int64)
    return values[values > BLANK], times[values > BLANK]


def ranked_grams(text: str) -> np.ndarray:
    """The ``RANKS`` most frequent letter sequences of ``text``, the most frequent first.

    Equally frequent ones sort by length, then by code point.
    """
    values, counts = _grams(text)
    return values[np.argsort(-counts, kind="stable")[:RANKS]]


def out_of_place(ranked: np.ndarray, profile: np.ndarray, places: np.ndarray) -> int:
    """The sum of rank differences; a sequence that the profile lacks counts ``RANKS``.

    ``profile`` is sorted by value, and ``places`` has the rank of each.
    """
    at = np.minimum(np.searchsorted(profile, ranked), len(profile) - 1)
    known = profile[at] == ranked
    return int(np.where(known, np.abs(places[at] - np.arange(len(ranked))), RANKS).sum())


def fit_language_profiles(docs: DataFrame, per_language: int = 300) -> dict[str, list[int]]:
    """For each ``lang`` of ``docs``, its most frequent letter sequences in order.

    They are counted in whole texts, but in at most ``per_language`` documents
    of each language, drawn by a hash of ``doc_id``.  Rows without language or
    text are left out.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (
        docs.where("lang is not null and text is not null")
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                values, counts = _grams(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    # A few hundred rows for each language of the corpus: small enough for every task.
    sample = docs.select("doc_id", "lang", "text").where("text is not null").join(F.broadcast(drawn), ["doc_id", "lang"])
    totals = sample.select("lang", "text").mapInPandas(counted, "lang string, gram long, n long")
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        totals.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(most))
        .where(F.col("rank") <= RANKS)
        .orderBy("lang", "rank")
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for row in ranked:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def with_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    The nearest profile wins; of equally near ones the first by name.
    ``score`` is the runner-up's share of the two distances: 0.5 for a toss-up,
    1 for a perfect match.  With a single profile it is one less the share of
    the greatest distance.  A null text, or one without a letter, gets ``und``
    and 0.  Columns of these names are replaced; all others stay.
    """
    names = sorted(profiles)
    sorted_profiles = []
    for name in names:
        grams = np.array(profiles[name], np.int64)
        order = np.argsort(grams)
        sorted_profiles.append((grams[order], order))

    def guess(text: str | None) -> tuple[str, float]:
        ranked = ranked_grams(text or "")
        if not len(ranked) or not names:
            return UNDETERMINED, 0.0
        far = [out_of_place(ranked, *profile) for profile in sorted_profiles]
        best = min(range(len(far)), key=far.__getitem__)
        rest = min((d for i, d in enumerate(far) if i != best), default=None)
        if rest is None:
            return names[best], 1 - far[best] / (RANKS * len(ranked))
        return names[best], rest / (rest + far[best]) if rest else 0.5

    @F.pandas_udf("lang_pred string, score double")
    def guessed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(text) for text in texts], columns=["lang_pred", "score"])

    out = docs.withColumn("_guess", guessed("text"))
    return out.withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")
