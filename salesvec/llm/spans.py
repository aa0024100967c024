"""Find and replace regular-expression matches with column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def found_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches: an array of ``(start, end, found)`` in code points.

    The pattern may not match the empty string, nor look around itself past a
    match.  Texts without a match cost one search.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.split(text, pattern, -1), matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found"))
    )
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def append(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        span = F.struct(start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))
        return F.concat(done, F.array(span))

    return F.when(
        text.rlike(pattern), F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), nothing, append)
    ).otherwise(nothing)


def replaced(
    text: Column, pattern: str | Column, change: Callable[[Column], Column], keep: Callable[[Column], Column] = lambda gap: gap
) -> Column:
    """``text`` with each match of ``pattern`` put through ``change``, and what lies between through ``keep``."""
    pattern = F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.transform(matches, change),
        lambda gap, new: F.concat(keep(gap), F.coalesce(new, F.lit(""))),
    )
    return F.when(F.rlike(text, pattern), F.concat_ws("", pieces)).otherwise(keep(text))
