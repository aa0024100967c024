"""A reproducible shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvec.llm.prefix_sums import with_preceding_total
from salesvec.llm.staging import staged

ROUNDS = 6


def shuffled_position(number: Column, rows: int, seed: int) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) in the shuffle named by ``seed``.

    A Feistel network permutes the numbers below ``left * right``, the smallest
    near-square product that holds all rows.  A result outside the table is
    permuted again until it falls inside (cycle walking).  A walk can visit
    each of the spare numbers once at most; for large tables it is cut where
    a longer one has a chance below 1e-30, and an unfinished walk raises.
    """
    rows = max(1, rows)
    left = math.isqrt(rows - 1) + 1
    right = -(-rows // left)
    spare = left * right - rows
    walks = min(spare, math.ceil(-30 / math.log10(spare / (left * right)))) if spare else 0

    def mixed(state: Column, turn: Column) -> Column:
        modulus = F.when(turn % 2 == 0, F.lit(left)).otherwise(F.lit(right)).cast("long")
        step = F.pmod(F.xxhash64(F.lit(seed), turn, state["b"]), modulus)
        return F.struct(state["b"].alias("a"), ((state["a"] + step) % modulus).alias("b"))

    def permuted(x: Column) -> Column:
        start = F.struct(F.floor(x / right).cast("long").alias("a"), (x % right).cast("long").alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed, lambda s: s["a"] * right + s["b"])

    place = permuted(number)
    if walks:
        place = F.aggregate(
            F.sequence(F.lit(1), F.lit(walks)), place, lambda x, _: F.when(x < rows, x).otherwise(permuted(x))
        )
        place = F.when(place < rows, place).otherwise(F.raise_error(F.lit("unfinished walk")).cast("long"))
    return place


def shard_rows(docs: DataFrame, shards: int, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """One row per document with its ``shard`` and its ``slot`` in that shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.  Rows
    are numbered without gaps by a hash of ``doc_id`` and text, and
    ``shuffled_position`` deals the numbers out, so the result depends on the
    rows and the seed alone, never on files or partitions.  ``law`` is
    ``rows``: shard sizes differ by one row at most.  ``grown_shard`` is null,
    because one more shard would move rows between all shards.

    ``size`` is the text's UTF-8 length plus 8 bytes.  A null text counts as
    empty; a null or repeated ``doc_id`` is one more row like any other, and
    copies of a text go to shards of their own.  Of the other columns those named
    in ``keep`` come last; name none like a column above.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keep = keep or []
    rows = staged(
        docs.select(*keep, "doc_id", F.octet_length(text).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32"))
        .withColumn("key", F.xxhash64("doc_id", "text_crc32"))
        .withColumns({"all_rows": F.lit(0), "one": F.lit(1).cast("long")}),
        "shards",
    )
    numbered = with_preceding_total(rows, "all_rows", "key", "one", ["doc_id", "text_crc32", "bytes"])
    place = shuffled_position(F.col("preceding"), rows.count(), seed)
    return numbered.withColumn("place", place).select(
        "doc_id",
        (F.col("bytes") + 8).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *keep,
    )
