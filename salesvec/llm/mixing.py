"""Mix the sources of a corpus to target weights, to the word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesvec.llm.prefix_sums import with_preceding_total
from salesvec.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: list[int], epochs: int) -> DataFrame:
    """``(source, source_size)`` with each source's ``target`` in words.

    Sources sort by code point, null last, and weigh ``weights`` in turn.  They
    share the size of the whole corpus by weight, but none gets more than
    ``epochs`` times its own size; what is over goes to the others by weight,
    until none is above.  That settles at one share per unit of weight: with
    the sources in order of limit over weight, the greatest value of (corpus
    less the limits passed) over (weight left).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    passed = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumns({"weight": weight, "limit": F.col("source_size") * epochs})
        .withColumn("share", (F.sum("source_size").over(everything) - passed) / left)
        .withColumn("share", F.max("share").over(everything))
        .select(
            "source", "source_size", F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target")
        )
    )


def mix_sources(docs: DataFrame, weights: list[int], epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix at the target weights takes.

    Returns ``doc_id, size, source_size, target, taken``; ``size`` counts the
    document's words.  Each source's documents are put in random order by a
    hash of ``doc_id`` and text, and the mix takes them in that order until
    the source's target is met exactly: whole passes first, then the leading
    documents, of which the last may be taken in part.  So ``taken`` is at
    most ``epochs`` times ``size``, and adds up to the target rounded down.

    A null text has no words and is never taken.  Null is a source of its
    own.  Rows that repeat a ``doc_id`` count as documents of their own.
    Other columns are ignored, and an empty table gives an empty result.
    """
    rows = staged(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")).alias("key"),
        ),
        "mix",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs)
    named = targets.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ready = rows.alias("r").join(named.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
    ready = ready.select("doc_id", "size", "key", "number", "source_size", "target")
    ordered = with_preceding_total(ready, "number", "key", "size", ["doc_id", "size"])
    budget = F.floor("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    part = F.greatest(F.lit(0), F.least("size", budget - passes * F.col("source_size") - F.col("preceding")))
    return ordered.select(
        "doc_id", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken")
    )
