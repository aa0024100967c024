"""Vector records and their rejects.

A job turns each candidate row into ``id, values, metadata`` and a ``reason``:
``record`` for a row that becomes a vector, otherwise the first rule it
breaks, in this order: ``null_id``, ``null_text``, ``null_price``,
``embedding_failed``, ``non_finite_feature``.  One plan yields both records
and rejects, so records + rejects always equals the candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ["null_id", "null_text", "null_price", "embedding_failed", "non_finite_feature"]
RECORD = "record"


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The first reason whose condition is true, else ``record``; rules follow ``REASONS`` order."""
    ordered = sorted(rules, key=lambda r: REASONS.index(r[0]))
    out = F.lit(RECORD)
    for reason, bad in reversed(ordered):
        out = F.when(F.coalesce(bad, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def spread_before_widening(df: DataFrame) -> DataFrame:
    """Narrow profile rows spread round robin over the shuffle partitions, ready to be padded.

    Adaptive execution sizes an aggregate's output partitions by its narrow
    rows, a few numbers each; padding them to vectors makes every row about
    a hundred times wider, so the coalesced partitions would each write a
    hundred times the advisory size.  An explicit partition count is kept as
    it is, and this shuffle still carries only the narrow rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def candidates(
    df: DataFrame,
    namespace: str,
    id_col: Column,
    values: Column,
    metadata: Column,
    rules: Sequence[tuple[str, Column]],
) -> DataFrame:
    """Every candidate row with its id, vector, metadata struct and reason."""
    reason = first_reason(rules)
    return df.select(
        F.lit(namespace).alias("namespace"),
        id_col.cast("string").alias("id"),
        F.when(reason == F.lit(RECORD), values).alias("values"),
        metadata.alias("metadata"),
        reason.alias("reason"),
    )


def records_of(cands: DataFrame) -> DataFrame:
    """``id, values, metadata`` of the rows that became vectors."""
    return cands.where(F.col("reason") == F.lit(RECORD)).select("id", "values", "metadata")


def rejects_of(cands: DataFrame) -> DataFrame:
    """``namespace, source_id, reason`` of the refused rows."""
    return cands.where(F.col("reason") != F.lit(RECORD)).select(
        "namespace", F.col("id").alias("source_id"), "reason"
    )


def metadata_json(metadata: Column) -> Column:
    """Metadata struct as JSON object text, NULL fields written as ``null``."""
    return F.to_json(metadata, {"ignoreNullFields": "false"})
