"""Logistics vectors kept current from a stream of transactions.

Spark's streaming aggregation keeps running per-store totals in its
checkpointed state store; in update mode each micro-batch hands over the
stores whose totals changed.  ``foreachBatch`` merges those totals into a
keyed table and upserts their vectors into the logistics namespace.  Both
writes replace rows by key, so a micro-batch replayed after a restart
changes nothing, and the state store makes sure no transaction is counted
twice or lost.  Late rows simply update their store's totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesvec import DIMENSION
from salesvec.operators import profiles
from salesvec.operators.records import records_of
from salesvec.plans import jobs
from salesvec.sources.keyed_table import KeyedTable
from salesvec.sources.vector_table import VectorTable

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_sales", T.DecimalType(28, 2)),
        T.StructField("value_rows", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
    ]
)


def totals_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, TOTALS_SCHEMA, ["store_id"])


def start(
    transactions: DataFrame,
    stores: DataFrame,
    table: VectorTable,
    totals: KeyedTable,
    checkpoint: str,
    dimension: int = DIMENSION,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``transactions`` is a streaming DataFrame, ``stores`` a static one."""
    running = profiles.store_transaction_totals(transactions)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*[batch[f.name].cast(f.dataType) for f in TOTALS_SCHEMA.fields]).persist()
        try:
            totals.merge(changed, batch_id)
            cands = jobs.logistics_candidates(profiles.logistics_profile_from_totals(changed, stores), dimension)
            table.upsert(jobs.LOGISTICS, records_of(cands))
        finally:
            changed.unpersist()

    writer = running.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_records(totals: KeyedTable, stores: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """The logistics records of the totals consumed so far."""
    profile = profiles.logistics_profile_from_totals(totals.read(), stores)
    return records_of(jobs.logistics_candidates(profile, dimension))
