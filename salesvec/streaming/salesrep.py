"""Rep performance maintained from a stream of transactions.

The state store keeps exact running totals per (rep, store) pair; each
micro-batch merges the changed pairs into a keyed table by key.  Per-rep
sums, row counts and the exact number of distinct stores (pairs with a
store) follow from that table at any time, and the region store factor is
applied from the static stores table, as in the batch job.  Replaying a
micro-batch after a restart rewrites the same pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesvec.operators import profiles
from salesvec.sources.keyed_table import KeyedTable

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("salesrep_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sales", T.DecimalType(28, 2)),
        T.StructField("value_rows", T.LongType()),
    ]
)


def pairs_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, PAIRS_SCHEMA, ["salesrep_id", "store_id"])


def start(transactions: DataFrame, pairs: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    running = (
        transactions.where(F.col("salesrep_id").isNotNull())
        .groupBy("salesrep_id", "store_id")
        .agg(
            F.count("transaction_id").alias("rows"),
            F.sum("total_value").alias("sales"),
            F.count("total_value").alias("value_rows"),
        )
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        pairs.merge(batch.select(*[batch[f.name].cast(f.dataType) for f in PAIRS_SCHEMA.fields]), batch_id)

    writer = running.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_performance(pairs: KeyedTable, sales_personnel: DataFrame, stores: DataFrame) -> DataFrame:
    """Rep performance of the transactions consumed so far (same shape as the batch job)."""
    totals = pairs.read().groupBy("salesrep_id").agg(
        F.sum("rows").alias("rep_transactions"),
        F.sum("sales").alias("rep_sales"),
        F.sum("value_rows").alias("value_rows"),
        F.count("store_id").alias("unique_stores"),
    )
    return profiles.salesrep_performance_from_totals(sales_personnel, totals, stores, fan_out=True)
