"""Daily store sales from a transaction stream with a lateness bound.

Only rows recorded before midnight UTC at the start of purchase_date plus
the lateness are counted.  That is a rule of each row alone, so the result
does not depend on the order in which rows arrive.  Spark keeps the running
sums in its checkpointed state, without a watermark, which could drop an
on-time row that arrives behind a later day.  Each micro-batch merges the days
it changed into a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesvec.operators.reports import on_time
from salesvec.sources.keyed_table import KeyedTable

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("total_sales", T.DecimalType(28, 2)),
        T.StructField("transactions", T.LongType()),
    ]
)


def daily_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, DAILY_SCHEMA, ["store_id", "purchase_date"])


def start(
    transactions: DataFrame, daily: KeyedTable, checkpoint: str, lateness_days: int = 3, available_now: bool = True
) -> StreamingQuery:
    rows = transactions.where(F.col("store_id").isNotNull() & F.col("purchase_date").isNotNull() & on_time(lateness_days))
    sums = rows.groupBy("store_id", "purchase_date").agg(
        F.sum("total_value").cast("decimal(28,2)").alias("total_sales"), F.count(F.lit(1)).alias("transactions")
    )
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(daily.merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
