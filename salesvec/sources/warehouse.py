"""Reading job inputs from an external SQL warehouse over JDBC, in parallel key ranges.

Each input is a table (or a query) of the warehouse.  With a numeric key
column the read is split into ``num_partitions`` ranges of that key, each a
separate JDBC query run by its own task, so the transfer is parallel and no
single task or the driver holds a whole table.  The key's bounds come from
one small ``MIN``/``MAX`` query that the warehouse answers; rows outside the
bounds still land in the first or last range, so nothing is lost.  The
result is cast to the declared schema of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvec.sources import schemas

# The key column to split each input on.
JOB_INPUTS = {
    "transactions": "transaction_id",
    "stores": "store_id",
    "sales_regions": "region_id",
    "region_density": "density_id",
    "sales_personnel": "salesrep_id",
    "products": "product_id",
    "segments": "segment_id",
    "subsegments": "subsegment_id",
    "segment_criteria": "criteria_id",
}


def key_bounds(spark: SparkSession, url: str, source: str, key: str, properties: dict) -> tuple[int, int] | None:
    """``MIN`` and ``MAX`` of ``key`` in ``source``, computed by the warehouse."""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}", **properties)
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return None
    return int(bounds[0]), int(bounds[1])


def read_input(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    source: str,
    num_partitions: int,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read job input ``name`` from the warehouse table ``source`` in ``num_partitions`` key ranges."""
    key = JOB_INPUTS[name]
    schema = schemas.TABLES[name]
    reader = spark.read.format("jdbc").options(url=url, fetchsize=str(fetch_size), **properties)
    bounds = key_bounds(spark, url, source, key, properties)
    if bounds is None:
        df = reader.option("dbtable", source).load()
    else:
        lo, hi = bounds
        df = (
            reader.option("dbtable", source)
            .option("partitionColumn", key)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(max(1, min(num_partitions, hi - lo + 1))))
            .load()
        )
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_inputs(
    spark: SparkSession, url: str, properties: dict, sources: dict[str, str], num_partitions: int, **kwargs
) -> dict[str, DataFrame]:
    """Several job inputs at once; ``sources`` maps each input name to its warehouse table."""
    return {n: read_input(spark, url, n, properties, source, num_partitions, **kwargs) for n, source in sources.items()}
