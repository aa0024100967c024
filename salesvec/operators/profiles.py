"""Per-entity profiles behind the vectors: joins and aggregations.

Transactions are always aggregated to their entity key *before* they meet a
dimension table.  The dimension keys are unique, so an inner join after the
aggregate keeps exactly the groups the join-then-aggregate form would keep,
while the shuffle carries one partial row per key and task instead of every
transaction, and a hot store is combined map-side before any exchange.
Small fixed-size dimensions (regions, densities) are broadcast by Spark's
size-checked automatic broadcast; growing ones (stores, reps) are left to the
planner and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvec.operators.ordering import with_position
from salesvec.sources import schemas


def _mean(total: str, n: str) -> F.Column:
    """Exact decimal sum divided by the count of non-NULL values, as double."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def store_transaction_totals(transactions: DataFrame, distinct_days: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Per store_id (and ``by``): rows, exact sum and count of non-NULL values, quantity, optionally distinct days."""
    aggs = [
        F.count("transaction_id").alias("total_transactions"),
        F.sum("total_value").alias("total_sales"),
        F.count("total_value").alias("value_rows"),
        F.sum("quantity").alias("total_quantity"),
    ]
    if distinct_days:
        aggs.append(F.count_distinct("purchase_date").alias("purchase_frequency"))
    return transactions.where(F.col("store_id").isNotNull()).groupBy("store_id", *by).agg(*aggs)


def added_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """The per-store totals of two disjoint sets of transactions, added up (without distinct days)."""
    names = ["total_transactions", "total_sales", "value_rows", "total_quantity"]
    both = totals.select("store_id", *names).unionByName(more.select("store_id", *names))
    return both.groupBy("store_id").agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in names])


def store_logistics_profile(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store with sales: transaction count, mean value and quantity, with address and region."""
    return logistics_profile_from_totals(store_transaction_totals(transactions), stores)


def logistics_profile_from_totals(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """The logistics profile from per-store totals (``store_transaction_totals`` shape)."""
    return totals.join(stores, "store_id", "inner").select(
        "store_id",
        "store_name",
        F.col("total_transactions").cast("long").alias("total_transactions"),
        _mean("total_sales", "value_rows").alias("avg_transaction_value"),
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "address",
        "region_id",
    )


def store_geography(stores: DataFrame, region_density: DataFrame, sales_regions: DataFrame) -> DataFrame:
    """Stores with their density and region names; unmatched or NULL regions vanish."""
    density = region_density.withColumnRenamed("density_id", "region_id")
    return (
        stores.where(F.col("region_id").isNotNull())
        .join(density, "region_id", "inner")
        .join(sales_regions, "region_id", "inner")
        .select(
            "store_id",
            "store_name",
            "region_id",
            "department",
            "municipality",
            "population_density",
            "total_population",
            "area_sq_km",
        )
    )


def store_sales_profile(
    transactions: DataFrame,
    stores: DataFrame,
    region_density: DataFrame,
    sales_regions: DataFrame,
    approximate_days: bool = False,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Per store left after the geography joins: sales totals, activity and geography.

    ``approximate_days`` estimates the distinct purchase-day count with
    HyperLogLog++ (``relative_sd``), exact for small counts, instead of an
    exact distinct count.
    """
    totals = store_transaction_totals(transactions, distinct_days=not approximate_days)
    if approximate_days:
        from salesvec.operators.reports import approx_distinct

        days = approx_distinct(transactions, "store_id", "purchase_date", name="purchase_frequency")
        totals = totals.join(days, "store_id", "inner")
    geo = store_geography(stores, region_density, sales_regions)
    return totals.join(geo, "store_id", "inner").select(
        "store_id",
        "store_name",
        F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
        _mean("total_sales", "value_rows").alias("avg_transaction_value"),
        F.col("purchase_frequency").cast("long").alias("purchase_frequency"),
        "population_density",
        "total_population",
        "area_sq_km",
        "department",
        "municipality",
    )


def stores_per_region(stores: DataFrame) -> DataFrame:
    """Number of stores rows per non-NULL region_id."""
    return stores.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(F.count(F.lit(1)).alias("stores_in_region"))


def rep_transaction_totals(transactions: DataFrame) -> DataFrame:
    """Per salesrep_id: rows, exact sum and count of non-NULL values, distinct stores."""
    return (
        transactions.where(F.col("salesrep_id").isNotNull())
        .groupBy("salesrep_id")
        .agg(
            F.count("transaction_id").alias("rep_transactions"),
            F.sum("total_value").alias("rep_sales"),
            F.count("total_value").alias("value_rows"),
            F.count_distinct("store_id").alias("unique_stores"),
        )
    )


def salesrep_performance(
    sales_personnel: DataFrame, transactions: DataFrame, stores: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Per rep with sales and at least one store in its region.

    The warehouse query pairs every transaction of a rep with every store of
    the rep's region, which multiplies sums and counts by that store count
    ``k`` and leaves the mean and the distinct count unchanged.  Here the
    transactions are aggregated per rep and the stores counted per region,
    then both joined to the rep and multiplied: the same numbers without the
    transactions-times-stores join.  ``fan_out=False`` keeps the same reps
    but reports the true, unscaled sums and counts.
    """
    return salesrep_performance_from_totals(sales_personnel, rep_transaction_totals(transactions), stores, fan_out)


def salesrep_performance_from_totals(
    sales_personnel: DataFrame, totals: DataFrame, stores: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Rep performance from per-rep totals (``rep_transaction_totals`` shape)."""
    k = stores_per_region(stores)
    joined = sales_personnel.join(totals, "salesrep_id", "inner").join(k, "region_id", "inner")
    factor = F.col("stores_in_region") if fan_out else F.lit(1)
    return joined.select(
        "salesrep_id",
        "salesrep_name",
        "region_id",
        (F.col("rep_sales") * factor.cast("decimal(20,0)")).cast("decimal(38,2)").alias("total_sales"),
        (F.col("rep_transactions") * factor).cast("long").alias("total_transactions"),
        F.col("unique_stores").cast("long").alias("unique_stores"),
        _mean("rep_sales", "value_rows").alias("avg_sale_value"),
    )


def salesrep_store_fanout(sales_personnel: DataFrame, transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Per rep: stores in its region, its transactions, and their product (rows of the literal join)."""
    counts = transactions.where(F.col("salesrep_id").isNotNull()).groupBy("salesrep_id").agg(
        F.count(F.lit(1)).alias("rep_transactions")
    )
    k = stores_per_region(stores)
    joined = sales_personnel.join(counts, "salesrep_id", "left").join(k, "region_id", "left")
    stores_in_region = F.coalesce(F.col("stores_in_region"), F.lit(0)).cast("long")
    rep_tx = F.coalesce(F.col("rep_transactions"), F.lit(0)).cast("long")
    return joined.select(
        "salesrep_id",
        "region_id",
        stores_in_region.alias("stores_in_region"),
        rep_tx.alias("rep_transactions"),
        (stores_in_region * rep_tx).alias("joined_rows"),
    )


def segment_hierarchy(segments: DataFrame, subsegments: DataFrame, segment_criteria: DataFrame) -> DataFrame:
    """Segments, subsegments and criteria flattened, childless parents kept with NULLs.

    ``position`` is the 1-based place in ascending (segment, subsegment,
    criteria) order, NULLs last, computed by a distributed sort.
    """
    flat = segment_hierarchy_unordered(segments, subsegments, segment_criteria)
    order = [
        F.col("segment_id").asc_nulls_last(),
        F.col("subsegment_id").asc_nulls_last(),
        F.col("criteria_id").asc_nulls_last(),
    ]
    cols = ["segment_id", "segment_name", "subsegment_id", "subsegment_name", "criteria_id"]
    cols += schemas.THRESHOLDS + ["il_description"]
    return with_position(flat.select(*cols), order).select("position", *cols)


def segment_hierarchy_unordered(segments: DataFrame, subsegments: DataFrame, segment_criteria: DataFrame) -> DataFrame:
    """The flattened hierarchy without the global position, for the vector job."""
    crit = segment_criteria.where(F.col("subsegment_id").isNotNull())
    return segments.join(subsegments, "segment_id", "left").join(crit, "subsegment_id", "left")


def join_drop_report(
    transactions: DataFrame,
    stores: DataFrame,
    region_density: DataFrame,
    sales_regions: DataFrame,
    sales_personnel: DataFrame,
) -> DataFrame:
    """Entities each vector job loses to an inner join, with the first reason.

    Presence flags come from distinct key sets joined back to the entity
    tables, so no transaction row is carried past its key.
    """
    store_keys = transactions.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    rep_keys = transactions.where(F.col("salesrep_id").isNotNull()).select("salesrep_id").distinct()
    density_keys = region_density.select(F.col("density_id").alias("region_id")).distinct()
    region_keys = sales_regions.select("region_id").distinct()
    store_regions = stores.where(F.col("region_id").isNotNull()).select("region_id").distinct()

    flagged = (
        stores.select("store_id", "region_id")
        .join(store_keys.withColumn("_tx", F.lit(True)), "store_id", "left")
        .join(density_keys.withColumn("_density", F.lit(True)), "region_id", "left")
        .join(region_keys.withColumn("_region", F.lit(True)), "region_id", "left")
    )
    seg_reason = (
        F.when(F.col("_tx").isNull(), F.lit("no_transactions"))
        .when(F.col("_density").isNull(), F.lit("no_density"))
        .when(F.col("_region").isNull(), F.lit("no_region"))
    )
    segmentation = flagged.select(
        F.lit("store-segmentation").alias("job"), F.col("store_id").alias("entity_id"), seg_reason.alias("reason")
    )
    logistics = flagged.select(
        F.lit("logistics").alias("job"),
        F.col("store_id").alias("entity_id"),
        F.when(F.col("_tx").isNull(), F.lit("no_transactions")).alias("reason"),
    )
    reps = (
        sales_personnel.select("salesrep_id", "region_id")
        .join(rep_keys.withColumn("_tx", F.lit(True)), "salesrep_id", "left")
        .join(store_regions.withColumn("_stores", F.lit(True)), "region_id", "left")
        .select(
            F.lit("salespersonnel-data").alias("job"),
            F.col("salesrep_id").alias("entity_id"),
            F.when(F.col("_tx").isNull(), F.lit("no_transactions"))
            .when(F.col("_stores").isNull(), F.lit("no_store_in_region"))
            .alias("reason"),
        )
    )
    return segmentation.unionByName(logistics).unionByName(reps).where(F.col("reason").isNotNull())
