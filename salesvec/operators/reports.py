"""Reports and cleaning steps over transactions, products and segment rules.

All are single-pass aggregations or key joins.  Per-store and per-rep
aggregates are combined map-side before the shuffle, so a hot store costs
one partial row per task, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesvec.sources import schemas

DAY_MICROS = 86_400_000_000


def _event_day_micros(purchase_date: Column, plus_days: int = 0) -> Column:
    """Midnight UTC of ``purchase_date + plus_days`` as microseconds since the epoch."""
    return (F.unix_date(purchase_date).cast("long") + F.lit(plus_days)) * F.lit(DAY_MICROS)


def transactions_latest_version(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id: the version recorded last.

    Ties on recorded_at go to the greater total_value, then the greater
    quantity (NULL lowest); the remaining columns only make the choice
    deterministic.  A hash aggregate with map-side combine, no sort.
    """
    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    order = F.struct("recorded_at", "total_value", "quantity", "store_id", "salesrep_id", "purchase_date")
    latest = transactions.groupBy("transaction_id").agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


QUARANTINE_REASONS = [
    "null_store_id",
    "unknown_store",
    "null_total_value",
    "null_purchase_date",
    "null_quantity",
    "unknown_salesrep",
]


def transaction_checks(transactions: DataFrame, stores: DataFrame, sales_personnel: DataFrame) -> DataFrame:
    """Every transaction with ``reason``: its first failing rule, NULL when it passes."""
    store_keys = stores.select("store_id").distinct().withColumn("_store", F.lit(True))
    rep_keys = sales_personnel.select("salesrep_id").distinct().withColumn("_rep", F.lit(True))
    flagged = transactions.join(store_keys, "store_id", "left").join(rep_keys, "salesrep_id", "left")
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("null_store_id"))
        .when(F.col("_store").isNull(), F.lit("unknown_store"))
        .when(F.col("total_value").isNull(), F.lit("null_total_value"))
        .when(F.col("purchase_date").isNull(), F.lit("null_purchase_date"))
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("salesrep_id").isNotNull() & F.col("_rep").isNull(), F.lit("unknown_salesrep"))
    )
    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    return flagged.select(*cols, reason.alias("reason"))


def late_transaction_report(transactions: DataFrame) -> DataFrame:
    """Per purchase month: rows, rows two or more days late, and the greatest lag in whole days."""
    tx = transactions.where(F.col("purchase_date").isNotNull())
    lag = F.unix_micros("recorded_at") - _event_day_micros(F.col("purchase_date"))
    return (
        tx.select(F.trunc("purchase_date", "month").alias("month"), lag.alias("_lag"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") >= F.lit(2 * DAY_MICROS)).alias("late_rows"),
            F.floor(F.max("_lag") / F.lit(DAY_MICROS)).cast("int").alias("max_lag_days"),
        )
    )


def on_time(lateness_days: int = 3) -> Column:
    """True when a row was recorded before midnight UTC at the start of purchase_date + lateness."""
    return F.unix_micros("recorded_at") < _event_day_micros(F.col("purchase_date"), lateness_days)


def daily_store_sales(transactions: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per (store, purchase day): exact sales and rows, counting only rows that arrived in time."""
    tx = transactions.where(
        F.col("store_id").isNotNull() & F.col("purchase_date").isNotNull() & on_time(lateness_days)
    )
    return tx.groupBy("store_id", "purchase_date").agg(
        F.sum("total_value").cast("decimal(28,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("transactions"),
    )


def monthly_store_sales(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (store, month) for known stores: exact sales, rows and distinct active days."""
    tx = transactions.where(F.col("purchase_date").isNotNull() & F.col("store_id").isNotNull())
    monthly = tx.groupBy("store_id", F.trunc("purchase_date", "month").alias("month")).agg(
        F.sum("total_value").cast("decimal(28,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("purchase_date").alias("active_days"),
    )
    return monthly.join(stores.select("store_id").distinct(), "store_id", "left_semi")


def regional_sales_rollup(transactions: DataFrame, stores: DataFrame, sales_regions: DataFrame) -> DataFrame:
    """Sales by (department, municipality), by department, and in total.

    Transactions are first reduced per store (exact sum, rows); the store's
    region names are joined to those few rows, and the rollup runs over
    them.  Distinct stores add up exactly because each store sits in one
    region.  A NULL name is its own group, told apart from a rolled-up level
    by the grouping level.  Each store row is one store, so counting rows
    counts distinct stores without a distinct aggregation.
    """
    per_store = (
        transactions.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_value").alias("_sales"), F.count(F.lit(1)).alias("_rows"))
    )
    geo = stores.where(F.col("region_id").isNotNull()).select("store_id", "region_id").join(
        sales_regions, "region_id", "inner"
    )
    joined = per_store.join(geo, "store_id", "inner")
    rolled = joined.rollup("department", "municipality").agg(
        (F.grouping("department") + F.grouping("municipality")).alias("level"),
        F.sum("_sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("_rows").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("stores"),
    )
    return rolled.select(
        F.col("level").cast("int").alias("level"),
        "department",
        "municipality",
        "total_sales",
        "transactions",
        F.col("stores").cast("long").alias("stores"),
    )


def salesrep_region_ranking(sales_personnel: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reps ranked within their region by true total sales; equal sales share a rank."""
    totals = (
        transactions.where(F.col("salesrep_id").isNotNull())
        .groupBy("salesrep_id")
        .agg(F.sum("total_value").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    reps = sales_personnel.where(F.col("region_id").isNotNull()).select("salesrep_id", "region_id")
    joined = reps.join(totals, "salesrep_id", "inner")
    w = Window.partitionBy("region_id").orderBy(F.col("total_sales").desc())
    return joined.select(
        "region_id",
        "salesrep_id",
        F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("region_id")).cast("int").alias("reps_in_region"),
    )


def product_category_profile(products: DataFrame) -> DataFrame:
    """Per category: products, how many can be embedded, mean price and description length."""
    has_token = F.col("description").rlike(r"[\p{L}\p{Nd}]")
    embeddable = F.col("price").isNotNull() & F.coalesce(has_token, F.lit(False))
    return products.groupBy("product_category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(embeddable).alias("embeddable"),
        F.try_divide(F.sum("price").cast("double"), F.count("price").cast("double")).alias("avg_price"),
        F.avg(F.length("description").cast("double")).alias("avg_description_length"),
    )


def segment_criteria_coverage(segments: DataFrame, subsegments: DataFrame, segment_criteria: DataFrame) -> DataFrame:
    """Per segment: subsegments, empty ones, criteria, criteria with NULL thresholds, inverted ranges."""
    any_null = F.lit(False)
    for c in schemas.THRESHOLDS:
        any_null = any_null | F.col(c).isNull()
    inverted = F.lit(False)
    for lo, hi in [("vac_min", "vac_max"), ("fc_min", "fc_max"), ("ac_min", "ac_max"), ("vmc_min", "vmc_max")]:
        inverted = inverted | F.coalesce(F.col(lo) > F.col(hi), F.lit(False))
    per_sub = (
        segment_criteria.where(F.col("subsegment_id").isNotNull())
        .groupBy("subsegment_id")
        .agg(
            F.count(F.lit(1)).alias("_criteria"),
            F.count_if(any_null).alias("_with_nulls"),
            F.count_if(inverted).alias("_inverted"),
        )
    )
    subs = subsegments.join(per_sub, "subsegment_id", "left")
    per_seg = subs.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("subsegments"),
        F.count_if(F.col("_criteria").isNull()).alias("empty_subsegments"),
        F.coalesce(F.sum("_criteria"), F.lit(0)).alias("criteria"),
        F.coalesce(F.sum("_with_nulls"), F.lit(0)).alias("with_nulls"),
        F.coalesce(F.sum("_inverted"), F.lit(0)).alias("inverted"),
    )
    out = segments.select("segment_id").join(per_seg, "segment_id", "left")
    return out.select(
        "segment_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["subsegments", "empty_subsegments", "criteria", "with_nulls", "inverted"]],
    )


def approx_distinct(df: DataFrame, key: str, col: str, name: str = "distinct", log_size: int = 14) -> DataFrame:
    """Per non-NULL ``key``: the number of distinct non-NULL ``col`` values from a theta sketch.

    A sketch holds up to ``2 ** log_size`` values; counts below half of that
    are exact, greater ones are off by less than 1 % as a rule.
    """
    sketch = F.theta_sketch_agg(F.col(col).cast("string"), log_size)
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(sketch.alias("_sketch"))
    return counted.select(key, F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias(name))


def approx_salesrep_unique_stores(sales_personnel: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per rep with transactions: exact rows and an estimate of distinct stores (exact for small numbers)."""
    tx = transactions.where(F.col("salesrep_id").isNotNull())
    rows = tx.groupBy("salesrep_id").agg(F.count(F.lit(1)).alias("transactions"))
    stores = approx_distinct(tx, "salesrep_id", "store_id", name="unique_stores")
    per_rep = rows.join(stores, "salesrep_id", "inner")
    return sales_personnel.select("salesrep_id").join(per_rep, "salesrep_id", "inner").select(
        "salesrep_id", F.col("transactions").cast("long"), F.col("unique_stores").cast("long")
    )
