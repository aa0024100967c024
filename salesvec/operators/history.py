"""Sales features as they were known at past dates, for models that must not see later data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesvec.operators.reports import DAY_MICROS


def _next_month(time: Column) -> Column:
    """The first day, in UTC, of the month after ``time``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def store_feature_history(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's sales features at the start of every month, from the transactions recorded before it.

    Returns ``store_id, as_of, total_sales, total_transactions,
    avg_transaction_value, purchase_frequency``.  Only the latest version of a
    transaction known by then counts.  Months reach from the first after the
    earliest ``recorded_at`` to the first after the latest; a store begins
    with its first known transaction.

    No month looks at old transactions again: a version is added in the month
    it became known and taken off in the month a later one replaced it, and
    running sums of these changes give the features.
    """
    known = transactions.withColumn("as_of", _next_month(F.col("recorded_at")))
    end = known.agg(F.max("as_of").alias("end")).first()["end"]
    version = F.struct("recorded_at", "total_value", "quantity", "purchase_date", "store_id")
    versions = known.groupBy("transaction_id", "as_of").agg(F.max(version).alias("v"))
    replaced = F.lead("as_of").over(Window.partitionBy("transaction_id").orderBy("as_of"))
    change = lambda when, rows: F.struct(when.alias("as_of"), F.lit(rows).alias("rows"))
    changes = (
        versions.withColumn("replaced", replaced)
        .select("v.*", F.explode(F.array(change(F.col("as_of"), 1), change(F.col("replaced"), -1))).alias("change"))
        .select("store_id", "purchase_date", "total_value", "change.*")
        .where(F.col("as_of").isNotNull() & F.col("store_id").isNotNull())
    )
    days = changes.groupBy("store_id", "purchase_date", "as_of").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("total_value").isNotNull(), F.col("rows"))).alias("values"),
        F.sum(F.when(F.col("rows") > 0, F.col("total_value")).otherwise(-F.col("total_value"))).alias("sales"),
    )
    # A purchase date counts from its first transaction on, for as long as one is left.
    on_day = F.sum("rows").over(Window.partitionBy("store_id", "purchase_date").orderBy("as_of"))
    active = (F.col("on_day") > 0).cast("int") - (F.col("on_day") > F.col("rows")).cast("int")
    months = (
        days.withColumn("on_day", on_day)
        .groupBy("store_id", "as_of")
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "values", "sales")],
            F.coalesce(F.sum(F.when(F.col("purchase_date").isNotNull(), active)), F.lit(0)).alias("days"),
        )
        .join(stores.select("store_id"), "store_id")
    )
    store = Window.partitionBy("store_id").orderBy("as_of")
    totals = months.select(
        "store_id",
        "as_of",
        F.add_months(F.coalesce(F.lead("as_of").over(store), F.add_months(F.lit(end).cast("date"), 1)), -1).alias("until"),
        *[F.sum(c).over(store).alias(c) for c in ("rows", "values", "sales", "days")],
    )
    sales = F.when(F.col("values") > 0, F.col("sales"))
    return totals.where(F.col("rows") > 0).select(
        "store_id",
        F.explode(F.expr("sequence(as_of, until, interval 1 month)")).alias("as_of"),
        sales.cast("decimal(28,2)").alias("total_sales"),
        F.col("rows").alias("total_transactions"),
        F.try_divide(sales.cast("double"), F.col("values").cast("double")).alias("avg_transaction_value"),
        F.col("days").alias("purchase_frequency"),
    )
