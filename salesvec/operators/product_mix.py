"""What groups of stores buy, by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def store_category_sales(transactions: DataFrame, stores: DataFrame, sale_products: DataFrame, products: DataFrame) -> DataFrame:
    """``store_id, product_category_id, sales`` of known stores and products.

    Sales are added up by store and product before products give their category.
    """
    sold = transactions.join(sale_products, "transaction_id").groupBy("store_id", "product_id").agg(F.sum("total_value").alias("sales"))
    return (
        sold.join(stores.select("store_id"), "store_id", "left_semi")
        .join(products.select("product_id", "product_category_id"), "product_id")
        .groupBy("store_id", "product_category_id")
        .agg(F.sum("sales").cast("decimal(28,2)").alias("sales"))
    )


def subsegment_mix(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Per subsegment and category: buying stores, sales, their share, and the share among all stores.

    ``sales`` is as ``store_category_sales`` returns it.  ``members`` names the
    stores of each subsegment; a store may be in several and counts fully in
    each, but once however often it is named.  A null category is one of its
    own.  Shares are null where a sum is missing or the total is null or zero.
    """

    by_category = [F.count(F.lit(1)).alias("stores"), F.sum("sales").cast("decimal(28,2)").alias("total_sales")]
    share = lambda total: F.try_divide(F.col("total_sales").cast("double"), total.cast("double"))
    once = members.select("subsegment_id", "store_id").distinct()
    own = sales.join(once, "store_id").groupBy("subsegment_id", "product_category_id").agg(*by_category)
    own = own.withColumn("share", share(F.sum("total_sales").over(Window.partitionBy("subsegment_id"))))
    total = sales.agg(F.sum("sales").alias("total")).first()["total"]
    every = sales.groupBy(F.col("product_category_id").alias("category")).agg(*by_category)
    every = every.select("category", share(F.lit(total)).alias("overall_share"))
    return own.join(every, F.col("product_category_id").eqNullSafe(F.col("category")), "left").select(
        "subsegment_id", "product_category_id", "stores", "total_sales", "share", "overall_share"
    )
