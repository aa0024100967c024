"""Groups of similar stores from their segmentation features (k-means).

The six segmentation features span very different ranges (sales in the
thousands, population in the millions), so raw cosine barely tells stores
apart.  They are log-compressed (signed ``log1p``) and standardised before
Spark ML's distributed k-means (k-means|| initialisation, fixed seed) groups
them.  Only the 6-wide features are clustered, never the padded vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

FEATURES = [
    "total_sales",
    "total_transactions",
    "avg_transaction_value",
    "purchase_frequency",
    "population_density",
    "total_population",
]


def _signed_log(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def store_clusters(profile: DataFrame, k: int = 8, seed: int = 17, max_iter: int = 40) -> DataFrame:
    """``store_id, cluster, distance`` for every store with six finite features."""
    finite = F.lit(True)
    for c in FEATURES:
        x = F.col(c).cast("double")
        finite = finite & x.isNotNull() & ~F.isnan(x)
    rows = profile.where(finite).select("store_id", *[_signed_log(c).alias(c) for c in FEATURES])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(rows)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    centers = model.clusterCenters()
    spark = profile.sparkSession
    center_df = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "cluster int, center array<double>")
    out = model.transform(scaled).select("store_id", F.col("cluster").cast("int"), vector_to_array("features").alias("f"))
    out = out.join(F.broadcast(center_df), "cluster")
    distance = F.sqrt(F.aggregate(F.zip_with("f", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.select(F.col("store_id").cast("string").alias("store_id"), "cluster", distance.alias("distance"))
