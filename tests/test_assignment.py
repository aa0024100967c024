"""Stores and the segment criteria that they meet."""

from pyspark.sql import functions as F

from salesvec.operators.assignment import FEATURES, assign_segments


def test_criteria_that_reach_many_places_are_not_sent_to_every_task(spark):
    # Criteria row c takes stores with sales from c on; its other ranges are open.
    features = spark.range(40).select(F.col("id").alias("store_id"), *[F.col("id").cast("double").alias(f) for f in FEATURES])
    limits = {f"{side}_{f}": F.lit(None).cast("double") for f in FEATURES for side in ("low", "high")}
    limits["low_total_sales"] = F.col("id").cast("double")
    ranges = spark.range(40).select(F.col("id").alias("criteria_id"), F.lit(1).alias("subsegment_id"), *[c.alias(n) for n, c in limits.items()])
    found = assign_segments(features, ranges)
    assert sorted((r["store_id"], r["criteria_id"]) for r in found.collect()) == [(s, c) for s in range(40) for c in range(s + 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
