"""Which segment criteria each store meets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvec.operators.profiles import store_transaction_totals

FEATURES = ["total_sales", "total_transactions", "avg_transaction_value", "purchase_frequency", "population_density"]
BINS = 16


def store_features(transactions: DataFrame, stores: DataFrame, region_density: DataFrame) -> DataFrame:
    """``store_id`` and the ``FEATURES`` of every store with sales; the density is null where unknown."""
    totals = store_transaction_totals(transactions, distinct_days=True)
    density = region_density.select(F.col("density_id").alias("region_id"), "population_density")
    mean = F.try_divide(F.col("total_sales").cast("double"), F.col("value_rows").cast("double"))
    return (
        totals.join(stores.select("store_id", "region_id"), "store_id")
        .join(density, "region_id", "left")
        .withColumn("avg_transaction_value", mean)
        .select("store_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    )


def criteria_ranges(criteria: DataFrame, meanings: DataFrame) -> DataFrame:
    """``criteria`` with the range ``low_<feature>`` to ``high_<feature>`` for each of the ``FEATURES``.

    ``meanings`` says for each threshold column what it bounds and in which
    unit; it has a row for each threshold at most.  Criteria without any
    threshold are left out.
    """
    known = [m for m in meanings.collect() if m["threshold"] in criteria.columns]

    def bound(feature: str, kind: str) -> Column:
        values = [F.col(m["threshold"]).cast("double") * m["unit"] for m in known if (m["feature"], m["bound"]) == (feature, kind)]
        tightest = F.array_max if kind == "min" else F.array_min
        return tightest(F.array_compact(F.array(*values))) if values else F.lit(None).cast("double")

    ranges = {f"{side}_{f}": bound(f, kind) for f in FEATURES for side, kind in (("low", "min"), ("high", "max"))}
    return criteria.select("*", *[c.alias(name) for name, c in ranges.items()]).where(F.coalesce(*ranges).isNotNull())


def assign_segments(features: DataFrame, ranges: DataFrame) -> DataFrame:
    """``store_id, criteria_id, subsegment_id`` for each store within all ranges of a criteria row, limits included.

    An unknown feature is only within an open range.  Stores and criteria meet
    in a grid over the two features that tell them apart best, cut at the
    stores' own quantiles, so only pairs that agree in both are compared.
    Both sides are shuffled by their place in the grid: a criteria row has a
    copy in each place that it reaches, too many to be sent to every task.
    ``features`` and ``ranges`` are read twice, so pass staged tables.
    """
    shares = [i / BINS for i in range(1, BINS)]
    cuts = features.agg(*[F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES]).first()

    def place(value: Column, feature: str) -> Column:
        edges = F.array(*map(F.lit, sorted(set(cuts[feature] or [])))).cast("array<double>")
        return F.size(F.filter(edges, lambda edge: edge < value))

    def places(feature: str) -> Column:
        """The bins that a range reaches into; unknown values have bin -1."""
        low, high = F.col(f"low_{feature}"), F.col(f"high_{feature}")
        first = F.when(low.isNull() & high.isNull(), -1).when(low.isNull(), 0).otherwise(place(low, feature))
        last = F.when(high.isNull(), BINS).otherwise(place(high, feature))
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    reach = ranges.agg(*[F.avg(F.size(places(f))).alias(f) for f in FEATURES]).first()
    x, y = sorted(FEATURES, key=lambda f: (reach[f] or 0, f))[:2]
    at = lambda f: F.when(F.col(f).isNull(), -1).otherwise(place(F.col(f), f))
    stores = features.withColumns({"_x": at(x), "_y": at(y)})
    limits = [f"{side}_{f}" for f in FEATURES for side in ("low", "high")]
    cells = ranges.select("criteria_id", "subsegment_id", *limits, F.explode(places(x)).alias("_x"), places(y).alias("_ys"))
    cells = cells.withColumn("_y", F.explode("_ys")).drop("_ys")
    within = F.lit(True)
    for f in FEATURES:
        for limit, holds in ((F.col(f"low_{f}"), F.col(f) >= F.col(f"low_{f}")), (F.col(f"high_{f}"), F.col(f) <= F.col(f"high_{f}"))):
            within = within & (limit.isNull() | F.coalesce(holds, F.lit(False)))
    # A set number of partitions, as the few bytes of both sides say nothing about the many pairs they make.
    parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stores, cells = [side.repartition(parts, "_x", "_y") for side in (stores, cells)]
    return stores.join(cells.hint("merge"), ["_x", "_y"]).where(within).select("store_id", "criteria_id", "subsegment_id")
