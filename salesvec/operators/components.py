"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvec.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest id reachable.  Each turn hangs every node's
    neighbours under its smallest one, first the greater, then the smaller
    neighbours, until all links point at the smallest id of their component.
    Nothing is gathered by node, so one node may have any number of links.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "components"
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        under = hung.groupBy("a").agg(F.min("b").alias("m"))
        hung = hung.join(under, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(under)
        edges = staged(hung.distinct(), "components")
