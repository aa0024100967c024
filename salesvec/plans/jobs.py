"""The five vector jobs, each a plan from input tables to candidate rows.

Every job returns the same shape (``namespace, id, values, metadata, reason``;
see ``operators.records``), so the runner, the refresh, the run summary and
the reject report treat them alike.  Vectors are padded to the dimension
only after all joins and aggregates, never before.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvec import DIMENSION
from salesvec.functions import vectors as V
from salesvec.functions.embedding import with_embedding
from salesvec.operators import profiles
from salesvec.operators.records import candidates, spread_before_widening
from salesvec.sources import schemas
from salesvec.sources.tables import SalesTables

# About 250 MB of vectors.
ROWS_PER_LABEL_COPY = 20_000
STORE_SEGMENTATION = "store-segmentation"
SEGMENT_CRITERIA = "segmentcriteria"
LOGISTICS = "logistics"
PRODUCTS = "product_descriptions_2024"
SALES_REPS = "salespersonnel-data"


def store_segmentation(t: SalesTables, dimension: int = DIMENSION, namespace: str = STORE_SEGMENTATION) -> DataFrame:
    """Store sales and demographics: six features per store left after the geography joins."""
    p = profiles.store_sales_profile(t.transactions, t.stores, t.region_density, t.sales_regions)
    features = [
        F.col("total_sales"),
        F.col("total_transactions"),
        F.col("avg_transaction_value"),
        F.col("purchase_frequency"),
        F.col("population_density"),
        F.col("total_population"),
    ]
    metadata = F.struct(
        "store_name", "department", "municipality", V.to_double("area_sq_km").alias("area_sq_km")
    )
    return candidates(
        spread_before_widening(p),
        namespace,
        V.record_id("store_id"),
        V.feature_vector(features, dimension),
        metadata,
        [("non_finite_feature", ~V.all_finite(features))],
    )


def store_logistics(
    t: SalesTables,
    dimension: int = DIMENSION,
    namespace: str = LOGISTICS,
    transactions: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Store throughput: transaction count, mean value, quantity and region per store with sales.

    ``totals`` (``profiles.store_transaction_totals``), if given, are used instead of the transactions.
    """
    if totals is None:
        totals = profiles.store_transaction_totals(t.transactions if transactions is None else transactions)
    return logistics_candidates(profiles.logistics_profile_from_totals(totals, t.stores), dimension, namespace)


def logistics_candidates(p: DataFrame, dimension: int = DIMENSION, namespace: str = LOGISTICS) -> DataFrame:
    """Logistics candidates from a logistics profile."""
    features = [
        F.col("total_transactions"),
        F.col("avg_transaction_value"),
        F.col("total_quantity"),
        F.col("region_id"),
    ]
    return candidates(
        spread_before_widening(p),
        namespace,
        V.record_id("store_id"),
        V.feature_vector(features, dimension),
        F.struct("store_name", "address", "region_id"),
        [("non_finite_feature", ~V.all_finite(features))],
    )


def salesrep(t: SalesTables, dimension: int = DIMENSION, namespace: str = SALES_REPS, fan_out: bool = True) -> DataFrame:
    """Rep performance: sales, transactions, distinct stores and mean sale per rep."""
    p = profiles.salesrep_performance(t.sales_personnel, t.transactions, t.stores, fan_out=fan_out)
    features = [
        F.col("total_sales"),
        F.col("total_transactions"),
        F.col("unique_stores"),
        F.col("avg_sale_value"),
    ]
    return candidates(
        spread_before_widening(p),
        namespace,
        V.record_id("salesrep_id"),
        V.feature_vector(features, dimension),
        F.struct("salesrep_name", "region_id"),
        [("non_finite_feature", ~V.all_finite(features))],
    )


def products(t: SalesTables, dimension: int = DIMENSION, namespace: str = PRODUCTS, embedder=None) -> DataFrame:
    """Product descriptions embedded as text vectors, with catalogue metadata.

    Only rows with both a description and a price reach the embedder.  The
    narrow rows are spread first, since embedding is the costly step.
    """
    src = spread_before_widening(t.products)
    eligible = F.col("description").isNotNull() & F.col("price").isNotNull()
    with_emb = with_embedding(src, F.when(eligible, F.col("description")), embedder)
    metadata = F.struct(
        "product_name",
        V.to_double("price").alias("price"),
        "product_category_id",
        V.text_length("description").alias("description_length"),
    )
    return candidates(
        with_emb,
        namespace,
        V.record_id("product_id"),
        F.col("_embedding"),
        metadata,
        [
            ("null_text", F.col("description").isNull()),
            ("null_price", F.col("price").isNull()),
            ("embedding_failed", F.col("_embedding").isNull()),
        ],
    )


def segment_labels(t: SalesTables) -> DataFrame:
    """Distinct labels (``segment subsegment``) of the criteria rows, with how many share each."""
    flat = profiles.segment_hierarchy_unordered(t.segments, t.subsegments, t.segment_criteria)
    return (
        flat.where(F.col("criteria_id").isNotNull())
        .groupBy(V.segment_label("segment_name", "subsegment_name").alias("label"))
        .agg(F.count(F.lit(1)).alias("criteria"))
    )


def segment_criteria(t: SalesTables, dimension: int = DIMENSION, namespace: str = SEGMENT_CRITERIA, embedder=None) -> DataFrame:
    """Criteria thresholds plus the embedded segment label as hybrid vectors.

    Many criteria share a label, so each distinct label is embedded once and
    joined back, with a copy for each ``ROWS_PER_LABEL_COPY`` of its criteria:
    even one label's rows, wide after the join, spread over tasks.  Rows of a childless segment or subsegment have no criteria
    id and are rejected as ``null_id``.
    """
    flat = profiles.segment_hierarchy_unordered(t.segments, t.subsegments, t.segment_criteria).withColumn(
        "label", V.segment_label("segment_name", "subsegment_name")
    )
    counts = flat.where(F.col("criteria_id").isNotNull()).groupBy("label").count()
    copies = counts.select("label", F.ceil(F.col("count") / ROWS_PER_LABEL_COPY).cast("int").alias("copies"))
    labels = with_embedding(copies, F.col("label"), embedder)
    labels = labels.select("label", "_embedding", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    # The copies' number is narrow, so the hot label's rows may meet it in one place.
    placed = flat.join(copies, "label", "left").withColumn("copy", F.pmod(F.xxhash64("criteria_id"), F.col("copies")).cast("int"))
    joined = placed.join(labels, ["label", "copy"], "left")
    numbers = [V.safe_numeric(c) for c in schemas.THRESHOLDS]
    metadata = F.struct(
        "segment_name",
        "subsegment_name",
        "criteria_id",
        *[V.safe_numeric(c).alias(c) for c in schemas.THRESHOLDS],
        "il_description",
    )
    return candidates(
        joined,
        namespace,
        V.record_id("criteria_id"),
        V.hybrid_vector(numbers, F.col("_embedding"), dimension),
        metadata,
        [
            ("null_id", F.col("criteria_id").isNull()),
            ("embedding_failed", F.col("_embedding").isNull()),
            ("non_finite_feature", ~V.all_finite(numbers)),
        ],
    )


@dataclass(frozen=True)
class VectorJob:
    namespace: str
    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


JOBS = {
    STORE_SEGMENTATION: VectorJob(
        STORE_SEGMENTATION, store_segmentation, ("transactions", "stores", "region_density", "sales_regions")
    ),
    SEGMENT_CRITERIA: VectorJob(SEGMENT_CRITERIA, segment_criteria, ("segments", "subsegments", "segment_criteria")),
    LOGISTICS: VectorJob(LOGISTICS, store_logistics, ("transactions", "stores")),
    PRODUCTS: VectorJob(PRODUCTS, products, ("products",)),
    SALES_REPS: VectorJob(SALES_REPS, salesrep, ("sales_personnel", "transactions", "stores")),
}
