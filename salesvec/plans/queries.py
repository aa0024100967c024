"""Runnable queries: each takes a Spark session and a data folder and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet``.  Queries that run a
vector job also perform its side effects (rejects written, vector table
ensured and upserted, counts logged) in a fresh folder under the session's
shared folder, and return rows read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvec.functions import vectors as V
from salesvec.functions.embedding import RecordedEmbeddings, embed_text
from salesvec.operators import assignment, clusters, history, product_mix, profiles, reports
from salesvec.operators.records import records_of
from salesvec.plans import incremental, jobs, refresh
from salesvec.plans.runner import run_job
from salesvec.session import run_dir, staged
from salesvec.sources import export, schemas
from salesvec.sources.tables import SalesTables
from salesvec.sources.vector_table import VectorTable


def _tables(spark: SparkSession, sf_dir: str) -> SalesTables:
    return SalesTables(spark, sf_dir)


def _run_vector_job(spark: SparkSession, sf_dir: str, namespace: str, name: str, **job_args) -> DataFrame:
    work = run_dir(spark, name)
    table = VectorTable(spark, f"{work}/vector_table")
    result = run_job(spark, namespace, _tables(spark, sf_dir), table, work, **job_args)
    return result.records


# -- profiles ------------------------------------------------------------------
def store_logistics_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.store_logistics_profile(t.transactions, t.stores)


def store_sales_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.store_sales_profile(t.transactions, t.stores, t.region_density, t.sales_regions)


def approx_store_sales_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.store_sales_profile(
        t.transactions, t.stores, t.region_density, t.sales_regions, approximate_days=True, relative_sd=0.01
    )


def store_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.store_geography(t.stores, t.region_density, t.sales_regions)


def salesrep_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.salesrep_performance(t.sales_personnel, t.transactions, t.stores, fan_out=True)


def salesrep_store_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.salesrep_store_fanout(t.sales_personnel, t.transactions, t.stores)


def segment_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.segment_hierarchy(t.segments, t.subsegments, t.segment_criteria)


def segment_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.segment_labels(_tables(spark, sf_dir)).select("label", F.col("criteria").cast("long"))


def cleaned_segment_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    crit = _tables(spark, sf_dir).segment_criteria
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in schemas.THRESHOLDS)
    return crit.select(
        "criteria_id",
        *[V.safe_numeric(c).alias(c) for c in schemas.THRESHOLDS],
        nulls.cast("int").alias("nulls"),
    )


def description_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One embedding per distinct description: group first, embed each text once."""
    products = _tables(spark, sf_dir).products
    distinct = products.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("products")
    )
    return distinct.select("description", "products", embed_text("description").alias("values"))


# -- vector jobs ---------------------------------------------------------------
def store_logistics_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run_vector_job(spark, sf_dir, jobs.LOGISTICS, "store_logistics_vectors")


def store_segmentation_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run_vector_job(spark, sf_dir, jobs.STORE_SEGMENTATION, "store_segmentation_vectors")


def salesrep_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run_vector_job(spark, sf_dir, jobs.SALES_REPS, "salesrep_vectors")


def salesrep_vectors_unscaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rep vectors with true sums and counts; computed only, not written to the table."""
    return records_of(jobs.salesrep(_tables(spark, sf_dir), fan_out=False))


def product_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run_vector_job(spark, sf_dir, jobs.PRODUCTS, "product_vectors")


def segment_criteria_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run_vector_job(spark, sf_dir, jobs.SEGMENT_CRITERIA, "segment_criteria_vectors")


# -- the shared vector table ------------------------------------------------------
def _seeded_table(spark: SparkSession, t: SalesTables, work: str) -> VectorTable:
    """A vector table whose content is the given stored rows."""
    table = VectorTable(spark, f"{work}/vector_table")
    table.ensure()
    table.import_records(t.vector_records)
    return table


def refresh_all_namespaces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the five jobs into a table that starts as the stored vector rows; return the table."""
    t = _tables(spark, sf_dir)
    work = run_dir(spark, "refresh_all_namespaces")
    table = _seeded_table(spark, t, work)
    refresh.refresh_all(spark, t, table, work)
    return table.read()


def refresh_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A refresh stopped inside its third namespace, then restarted with the same run id.

    The jobs run one by one, so the stop leaves two namespaces committed, one
    written but not committed, and two not begun.
    """
    t = _tables(spark, sf_dir)
    work = run_dir(spark, "refresh_resume_after_stop")
    table = _seeded_table(spark, t, work)
    run_id = "refresh-1"

    def stop_in_third(namespace: str, phase: str) -> None:
        if phase == "written" and len(table.committed_by(run_id)) == 2:
            raise refresh.StopRequested(namespace)

    try:
        refresh.refresh_all(spark, t, table, f"{work}/attempt-1", run_id=run_id, stop_hook=stop_in_third, concurrency=1)
    except refresh.StopRequested:
        pass
    refresh.refresh_all(spark, t, table, f"{work}/attempt-2", run_id=run_id)
    return table.read()


def vector_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored rows after an upsert of the logistics records into namespace logistics."""
    t = _tables(spark, sf_dir)
    work = run_dir(spark, "vector_upsert")
    table = _seeded_table(spark, t, work)
    table.upsert(jobs.LOGISTICS, records_of(jobs.store_logistics(t)))
    return table.read()


def upsert_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return refresh.change_log(t.vector_records, refresh.produced_records(refresh.all_candidates(t)))


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.run_summary(refresh.all_candidates(_tables(spark, sf_dir)))


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.rejected_records(refresh.all_candidates(_tables(spark, sf_dir)))


def join_drop_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return profiles.join_drop_report(t.transactions, t.stores, t.region_density, t.sales_regions, t.sales_personnel)


# -- similarity search --------------------------------------------------------------
def _staged_records(spark: SparkSession, sf_dir: str, namespace: str, name: str) -> DataFrame:
    """A job's records, computed once and written to the run folder (no vector table writes)."""
    work = run_dir(spark, name)
    return run_job(spark, namespace, _tables(spark, sf_dir), None, work, upsert=False).records


# -- reports and cleaning -----------------------------------------------------------
def transactions_latest_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.transactions_latest_version(_tables(spark, sf_dir).transactions)


def transaction_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write failing rows to a quarantine table and passing rows as the clean table; return the quarantine."""
    t = _tables(spark, sf_dir)
    work = run_dir(spark, "transaction_quarantine")
    checked = reports.transaction_checks(t.transactions, t.stores, t.sales_personnel)
    checked.write.partitionBy("reason").parquet(f"{work}/checked")
    staged = spark.read.parquet(f"{work}/checked")
    staged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{work}/clean_transactions")
    staged.where(F.col("reason").isNotNull()).write.parquet(f"{work}/quarantine")
    quarantine = spark.read.parquet(f"{work}/quarantine")
    return quarantine.select("transaction_id", "store_id", "salesrep_id", "recorded_at", "reason")


def store_logistics_vectors_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logistics vectors over the latest version of each transaction, upserted into logistics."""
    t = _tables(spark, sf_dir)
    latest = reports.transactions_latest_version(t.transactions)
    work = run_dir(spark, "store_logistics_vectors_clean")
    table = VectorTable(spark, f"{work}/vector_table")
    result = run_job(spark, jobs.LOGISTICS, t, table, work, transactions=latest)
    return result.records


def incremental_logistics_refresh(spark: SparkSession, sf_dir: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Logistics vectors of stores with transactions recorded at or after ``since`` (UTC)."""
    t = _tables(spark, sf_dir)
    work = run_dir(spark, "incremental_logistics_refresh")
    table = _seeded_table(spark, t, work)
    return incremental.refresh_logistics(spark, t, table, work, since)


def late_transaction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.late_transaction_report(_tables(spark, sf_dir).transactions)


def daily_store_sales_with_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.daily_store_sales(_tables(spark, sf_dir).transactions, lateness_days=3)


def monthly_store_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return reports.monthly_store_sales(t.transactions, t.stores)


def regional_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return reports.regional_sales_rollup(t.transactions, t.stores, t.sales_regions)


def salesrep_region_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return reports.salesrep_region_ranking(t.sales_personnel, t.transactions)


def product_category_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.product_category_profile(_tables(spark, sf_dir).products)


def segment_criteria_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return reports.segment_criteria_coverage(t.segments, t.subsegments, t.segment_criteria)


def approx_salesrep_unique_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return reports.approx_salesrep_unique_stores(t.sales_personnel, t.transactions)


# -- exports ------------------------------------------------------------------------
def vector_folder_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored vector rows exported as JSON lines, at most 100 per file; one row per file."""
    work = run_dir(spark, "vector_folder_export")
    _, files = export.export_folder(_tables(spark, sf_dir).vector_records, f"{work}/export", max_lines=100)
    return files


def batched_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The logistics records sent to a JSON-lines sink in batches of at most 100; one receipt per batch."""
    work = run_dir(spark, "batched_export")
    records = _staged_records(spark, sf_dir, jobs.LOGISTICS, "batched_export")
    sink = export.JsonLinesSink(f"{work}/sink")
    receipts = export.export_batches(records, sink, f"{work}/receipts", namespace=jobs.LOGISTICS)
    return receipts.select("namespace", "batch_id", "records", "status")


def export_failure_policy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The logistics records sent to a sink that refuses long metadata, skipping failed batches.

    Some addresses hold whole delivery notes.  A batch with such a record
    fails as a whole, as an index with a limit on metadata would refuse it;
    with the skip policy its receipt says ``failed`` and the export goes on.
    """
    work = run_dir(spark, "export_failure_policy")
    records = _staged_records(spark, sf_dir, jobs.LOGISTICS, "export_failure_policy")
    sink = export.JsonLinesSink(f"{work}/sink", metadata_bytes=1024)
    return export.export_batches(records, sink, f"{work}/receipts", namespace=jobs.LOGISTICS, on_error="skip")


def _assigned_stores(t: SalesTables) -> DataFrame:
    """``store_id, criteria_id, subsegment_id`` of each store and each criteria row it meets."""
    features = staged(assignment.store_features(t.transactions, t.stores, t.region_density), "store_features")
    ranges = staged(assignment.criteria_ranges(t.segment_criteria, t.criteria_features), "criteria_ranges")
    return assignment.assign_segments(features, ranges)


def store_segment_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The criteria rows, with their segments, whose threshold ranges contain each store's sales features."""
    t = _tables(spark, sf_dir)
    segments = t.subsegments.select("subsegment_id", "segment_id")
    return _assigned_stores(t).join(segments, "subsegment_id", "left").select(
        "store_id", "criteria_id", "subsegment_id", "segment_id"
    )


def subsegment_product_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the stores of each subsegment buy, by product category, next to all stores."""
    t = _tables(spark, sf_dir)
    members = _assigned_stores(t).join(t.subsegments.select("subsegment_id"), "subsegment_id", "left_semi")
    sales = product_mix.store_category_sales(t.transactions, t.stores, t.sale_products, t.products)
    return product_mix.subsegment_mix(staged(sales, "store_category_sales"), members)


def store_feature_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each store's sales features as known at the start of every month."""
    t = _tables(spark, sf_dir)
    return history.store_feature_history(t.transactions, t.stores)


def store_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores grouped by k-means over their log-scaled, standardised segmentation features."""
    t = _tables(spark, sf_dir)
    profile = profiles.store_sales_profile(t.transactions, t.stores, t.region_density, t.sales_regions)
    return clusters.store_clusters(profile)
