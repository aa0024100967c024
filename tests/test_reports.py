"""Approximate counts stay within their error bounds; refresh laws hold on the test tables."""

from sales_folders import data_dir
from salesvec.plans import queries


def test_approx_store_days_within_bounds(spark):
    root = data_dir("sf0.1")
    exact = {r["store_id"]: r["purchase_frequency"] for r in queries.store_sales_profile(spark, root).collect()}
    approx = {r["store_id"]: r["purchase_frequency"] for r in queries.approx_store_sales_profile(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_approx_rep_stores_within_bounds(spark):
    root = data_dir("sf0.1")
    exact = {r["salesrep_id"]: r["unique_stores"] for r in queries.salesrep_vectors_unscaled(spark, root).select(
        "id", "values").selectExpr("cast(id as bigint) as salesrep_id", "cast(values[2] as bigint) as unique_stores").collect()}
    approx = {r["salesrep_id"]: r["unique_stores"] for r in queries.approx_salesrep_unique_stores(spark, root).collect()}
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_refresh_keeps_unproduced_rows_and_is_repeatable(spark):
    root = data_dir("sf0.01")
    stored = queries._tables(spark, root).vector_records
    first = queries.refresh_all_namespaces(spark, root).drop("written_at")
    second = queries.refresh_all_namespaces(spark, root).drop("written_at")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.groupBy("namespace", "id").count().where("count > 1").count() == 0
    produced = queries.upsert_change_log(spark, root).where("change != 'kept'").select("namespace", "id")
    kept = stored.join(produced, ["namespace", "id"], "left_anti").drop("written_at")
    assert kept.exceptAll(first).count() == 0


def test_change_log_counts_match_refresh(spark):
    root = data_dir("sf0.01")
    log = {(r["change"]): r["count"] for r in queries.upsert_change_log(spark, root).groupBy("change").count().collect()}
    summary = queries.run_summary(spark, root).where("reason = 'record'").groupBy().sum("rows").collect()[0][0]
    assert log.get("added", 0) + log.get("replaced", 0) + log.get("refreshed", 0) == summary


def test_store_clusters_assign_every_store_with_features(spark):
    root = data_dir("sf0.01")
    out = queries.store_clusters(spark, root)
    rows = out.collect()
    assert len({r["store_id"] for r in rows}) == len(rows)
    features = ["total_sales", "total_transactions", "avg_transaction_value", "purchase_frequency",
                "population_density", "total_population"]
    profile = queries.store_sales_profile(spark, root).dropna(subset=features)
    assert len(rows) == profile.count()
    assert all(r["distance"] >= 0 for r in rows)
