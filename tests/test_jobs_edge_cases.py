"""The five jobs on a small hand-built data set with NULLs, childless parents and unmatched keys."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salesvec.functions.embedding import hashing_embedding
from salesvec.operators import profiles
from salesvec.operators.records import RECORD
from salesvec.plans import jobs
from salesvec.plans.runner import run_job
from salesvec.sources import schemas
from salesvec.sources.tables import FrameTables
from salesvec.sources.vector_table import VectorTable


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.date
    tx = [
        (1, 1, 7, day(2024, 1, 1), 2, D("10.00"), dt.datetime(2024, 1, 1, 10)),
        (2, 1, 7, day(2024, 1, 1), 1, D("30.00"), dt.datetime(2024, 1, 1, 11)),
        (3, 1, 8, day(2024, 1, 2), 4, None, dt.datetime(2024, 1, 2, 9)),
        (4, 2, 7, day(2024, 1, 3), 5, D("20.00"), dt.datetime(2024, 1, 3, 9)),
        (5, 3, 9, day(2024, 1, 3), 1, None, dt.datetime(2024, 1, 3, 9)),
        (6, 5, 8, day(2024, 1, 4), 3, D("8.00"), dt.datetime(2024, 1, 4, 9)),
    ]
    frames = {
        "transactions": spark.createDataFrame(tx, schemas.TRANSACTIONS),
        "stores": spark.createDataFrame(
            [(1, "Alfa", "1 Main", 10), (2, "Beta", "2 Main", 10), (3, "Gamma", "3 Main", 20),
             (4, "Delta", "4 Main", 10), (5, "Omega", "5 Main", None)],
            schemas.STORES,
        ),
        "sales_regions": spark.createDataFrame([(10, "North", "Town A"), (20, "South", "Town B")], schemas.SALES_REGIONS),
        "region_density": spark.createDataFrame([(10, D("100.00"), 5000, D("50.00"))], schemas.REGION_DENSITY),
        "sales_personnel": spark.createDataFrame([(7, "Rep A", 10), (8, "Rep B", 30), (9, "Rep C", 20)], schemas.SALES_PERSONNEL),
        "products": spark.createDataFrame(
            [(1, "Rice", "white rice", D("1.25"), 3), (2, "Salt", None, D("0.50"), 3),
             (3, "Oil", "corn oil", None, 4), (4, "Coffee", "café 😀", D("2.00"), 5), (5, "Tea", "  ", D("1.00"), 5)],
            schemas.PRODUCTS,
        ),
        "segments": spark.createDataFrame([(1, "Retail"), (2, "Wholesale")], schemas.SEGMENTS),
        "subsegments": spark.createDataFrame([(11, 1, "Small"), (12, 1, "Large")], schemas.SUBSEGMENTS),
        "segment_criteria": spark.createDataFrame(
            [(101, 11, D("1.50"), None, D(1), D(2), D(3), D(4), D(5), D(6), None, "low")], schemas.SEGMENT_CRITERIA
        ),
    }
    return FrameTables(spark, **frames)


def split(cands):
    rows = cands.collect()
    records = {r["id"]: r for r in rows if r["reason"] == RECORD}
    rejects = sorted((r["id"], r["reason"]) for r in rows if r["reason"] != RECORD)
    return records, rejects


def test_store_segmentation(tables):
    records, rejects = split(jobs.store_segmentation(tables))
    assert {k: v["values"][:7] for k, v in records.items()} == {
        "1": [40.0, 3.0, 20.0, 2.0, 100.0, 5000.0, 0.0],
        "2": [20.0, 1.0, 20.0, 1.0, 100.0, 5000.0, 0.0],
    }
    assert all(len(v["values"]) == 1536 for v in records.values())
    assert records["1"]["metadata"].asDict() == {"store_name": "Alfa", "department": "North", "municipality": "Town A", "area_sq_km": 50.0}
    assert rejects == []


def test_store_logistics(tables):
    records, rejects = split(jobs.store_logistics(tables))
    assert {k: v["values"][:4] for k, v in records.items()} == {"1": [3.0, 20.0, 7.0, 10.0], "2": [1.0, 20.0, 5.0, 10.0]}
    assert rejects == [("3", "non_finite_feature"), ("5", "non_finite_feature")]


def test_salesrep_with_and_without_fan_out(tables):
    records, rejects = split(jobs.salesrep(tables))
    assert {k: v["values"][:4] for k, v in records.items()} == {"7": [180.0, 9.0, 2.0, 20.0]}
    assert rejects == [("9", "non_finite_feature")]
    records, _ = split(jobs.salesrep(tables, fan_out=False))
    assert {k: v["values"][:4] for k, v in records.items()} == {"7": [60.0, 3.0, 2.0, 20.0]}


def test_salesrep_rewrite_equals_literal_join(spark, tables):
    t = tables
    literal = (
        t.sales_personnel.join(t.transactions, "salesrep_id")
        .join(t.stores.select("region_id", "store_id").withColumnRenamed("store_id", "_s"), "region_id")
        .groupBy("salesrep_id")
        .agg({"total_value": "sum", "transaction_id": "count"})
        .collect()
    )
    fast = {r["salesrep_id"]: r for r in profiles.salesrep_performance(t.sales_personnel, t.transactions, t.stores).collect()}
    for r in literal:
        assert fast[r["salesrep_id"]]["total_transactions"] == r["count(transaction_id)"]
        assert fast[r["salesrep_id"]]["total_sales"] == r["sum(total_value)"]


def test_products(tables):
    records, rejects = split(jobs.products(tables))
    assert sorted(records) == ["1", "4"]
    assert records["1"]["metadata"]["description_length"] == 10
    assert records["4"]["metadata"]["description_length"] == 6
    assert records["1"]["values"] == pytest.approx(hashing_embedding("white rice"))
    assert rejects == [("2", "null_text"), ("3", "null_price"), ("5", "embedding_failed")]


def test_segment_criteria(tables):
    records, rejects = split(jobs.segment_criteria(tables))
    assert list(records) == ["101"]
    values = records["101"]["values"]
    assert values[:9] == [1.5, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.0]
    assert values[9:] == pytest.approx(hashing_embedding("Retail Small")[:1527])
    assert len(values) == 1536
    assert rejects == [(None, "null_id"), (None, "null_id")]
    assert records["101"]["metadata"]["vac_max"] == 0.0


def test_segment_hierarchy_keeps_childless_parents(tables):
    rows = profiles.segment_hierarchy(tables.segments, tables.subsegments, tables.segment_criteria).collect()
    assert [(r["position"], r["segment_id"], r["subsegment_id"], r["criteria_id"]) for r in rows] == [
        (1, 1, 11, 101),
        (2, 1, 12, None),
        (3, 2, None, None),
    ]


def test_join_drop_report(tables):
    t = tables
    rows = profiles.join_drop_report(t.transactions, t.stores, t.region_density, t.sales_regions, t.sales_personnel).collect()
    assert sorted((r["job"], r["entity_id"], r["reason"]) for r in rows) == [
        ("logistics", 4, "no_transactions"),
        ("salespersonnel-data", 8, "no_store_in_region"),
        ("store-segmentation", 3, "no_density"),
        ("store-segmentation", 4, "no_transactions"),
        ("store-segmentation", 5, "no_density"),
    ]


def test_job_without_records_leaves_vector_table_unchanged(spark, tmp_path):
    empty = FrameTables(spark, transactions=spark.createDataFrame([], schemas.TRANSACTIONS))
    table = VectorTable(spark, str(tmp_path / "vectors"))
    result = run_job(spark, jobs.LOGISTICS, empty, table, str(tmp_path / "run"))
    assert result.counts.get(RECORD, 0) == 0 and result.commit is None
    assert table.manifest()["version"] == 1 and table.namespaces() == []
