"""Plan shape: numeric jobs stay in the JVM, scans read only needed columns, positions are global."""

import re

from sales_folders import data_dir
from salesvec.operators.records import spread_before_widening
from salesvec.plans import jobs
from salesvec.sources.tables import SalesTables


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numeric_jobs_have_no_python(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    for build in (jobs.store_segmentation, jobs.store_logistics, jobs.salesrep):
        plan = executed(build(t))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, plan


def test_product_job_embeds_through_arrow(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    plan = executed(jobs.products(t))
    assert "ArrowEvalPython" in plan or "EvalPython" in plan


def test_transaction_scan_is_pruned(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    plan = executed(jobs.store_logistics(t))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    tx_schema = [s for s in schemas if "transaction_id" in s]
    assert tx_schema, plan
    assert "recorded_at" not in tx_schema[0] and "purchase_date" not in tx_schema[0]


def ancestors(tree: str, needle: str) -> list[str]:
    """Node names above the first line containing ``needle`` in a plan tree string, nearest first."""
    lines = tree.splitlines()
    idx = next(i for i, line in enumerate(lines) if needle in line)
    depth = len(lines[idx]) - len(lines[idx].lstrip(" :+-"))
    out = []
    for line in reversed(lines[:idx]):
        d = len(line) - len(line.lstrip(" :+-"))
        if d < depth:
            out.append(line.strip(" :+-").split(" ")[0])
            depth = d
    return out


def test_rep_job_aggregates_transactions_before_any_join(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    tree = jobs.salesrep(t)._jdf.queryExecution().optimizedPlan().toString()
    above = ancestors(tree, "Relation [transaction_id")
    first = next(n for n in above if n in ("Aggregate", "Join"))
    assert first == "Aggregate", above


def test_numeric_job_repartitions_narrow_rows_before_padding(spark):
    plan = executed(jobs.store_logistics(SalesTables(spark, data_dir("sf0.01"))))
    exchange = plan.index("RoundRobinPartitioning")
    # The vector column is projected above the round-robin exchange, the aggregate runs below it.
    assert plan.index(" AS values#") < exchange < plan.index("HashAggregate")


def test_rows_are_spread_over_the_shuffle_partitions(spark):
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread_before_widening(spark.range(100).coalesce(1)).rdd.getNumPartitions() == wanted
