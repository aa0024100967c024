"""The full refresh: other namespaces and embedders, and a restart after a stop."""

import pytest
from sales_folders import data_dir

from salesvec.plans import refresh
from salesvec.sources.tables import SalesTables
from salesvec.sources.vector_table import VectorTable


class OneHot:
    """An embedder made up for the test: each text is the first axis."""

    dimension = 1536

    def __call__(self, texts):
        return [[1.0] + [0.0] * 1535 for _ in texts]


def test_products_go_to_a_chosen_namespace_with_a_chosen_embedder(spark, tmp_path):
    table = VectorTable(spark, str(tmp_path / "table"))
    refresh.refresh_all(
        spark, SalesTables(spark, data_dir("sf0.001")), table, str(tmp_path / "work"),
        embedder=OneHot(), namespaces={"product_descriptions_2024": "default_namespace"},
    )
    assert "product_descriptions_2024" not in table.namespaces()
    values = table.read(["default_namespace"]).select("values").first()["values"]
    assert values[0] == 1.0 and sum(values) == 1.0


def test_restart_finishes_only_what_was_left_and_reports_all(spark, tmp_path):
    tables = SalesTables(spark, data_dir("sf0.001"))
    stopped, whole = (VectorTable(spark, str(tmp_path / name)) for name in ("stopped", "whole"))

    def stop(namespace, phase):
        if phase == "written" and len(stopped.committed_by("run")) == 2:
            raise refresh.StopRequested(namespace)

    with pytest.raises(refresh.StopRequested):
        refresh.refresh_all(spark, tables, stopped, str(tmp_path / "w1"), run_id="run", stop_hook=stop, concurrency=1)
    assert len(stopped.committed_by("run")) == 2
    second = refresh.refresh_all(spark, tables, stopped, str(tmp_path / "w2"), run_id="run")
    assert len(second.skipped) == 2 and len(second.results) == 3
    refresh.refresh_all(spark, tables, whole, str(tmp_path / "w3"), run_id="run")
    content = lambda t: {(r["namespace"], r["id"], tuple(r["values"])) for r in t.read().collect()}
    assert content(stopped) == content(whole)
    for report in ("rejects", "run_counts"):
        rows = [sorted(map(str, spark.read.parquet(str(tmp_path / w / report)).collect())) for w in ("w2", "w3")]
        assert rows[0] == rows[1]
