"""Batched export sizes and failure policies, and the JSON-lines folder export."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from salesvec.sources.export import JsonLinesSink, export_batches, export_folder, published_folder


def records(spark, n, dim=3):
    return spark.createDataFrame(
        [(str(i), [1.0] * dim, "{}") for i in range(n)], "id string, values array<double>, metadata string"
    ).coalesce(1)


class FailingSink(JsonLinesSink):
    """Fails on the second batch it is given."""

    def __init__(self, root):
        super().__init__(root, dimension=None)
        self.calls = 0

    def __call__(self, namespace, batch_id, batch):
        if batch_id.endswith("b000001"):
            raise RuntimeError("refused")
        super().__call__(namespace, batch_id, batch)


def sent(folder):
    return sum(len(open(os.path.join(folder, f)).read().splitlines()) for f in os.listdir(folder) if f.endswith(".jsonl"))


def test_batches_of_one_hundred(spark, tmp_path):
    sink_dir = str(tmp_path / "sink")
    got = export_batches(records(spark, 250), JsonLinesSink(sink_dir, dimension=3), str(tmp_path / "r"), namespace="n")
    assert sorted(r["records"] for r in got.collect()) == [50, 100, 100]
    assert sent(sink_dir) == 250
    # Reading the receipts again sends nothing.
    got.count()
    assert sent(sink_dir) == 250


def test_skip_policy_goes_on(spark, tmp_path):
    sink_dir = str(tmp_path / "sink")
    got = export_batches(records(spark, 250), FailingSink(sink_dir), str(tmp_path / "r"), namespace="n", on_error="skip")
    statuses = sorted((r["records"], r["status"]) for r in got.collect())
    assert statuses == [(50, "ok"), (100, "failed"), (100, "ok")]
    assert sent(sink_dir) == 150


def test_fail_policy_stops_and_keeps_sent_batches(spark, tmp_path):
    sink_dir = str(tmp_path / "sink")
    with pytest.raises(Exception):
        export_batches(records(spark, 250), FailingSink(sink_dir), str(tmp_path / "r"), namespace="n", on_error="fail")
    assert sent(sink_dir) == 100


def test_folder_export(spark, tmp_path):
    stored = spark.createDataFrame(
        [("a", str(i), [1.0, float("nan")], '{"k": 1}' if i % 2 else "not json") for i in range(230)]
        + [("b c", "x", [0.5, 0.5], '{"k": "v"}')],
        "namespace string, id string, values array<double>, metadata string",
    )
    out = str(tmp_path / f"out-{uuid.uuid4().hex}")
    folder, files = export_folder(stored, out, max_lines=100)
    listing = files.collect()
    assert published_folder(spark, out) == folder
    assert all(r["lines"] <= 100 for r in listing)
    per_ns = {}
    for r in listing:
        per_ns[r["namespace"]] = per_ns.get(r["namespace"], 0) + r["lines"]
    assert per_ns == {"a": 230, "b c": 1}
    lines = [json.loads(x) for x in spark.read.text(folder).select("value").toPandas()["value"]]
    assert {json.dumps(line["metadata"]) for line in lines} >= {'{"k": 1}', '"not json"'}
    assert all(line["values"][1] is None for line in lines if line["id"] != "x")


def test_folder_export_keeps_names_and_spreads_a_namespace(spark, tmp_path):
    names = ["a+b", "50%", "e:f", "", "x y", "k=v"]
    rows = [(n, f"{n}{i}", [1.0], "{}") for n in names for i in range(8)]
    stored = spark.createDataFrame(rows, "namespace string, id string, values array<double>, metadata string")
    folder, files = export_folder(stored.repartition(4), str(tmp_path / "out"), max_lines=100)
    lines = {}
    for r in files.collect():
        lines.setdefault(r["namespace"], []).append(r["lines"])
        assert len(open(os.path.join(folder, r["file"])).read().splitlines()) == r["lines"]
    assert {n: sum(counts) for n, counts in lines.items()} == dict.fromkeys(names, 8)
    assert all(len(counts) > 1 for counts in lines.values())


def test_sink_takes_a_file_uri(spark, tmp_path):
    sink = JsonLinesSink(f"file:{tmp_path}/sink", dimension=3)
    export_batches(records(spark, 5), sink, str(tmp_path / "r"), namespace="n")
    assert sent(str(tmp_path / "sink")) == 5
