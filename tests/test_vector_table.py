"""The vector table: creation, dimension check, upsert laws, namespaces and commits."""

import datetime as dt
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from salesvec.sources.vector_table import ConcurrentCommit, ManifestMismatch, VectorTable


def rows(spark, items, dim=4):
    return spark.createDataFrame(
        [(i, [float(v)] * dim, json.dumps({"v": v})) for i, v in items], "id string, values array<double>, metadata string"
    )


@pytest.fixture
def table(spark, tmp_path):
    t = VectorTable(spark, str(tmp_path / f"vt-{uuid.uuid4().hex}"))
    t.ensure(dimension=4)
    return t


def content(t, ns=None):
    return sorted((r["namespace"], r["id"], r["values"][0]) for r in t.read(ns).collect())


def test_upsert_inserts_replaces_and_keeps(spark, table):
    table.upsert("a", rows(spark, [("1", 1), ("2", 2)]))
    table.upsert("b", rows(spark, [("1", 5)]))
    table.upsert("a", rows(spark, [("2", 9), ("3", 3)]))
    assert content(table) == [("a", "1", 1.0), ("a", "2", 9.0), ("a", "3", 3.0), ("b", "1", 5.0)]


def test_upsert_twice_equals_once(spark, table):
    when = dt.datetime(2025, 1, 1)
    table.upsert("a", rows(spark, [("1", 1), ("2", 2)]), written_at=when)
    once = sorted(map(tuple, table.read().collect()))
    table.upsert("a", rows(spark, [("1", 1), ("2", 2)]), written_at=when)
    assert sorted(map(tuple, table.read().collect())) == once


def test_concurrent_upserts_of_different_namespaces_all_commit(spark, table):
    names = [f"n{i}" for i in range(6)]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        list(pool.map(lambda i: table.upsert(names[i], rows(spark, [("1", i), ("2", i)])), range(len(names))))
    assert content(table) == sorted((n, k, float(i)) for i, n in enumerate(names) for k in ("1", "2"))
    assert table.manifest()["version"] == 1 + len(names)


def test_commit_based_on_a_moved_namespace_is_refused(spark, table):
    table.upsert("a", rows(spark, [("1", 1)]))
    stale = table.manifest()["namespaces"]["a"]
    table.upsert("b", rows(spark, [("1", 2)]))  # another namespace moving on is fine
    table.upsert("a", rows(spark, [("2", 3)]))  # this namespace moving on is not
    with pytest.raises(ConcurrentCommit):
        table._commit_namespaces({"a": {"buckets": 1, "paths": {"0": "snapshots/none"}, "rows": 0}}, {"a": stale})
    assert content(table) == [("a", "1", 1.0), ("a", "2", 3.0), ("b", "1", 2.0)]


def test_empty_upsert_leaves_table_unchanged(spark, table):
    table.upsert("a", rows(spark, [("1", 1)]))
    version = table.manifest()["version"]
    commit = table.upsert("a", rows(spark, []))
    assert commit.rows_in == 0 and table.manifest()["version"] == version
    assert content(table) == [("a", "1", 1.0)]


def test_wrong_dimension_and_non_finite_rows_are_refused(spark, table):
    bad = spark.createDataFrame(
        [("1", [1.0, 2.0], "{}"), ("2", [1.0, float("nan"), 0.0, 0.0], "{}"), ("3", [1.0, 0.0, 0.0, 0.0], "{}")],
        "id string, values array<double>, metadata string",
    )
    table.upsert("a", bad)
    assert [r["id"] for r in table.read().collect()] == ["3"]


def test_one_of_two_equal_ids_is_kept(spark, table):
    table.upsert("a", rows(spark, [("1", 1), ("1", 2)]))
    assert len(table.read().collect()) == 1


def test_manifest_mismatch_fails(spark, table):
    with pytest.raises(ManifestMismatch):
        table.ensure(dimension=8)
    with pytest.raises(ManifestMismatch):
        table.ensure(dimension=4, metric="dotproduct")


def test_commits_record_run_and_readers_see_whole_namespaces(spark, table):
    table.upsert("a", rows(spark, [("1", 1)]), run_id="r1")
    assert table.committed_by("r1") == {"a"}
    # A snapshot written but never committed (a stop during the write) is invisible.
    orphan = os.path.join(table.root, "snapshots", "orphan")
    rows(spark, [("9", 9)]).write.parquet(orphan)
    assert content(table) == [("a", "1", 1.0)]


def test_import_records_keeps_namespaces_apart(spark, table):
    stored = spark.createDataFrame(
        [("x", "1", [1.0] * 4, "{}", dt.datetime(2024, 1, 1)), ("2024", "1", [2.0] * 4, "{}", dt.datetime(2024, 1, 1))],
        "namespace string, id string, values array<double>, metadata string, written_at timestamp",
    )
    table.import_records(stored)
    assert table.namespaces() == ["2024", "x"]
    assert content(table, ["2024"]) == [("2024", "1", 2.0)]


def test_import_keeps_the_empty_namespace(spark, tmp_path):
    t = VectorTable(spark, str(tmp_path / "imported"))
    t.ensure(dimension=4)
    when = dt.datetime(2025, 1, 1)
    stored = [(ns, "1", [1.0] * 4, "{}", when) for ns in ("", "a b", "__HIVE_DEFAULT_PARTITION__")]
    t.import_records(spark.createDataFrame(stored, "namespace string, id string, values array<double>, metadata string, written_at timestamp"))
    assert {ns for ns, _, _ in content(t)} == {"", "a b", "__HIVE_DEFAULT_PARTITION__"}


def test_upsert_rewrites_only_the_buckets_of_its_ids(spark, tmp_path):
    t = VectorTable(spark, str(tmp_path / "buckets"), rows_per_bucket=10)
    t.ensure(dimension=4)
    t.upsert("a", rows(spark, [(str(i), i) for i in range(70)]))
    before = t.manifest()["namespaces"]["a"]
    assert before["buckets"] == 8 == len(before["paths"])
    t.upsert("a", rows(spark, [("5", 500)]))
    after = t.manifest()["namespaces"]["a"]
    assert sum(after["paths"][b] != path for b, path in before["paths"].items()) == 1
    assert content(t) == sorted(("a", str(i), 500.0 if i == 5 else float(i)) for i in range(70))


def test_a_growing_namespace_gets_more_buckets(spark, tmp_path):
    t = VectorTable(spark, str(tmp_path / "growing"), rows_per_bucket=10)
    t.ensure(dimension=4)
    t.upsert("a", rows(spark, [("0", 0)]))
    for _ in range(3):  # the same rows again need no more room
        t.upsert("a", rows(spark, [(str(i), i) for i in range(8)]))
    assert t.manifest()["namespaces"]["a"]["buckets"] == 1
    t.upsert("a", rows(spark, [(str(i), i) for i in range(5, 45)]))
    assert t.manifest()["namespaces"]["a"]["buckets"] == 8
    assert content(t) == sorted(("a", str(i), float(i)) for i in range(45))


def test_expiry_removes_only_what_no_readable_version_uses(spark, tmp_path):
    t = VectorTable(spark, str(tmp_path / "expiry"), rows_per_bucket=10)
    t.ensure(dimension=4)
    shape = "namespace string, id string, values array<double>, metadata string, written_at timestamp"

    def month(number, items):
        when = dt.datetime(2025, number, 1, tzinfo=dt.timezone.utc)
        t.upsert_stored(spark.createDataFrame([(ns, i, [float(v)] * 4, "{}", when) for ns, i, v in items], shape), when)
        return t.manifest()

    first = month(1, [("a", str(i), i) for i in range(40)] + [("b", "1", 1)])
    second = month(2, [("a", "3", 30)])
    third = month(3, [("a", "4", 40), ("c", "1", 1)])
    seen = {m["version"]: sorted(map(str, t.read(manifest=m).collect())) for m in (second, third)}
    now = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)
    readable, left = t.expire_versions(dt.timedelta(days=30), now)
    assert [m["version"] for m in readable] == [second["version"], third["version"]] and left == []
    assert {m["version"]: sorted(map(str, t.read(manifest=m).collect())) for m in readable} == seen
    with pytest.raises(LookupError):
        t.read(manifest=first)
    gone = [p for p in first["namespaces"]["a"]["paths"].values() if not os.path.exists(os.path.join(t.root, p))]
    assert len(gone) == 1
    assert t.expire_versions(dt.timedelta(days=30), now) == (readable, [])
    # Another process's table object reports what it did not write, and leaves it.
    readable, left = VectorTable(spark, t.root).expire_versions(dt.timedelta(0), now)
    assert len(readable) == 1 and len(left) == 1 and os.path.exists(os.path.join(t.root, left[0]))
