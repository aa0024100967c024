"""Recorded embeddings and hot labels, on rows made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from salesvec.functions.embedding import RecordedEmbeddings, with_embedding
from salesvec.plans import jobs
from salesvec.sources import schemas
from salesvec.sources.tables import FrameTables


def test_latest_good_reply_counts(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    replies = [
        (1, sha("té"), 200, [1.0, 0.0]),
        (2, sha("té"), 200, [0.0, 1.0]),
        (3, sha("té"), 503, None),
        (4, sha("té"), 200, [1.0]),
        (5, sha("té"), 200, [float("nan"), 1.0]),
        (6, sha("refused"), 429, None),
    ]
    hosted = RecordedEmbeddings(spark.createDataFrame(replies, schemas.EMBEDDING_RESPONSES), dimension=2)
    rows = spark.createDataFrame([(t,) for t in ("té", "té", "Té", "refused", "", None)], "text string")
    found = sorted(map(str, (tuple(r) for r in with_embedding(rows, F.col("text"), hosted, "e").collect())))
    assert found == sorted(map(str, [("té", [0.0, 1.0])] * 2 + [("Té", None), ("refused", None), ("", None), (None, None)]))


def test_a_hot_label_gets_copies_of_its_embedding(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_LABEL_COPY", 3)
    columns = len(schemas.SEGMENT_CRITERIA.fields) - 2
    t = FrameTables(
        spark,
        segments=spark.createDataFrame([(1, "Big"), (2, "None below")], schemas.SEGMENTS),
        subsegments=spark.createDataFrame([(10, 1, "Gold"), (11, 1, "Rare")], "subsegment_id long, segment_id long, subsegment_name string").select(
            *schemas.SUBSEGMENTS.names
        ),
        segment_criteria=spark.createDataFrame([(i, 10 if i else 11, *[None] * columns) for i in range(20)], schemas.SEGMENT_CRITERIA),
    )
    found = jobs.segment_criteria(t)
    assert {r["reason"]: r["count"] for r in found.groupBy("reason").count().collect()} == {"record": 20, "null_id": 1}
    records = found.where("reason = 'record'")
    assert records.select("id").distinct().count() == 20
    # One embedding for each label, whichever copy a row met.
    assert sorted(r["count"] for r in records.groupBy("values").count().collect()) == [1, 19]


def test_recorded_vectors_are_shuffled_once(spark, capsys):
    responses = spark.createDataFrame([(1, "a", 200, [1.0, 0.0])], "response_id long, text_sha256 string, status int, embedding array<double>")
    rows = spark.createDataFrame([("x",)], "text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        RecordedEmbeddings(responses, 2).look_up(rows, F.col("text"), "found").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) > 2
    assert sum("embedding#" in columns or "found#" in columns for columns in moved) == 1
