"""Column functions: numeric cleaning, labels, vector layout and the hashing embedder."""

import math

import pytest
from pyspark.sql import functions as F

from salesvec.functions import vectors as V
from salesvec.functions.embedding import HashingEmbedder, embed_text, hashing_embedding


def test_safe_numeric(spark):
    df = spark.createDataFrame([(None,), ("NaN",), ("x",), (" 2 ",), ("Infinity",)], "v string")
    got = [r[0] for r in df.select(V.safe_numeric("v")).collect()]
    assert got == [0.0, 0.0, 0.0, 2.0, math.inf]


def test_segment_label(spark):
    df = spark.createDataFrame([("Wholesale", None), (None, None), ("A ", " b")], "a string, b string")
    assert [r[0] for r in df.select(V.segment_label("a", "b")).collect()] == ["Wholesale None", "None None", "A   b"]


def test_hybrid_vector(spark):
    df = spark.createDataFrame([([7.0, 8.0, 9.0, 10.0],), ([7.0],)], "e array<double>")
    got = [r[0] for r in df.select(V.hybrid_vector([F.lit(1.0), F.lit(2.0)], F.col("e"), 5)).collect()]
    assert got == [[1.0, 2.0, 7.0, 8.0, 9.0], [1.0, 2.0, 7.0, 0.0, 0.0]]


def test_feature_vector_refuses_too_many_features():
    with pytest.raises(ValueError):
        V.feature_vector([F.lit(1)] * 3, 2)


def test_searchable(spark):
    df = spark.createDataFrame(
        [([1.0, 0.0],), ([0.0, 0.0],), ([float("nan"), 1.0],), ([1.0],), (None,)], "v array<double>"
    )
    assert [r[0] for r in df.select(V.searchable(F.col("v"), 2)).collect()] == [True, False, False, False, False]


def test_embedding_laws(spark):
    e = HashingEmbedder()
    a, b, c = e(["Café  con LECHE", "café con leche", "  "])
    assert a is not None and c is None
    assert list(a) == list(b)
    assert abs(sum(x * x for x in a) - 1.0) < 1e-12
    df = spark.createDataFrame([("Café con leche",), (None,), ("!!!",)], "t string")
    got = [r[0] for r in df.select(embed_text("t")).collect()]
    assert got[0] == pytest.approx(hashing_embedding("café con leche"))
    assert got[1] is None and got[2] is None


def test_embedding_slot_and_sign():
    # The token "ring" hashes to 442366296 before the modulo.
    v = hashing_embedding("ring")
    slot = 442366296 % 1536
    assert abs(abs(v[slot]) - 1.0) < 1e-12
