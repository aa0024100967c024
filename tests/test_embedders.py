"""The hosted-embedding client, driven by a stand-in transport instead of a network service."""

import numpy as np
from pyspark.sql import functions as F

from salesvec.functions.embedding import HttpEmbedder, embed_text


class StandInService:
    """Made up for the test: answers like an embedding service, fails on the word 'boom'."""

    def __init__(self, dimension):
        self.dimension = dimension
        self.requests = []

    def __call__(self, url, body, headers):
        self.requests.append((url, body, headers))
        if any("boom" in t for t in body["input"]):
            raise OSError("service unavailable")
        return {"data": [{"embedding": [float(len(t))] * self.dimension} for t in body["input"]]}


def test_one_request_per_row_and_failures_give_none():
    service = StandInService(4)
    e = HttpEmbedder("https://embeddings.invalid/v1", "model-x", api_key="made-up-key", dimension=4, post=service)
    out = e(["ab", None, "boom", "  ", "abc"])
    assert [o is None for o in out] == [False, True, True, True, False]
    assert np.allclose(out[0], [2.0] * 4) and np.allclose(out[4], [3.0] * 4)
    assert len(service.requests) == 3
    assert service.requests[0][2]["Authorization"] == "Bearer made-up-key"


def test_batched_requests_and_wrong_length_vectors():
    service = StandInService(3)
    e = HttpEmbedder("https://embeddings.invalid/v1", "model-x", dimension=4, batch_size=10, post=service)
    assert e(["a", "b"]) == [None, None]
    assert len(service.requests) == 1


class ShortListsOnly:
    """Gives no vectors for a long list of texts."""

    dimension = 2

    def __call__(self, texts):
        return [np.ones(2) if len(texts) <= 512 else None for _ in texts]


def test_a_long_batch_is_embedded_in_parts(spark):
    texts = spark.range(0, 3000, 1, 1).select(F.col("id").cast("string").alias("text"))
    assert texts.select(embed_text("text", ShortListsOnly()).alias("v")).where("v is null").count() == 0
