"""A byte-level convolutional classifier of text quality, trained and run with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = 16
WIDTH = 5
# A chunk is CHUNK filter positions; its last WIDTH - 1 bytes belong to the next one too.
CHUNK = 256  # a power of two
SPAN = CHUNK + WIDTH - 1
# Chunks are convolved this many at a time, so long texts need no more memory.
CHUNKS_AT_ONCE = 16


@dataclass
class QualityModel:
    """``filters[i, byte]`` is what a byte at place ``i`` adds to each filter's response."""

    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    weights: np.ndarray  # (2 * FILTERS,): of the mean and the maximum over chunks
    bias: float


def _responses(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """(chunks, CHUNK, FILTERS) from (chunks, SPAN) bytes."""
    places = chunks.astype(np.intp)
    total, part = np.empty((2, len(chunks), CHUNK, FILTERS), np.float32)
    np.take(filters[0], places[:, :CHUNK], axis=0, out=total, mode="clip")
    for i in range(1, WIDTH):
        total += np.take(filters[i], places[:, i : i + CHUNK], axis=0, out=part, mode="clip")
    return total


def _chunks(content: bytes) -> np.ndarray:
    """Overlapping chunks that cover the whole text; the last one is moved back to end with it.

    Texts of less than a chunk are filled up with zero bytes.
    """
    data = np.frombuffer(content.ljust(SPAN, b"\0"), np.uint8)
    starts = np.minimum(np.arange(0, max(1, len(data) - WIDTH + 1), CHUNK), len(data) - SPAN)
    return np.lib.stride_tricks.sliding_window_view(data, SPAN)[starts]


def _pooled(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    """Each filter's greatest response in each chunk, not below 0."""
    parts = []
    for i in range(0, len(chunks), CHUNKS_AT_ONCE):
        responses = _responses(model.filters, chunks[i : i + CHUNKS_AT_ONCE])
        # Folding the positions in half is several times faster than max(axis=1) here.
        while half := responses.shape[1] // 2:
            responses = np.maximum(responses[:, :half], responses[:, half:])
        parts.append(responses[:, 0])
    return np.maximum(np.concatenate(parts), 0)


def score(model: QualityModel, content: bytes) -> float:
    """The probability that a text is good, from all of its chunks."""
    pooled = _pooled(model, _chunks(content))
    z = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)]) @ model.weights + model.bias
    return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def train(texts: list[np.ndarray], good: np.ndarray, epochs: int = 30, batch: int = 32, seed: int = 0) -> QualityModel:
    """Fit the filters and weights by gradient descent (Adam) on the log loss.

    ``texts`` holds a (chunks, SPAN) array of bytes for each text, and both
    classes weigh the same in all.  A short piece of every fifth text is one
    more example, so that short texts are judged as well as long ones.
    """
    rng = np.random.default_rng(seed)
    pieces = [t[[rng.integers(len(t))]] * (np.arange(SPAN) < rng.integers(WIDTH, CHUNK)).astype(np.uint8) for t in texts[::5]]
    texts, good = texts + pieces, np.append(good, good[::5])
    filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    head = np.append(rng.normal(0, 0.1, 2 * FILTERS), 0.0)
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (filters, head)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            chunks = np.concatenate([texts[r] for r in rows])
            sizes = np.array([len(texts[r]) for r in rows])
            ends = np.cumsum(sizes)
            responses = _responses(filters, chunks)
            places = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, places[:, None], axis=1)[:, 0], 0)
            means = np.add.reduceat(pooled, ends - sizes) / sizes[:, None]
            tops = np.stack([pooled[e - n : e].argmax(axis=0) + e - n for e, n in zip(ends, sizes)])
            features = np.hstack([means, np.take_along_axis(pooled, tops, axis=0), np.ones((len(rows), 1))])
            p = 1 / (1 + np.exp(-np.clip(features @ head, -50, 50)))
            error = (p - good[rows]) * balance[rows] / len(rows)
            back = error[:, None] * head[None, :-1]
            by_chunk = np.repeat(back[:, :FILTERS] / sizes[:, None], sizes, axis=0)
            np.add.at(by_chunk, (tops, np.arange(FILTERS)[None, :]), back[:, FILTERS:])
            by_chunk *= pooled > 0
            slope = np.zeros_like(filters)
            for i in range(WIDTH):
                seen = np.take_along_axis(chunks, places + i, axis=1)
                np.add.at(slope[i], (seen, np.arange(FILTERS)[None, :]), by_chunk)
            step += 1
            for value, gradient, (m, v) in zip((filters, head), (slope, features.T @ error + 1e-4 * head), moments):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient * gradient - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(filters, head[:-1].astype(np.float32), float(head[-1]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000, class_bytes: int = 32 << 20) -> QualityModel:
    """Train on labelled documents: at most ``per_class`` of either class, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    left out).  Whole texts are used; should a class come to more than
    ``class_bytes``, the documents beyond are left out.  These bounds hold for
    training alone.  Where one of the classes has no documents, the model gives
    every text 0.5.
    """
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.select("doc_id", "quality").dropna()
    drawn = known.where("quality = 0").orderBy(*by_hash).limit(per_class)
    drawn = drawn.union(known.where("quality = 1").orderBy(*by_hash).limit(per_class))

    # The drawn labels are 2 * per_class rows at most, so they can go to every task.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes")).join(F.broadcast(drawn), "doc_id")
    size = F.sum(F.octet_length("bytes")).over(Window.partitionBy("quality").orderBy(*by_hash, "bytes"))
    rows = texts.withColumn("size", size).where(F.col("size") <= class_bytes).select("doc_id", "quality", "bytes").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["bytes"]))
    good = np.array([r["quality"] for r in rows], dtype=float)
    if len(set(good)) < 2:
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS, np.float32), 0.0)
    return train([_chunks(bytes(r["bytes"])) for r in rows], good)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good.

    The whole text is read, in overlapping chunks.  A null text is scored as
    an empty one.  A column named ``score`` is replaced; all others stay.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score(model, content) for content in batch], dtype="float64")

    return docs.withColumn("score", scored(F.coalesce("text", F.lit("")).cast("binary")))
