"""Text embedding as an Arrow-batched UDF over a pluggable embedder.

An *embedder* is any callable ``list[str | None] -> list[vector | None]`` with a
``dimension`` attribute.  A ``None`` result means the text could not be
embedded; the jobs reject such rows as ``embedding_failed``.

The default is signed feature hashing (Weinberger et al., 2009), which needs
no model and no network:

* lower-case the text; tokens are maximal runs of Unicode letters or digits;
* a token's slot is the first eight hex digits of its MD5 (of the UTF-8
  bytes) read as an integer, modulo the dimension; it adds +1 when the ninth
  hex digit is even and -1 otherwise;
* the sum is scaled to unit Euclidean length.  No token, or a sum of zero,
  gives no embedding.

Tokenising runs as vectorised Arrow compute over the whole batch; only the
MD5 of each distinct token of a batch is computed in Python.
"""

from __future__ import annotations

import hashlib
import json
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvec import DIMENSION
from salesvec.functions.vectors import vector_is_finite

# Separator between tokens: anything that is not a Unicode letter or decimal digit.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"

# About 6 MB of vectors.
ROWS_AT_ONCE = 512

VECTOR_TYPE = T.ArrayType(T.DoubleType())


class HashingEmbedder:
    """Signed feature hashing of lower-cased letter/digit tokens, unit length."""

    def __init__(self, dimension: int = DIMENSION, cache_size: int = 1 << 16):
        self.dimension = dimension
        self._cache: dict[str, tuple[int, float]] = {}
        self._cache_size = cache_size

    def _slot_sign(self, token: str) -> tuple[int, float]:
        hit = self._cache.get(token)
        if hit is None:
            digest = hashlib.md5(token.encode("utf-8")).hexdigest()
            hit = (int(digest[:8], 16) % self.dimension, 1.0 if int(digest[8], 16) % 2 == 0 else -1.0)
            if len(self._cache) >= self._cache_size:
                self._cache.clear()
            self._cache[token] = hit
        return hit

    def embed_arrow(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Embed a string array; returns an ``(n, dimension)`` matrix and a validity mask."""
        n = len(texts)
        matrix = np.zeros((n, self.dimension), dtype=np.float64)
        if n == 0:
            return matrix, np.zeros(0, dtype=bool)
        texts = texts.cast(pa.large_string())
        pieces = pc.split_pattern_regex(pc.utf8_lower(texts), TOKEN_SEPARATOR)
        pieces = pieces.fill_null([])
        lengths = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        flat = pc.list_flatten(pieces)
        rows = np.repeat(np.arange(n), lengths)
        keep = pc.greater(pc.utf8_length(flat), 0).to_numpy(zero_copy_only=False)
        flat = flat.filter(pa.array(keep))
        rows = rows[keep]
        if len(flat):
            encoded = flat.dictionary_encode()
            vocab = encoded.dictionary.to_pylist()
            pairs = [self._slot_sign(tok) for tok in vocab]
            slots = np.fromiter((p[0] for p in pairs), dtype=np.int64, count=len(pairs))
            signs = np.fromiter((p[1] for p in pairs), dtype=np.float64, count=len(pairs))
            idx = encoded.indices.to_numpy(zero_copy_only=False)
            np.add.at(matrix, (rows, slots[idx]), signs[idx])
        norms = np.linalg.norm(matrix, axis=1)
        valid = norms > 0
        matrix[valid] /= norms[valid, None]
        return matrix, valid

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        matrix, valid = self.embed_arrow(pa.array(list(texts), type=pa.large_string()))
        return [matrix[i] if valid[i] else None for i in range(len(valid))]


def hashing_embedding(text: str | None, dimension: int = DIMENSION) -> list[float] | None:
    """The default embedding of one text, for tests and small lookups."""
    out = HashingEmbedder(dimension)([text])[0]
    return None if out is None else out.tolist()


class HttpEmbedder:
    """Embedder backed by a hosted embedding service speaking the common JSON shape.

    It posts ``{"model": ..., "input": [texts]}`` and reads
    ``data[i].embedding``.  ``batch_size=1`` sends one request per row, as a
    per-row client would; larger batches cut the request count.  A failed
    request, or a vector of the wrong length, gives ``None`` for the texts
    concerned.  ``post`` can be replaced, for instance by a test double.
    """

    def __init__(
        self,
        url: str,
        model: str,
        api_key: str | None = None,
        dimension: int = DIMENSION,
        batch_size: int = 1,
        timeout: float = 30.0,
        post: Callable[[str, dict, dict], dict] | None = None,
    ):
        self.url = url
        self.model = model
        self.api_key = api_key
        self.dimension = dimension
        self.batch_size = batch_size
        self.timeout = timeout
        self._post = post or self._http_post

    def _http_post(self, url: str, body: dict, headers: dict) -> dict:
        req = urllib.request.Request(url, data=json.dumps(body).encode(), headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read())

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        out: list[np.ndarray | None] = [None] * len(texts)
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        todo = [i for i, t in enumerate(texts) if t is not None and t.strip()]
        for start in range(0, len(todo), self.batch_size):
            chunk = todo[start : start + self.batch_size]
            try:
                reply = self._post(self.url, {"model": self.model, "input": [texts[i] for i in chunk]}, headers)
                vectors = [item["embedding"] for item in reply["data"]]
            except Exception:
                continue
            for i, vec in zip(chunk, vectors):
                arr = np.asarray(vec, dtype=np.float64)
                if arr.shape == (self.dimension,) and np.isfinite(arr).all():
                    out[i] = arr
        return out


def _to_list_array(rows: Sequence[np.ndarray | None], dimension: int) -> pa.Array:
    valid = np.array([r is not None for r in rows], dtype=bool)
    return _matrix_to_list_array(
        np.stack([r if r is not None else np.zeros(dimension) for r in rows]) if len(rows) else np.zeros((0, dimension)),
        valid,
    )


def _matrix_to_list_array(matrix: np.ndarray, valid: np.ndarray) -> pa.Array:
    dimension = matrix.shape[1]
    counts = np.where(valid, dimension, 0)
    offsets = np.zeros(len(valid) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    values = pa.array(matrix[valid].ravel(), type=pa.float64())
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~valid))


def embed_text(text: Column | str, embedder=None) -> Column:
    """Embed a string column; NULL where the embedder gives no vector.

    A batch of texts may be long, and its vectors are far wider than the texts,
    so they are made and returned ``ROWS_AT_ONCE`` at a time.
    """
    embedder = embedder or HashingEmbedder()
    col = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf(VECTOR_TYPE)
    def _embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, len(batch), ROWS_AT_ONCE)):
            if isinstance(embedder, HashingEmbedder):
                matrix, valid = embedder.embed_arrow(texts)
                yield _matrix_to_list_array(matrix, valid)
            else:
                yield _to_list_array(embedder(texts.to_pylist()), embedder.dimension)

    return _embed(col)


class RecordedEmbeddings:
    """Embeddings looked up among the recorded replies of a hosted service.

    A text's embedding is that of its latest successful reply with a finite
    vector of the right width.  Texts are found by the SHA-256 of their
    unaltered UTF-8 bytes; one without such a reply has no embedding.
    """

    def __init__(self, responses: DataFrame, dimension: int = DIMENSION):
        good = vector_is_finite(F.col("embedding")) & (F.size("embedding") == dimension)
        usable = responses.where((F.col("status") == 200) & F.coalesce(good, F.lit(False)))
        self.replies = usable.select("text_sha256", "response_id", "embedding")
        self.latest = usable.groupBy("text_sha256").agg(F.max("response_id").alias("response_id"))

    def look_up(self, rows: DataFrame, text: Column, name: str) -> DataFrame:
        """``rows`` first find the id of their reply, so that the far wider vectors are shuffled only once."""
        latest = self.latest.toDF("_digest", "_reply")
        found = self.replies.toDF("_digest", "_reply", name)
        with_id = rows.withColumn("_digest", F.sha2(text, 256)).join(latest, "_digest", "left")
        return with_id.join(found, ["_digest", "_reply"], "left").drop("_digest", "_reply")


def with_embedding(rows: DataFrame, text: Column, embedder=None, name: str = "_embedding") -> DataFrame:
    """``rows`` with the embedding of ``text``, computed by ``embedder`` or looked up in ``RecordedEmbeddings``."""
    if isinstance(embedder, RecordedEmbeddings):
        return embedder.look_up(rows, text, name)
    return rows.select("*", embed_text(text, embedder).alias(name))
