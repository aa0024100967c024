"""Order MinHash: document fingerprints that follow edit distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 8  # characters in a k-mer; a power of two
SKETCHES = 64
HEX_PER_SKETCH = 4

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Odd factors by which the first half of a k-mer of twice the length is hashed.
_STEPS = {1: _BASE, 2: np.uint64(0xD6E8FEB86659FD93), 4: np.uint64(0x94D049BB133111EB)}
_ORDERS = np.random.default_rng(2019).integers(0, 1 << 32, SKETCHES, np.uint32) | np.uint32(1)
# K-mers are compared under all orders in blocks of this many, which stay in the processor's cache.
BLOCK = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def _numbered_kmers(text: str) -> np.ndarray:
    """A 32-bit hash of each k-mer and its occurrence number, in text order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass") + bytes(4 * (K - 1)), np.uint32)
    kmers, width = codes.astype(np.uint64), 1
    while width < K:
        kmers = kmers[:-width] * _STEPS[width] + kmers[width:]
        width *= 2
    n = len(kmers)
    kmers = _mixed(kmers)
    # Sorting hash and place together groups equal k-mers and keeps them in text order.
    bits = np.uint64(n.bit_length())
    both = np.sort((kmers >> bits << bits) | np.arange(n, dtype=np.uint64))
    places = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.intp)
    group = both >> bits
    starts = np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(n), 0)
    number = np.empty(n, np.uint64)
    number[places] = np.arange(n) - np.maximum.accumulate(starts)
    numbered = _mixed(kmers + number * _BASE)
    return (numbered >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """``SKETCHES`` hashes of 4 hex digits each; equal texts have equal fingerprints.

    For each of as many orders of the numbered k-mers, the two least ones are
    taken, put back in text order, and hashed as a pair.  A shared hash needs
    both the same k-mers and the same order, which edits that move text break.
    The text is followed by blanks, so each character starts a k-mer.  An
    empty text has a fingerprint of zeros.
    """
    if not text:
        return "0" * (SKETCHES * HEX_PER_SKETCH)
    kmers = _numbered_kmers(text)
    rows = np.arange(SKETCHES)
    least, places = [], []
    for start in range(0, len(kmers), BLOCK):
        ranked = kmers[None, start : start + BLOCK] * _ORDERS[:, None]
        for _ in range(2):
            at = ranked.argmin(axis=1)
            least.append(ranked[rows, at].astype(np.int64))
            places.append(at + start)
            ranked[rows, at] = np.iinfo(np.uint32).max
    pick = np.argsort(np.stack(least, axis=1), axis=1, kind="stable")[:, :2]
    pair = np.sort(np.take_along_axis(np.stack(places, axis=1), pick, axis=1), axis=1)
    chosen = kmers[pair].astype(np.uint64)
    return (_mixed(chosen[:, 0] * _BASE + chosen[:, 1]) >> np.uint64(48)).astype(">u2").tobytes().hex()


def likeness(a: Column, b: Column) -> Column:
    """The share of equal sketches in two fingerprints, 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(SKETCHES * HEX_PER_SKETCH), F.lit(HEX_PER_SKETCH))
    size = F.lit(HEX_PER_SKETCH)
    return F.size(F.filter(places, lambda i: a.substr(i, size) == b.substr(i, size))) / F.lit(float(SKETCHES))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its column ``text`` as column ``name``, replaced if there.

    The whole text counts; a null text counts as empty.  All other columns stay.
    """

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return docs.withColumn(name, fingerprints(F.coalesce(text, F.lit(""))))
