"""Ranked full-text search through bit-sliced Bloom signatures.

Each block of documents keeps a bitmap for each hash slot, with a bit for each
document.  The bitmaps of a term's slots, combined, mark all documents that
hold it, and a few others.  Their weighted sum is therefore never below a
document's score, and only documents whose sum reaches the best scores known
so far are read again and scored exactly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from salesvec.llm.staging import staged

# Letters and digits, and everything beyond ASCII.  The same in Java, and in Python for UTF-8 bytes.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A term is entered once for each of these numbers that its count in the document reaches.
COUNTS = [1, 2, 3, 4, 6, 9, 17]
SLOTS_PER_ENTRY = 16
DOCS_PER_BLOCK, CELLS_PER_BLOCK = 1024, 1 << 24
# Terms of all requests in one pass over the signatures, and in one step of a task.
TERMS_PER_PASS, TERMS_PER_STEP = 500_000, 4096
# For each result wanted, so many documents with the greatest bounds are scored first, to learn what the others must reach.
SCORED_FIRST = 5
# Pairs of a request and a document that may be sent to all tasks, about 50 MB.
PAIRS_TO_SEND = 2_000_000


def term_counts(text: bytes) -> Counter:
    """How often each term occurs; only A-Z are lower-cased."""
    return Counter(re.findall(TERM.encode(), text.lower()))


def slots(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """Four slots below ``width``, a power of two, for each term at one of the ``COUNTS``."""
    mixed = (hashes + np.uint64(level << 32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    step = (mixed >> np.uint64(40)) | np.uint64(1)
    first = (mixed >> np.uint64(16)) & np.uint64(0xFFFFFF)
    return ((first + np.arange(4, dtype=np.uint64)[:, None] * step) & np.uint64(width - 1)).astype(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of documents (``doc_id``, ``text`` as bytes), those of like length together."""
    for batch in batches:
        hashes, times = [], []
        for text in batch.column("text"):
            counts = term_counts(text.as_py())
            hashes.append(np.fromiter(map(crc32, counts), np.uint64, len(counts)))
            times.append(np.fromiter(counts.values(), np.int64, len(counts)))
        entries = np.array([np.searchsorted(COUNTS, n, "right").sum() for n in times], np.int64)
        order = np.argsort(entries, kind="stable")
        order = order[entries[order] > 0]
        while len(order):
            # The longest documents left, as many as fit at the width that the longest needs.
            width = min(1 << 20, max(64, 1 << int(SLOTS_PER_ENTRY * entries[order[-1]] - 1).bit_length()))
            docs = order[-max(8, min(DOCS_PER_BLOCK, CELLS_PER_BLOCK // width)) :]
            order = order[: -len(docs)]
            terms, counts = np.concatenate([hashes[d] for d in docs]), np.concatenate([times[d] for d in docs])
            place = np.repeat(np.arange(len(docs)), [len(hashes[d]) for d in docs])
            bits = np.zeros((width, len(docs)), bool)
            for level, least in enumerate(COUNTS):
                reach = counts >= least
                bits[slots(terms[reach], level, width), place[reach]] = True
            ids = batch.column("doc_id").take(pa.array(docs))
            sizes = pa.array([[int(times[d].sum()) for d in docs]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(ids)], ids), sizes, pa.array([np.packbits(bits, axis=1).tobytes()])],
                ["doc_ids", "sizes", "bitmaps"],
            )


def signatures(docs: DataFrame) -> DataFrame:
    """Blocks of up to 1024 documents: ``doc_ids``, their ``sizes`` in terms, and the ``bitmaps`` of all slots.

    Documents without a term are left out.  The result suits any requests; write it to search repeatedly.
    """
    schema = StructType([StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType))])
    schema = schema.add("sizes", ArrayType(LongType())).add("bitmaps", "binary")
    return docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_sign, schema)


def length_factor(size: np.ndarray | int, documents: int, terms: int) -> np.ndarray | int:
    """How much a document's length dampens its counts: 100 at the mean length."""
    return 25 + (75 * size * documents) // terms


class Requests:
    """The weighted terms of a set of requests, and the size of the corpus."""

    def __init__(self, rows: list[Row], documents: int, terms: int):
        self.documents, self.terms = documents, terms
        self.weights: dict[int, dict[bytes, int]] = defaultdict(dict)
        for row in rows:
            self.weights[row["request"]][row["term"].encode()] = row["weight"]
        self.numbers = np.array(list(self.weights), np.int64)
        # Which requests hold each term, and its weight there: the places from ends[i - 1] to ends[i] belong to term i.
        holders: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for place, weights in enumerate(self.weights.values()):
            for term, weight in weights.items():
                holders[term].append((place, weight))
        self.hashes = np.fromiter(map(crc32, holders), np.uint64, len(holders))
        self.ends = np.cumsum([0, *map(len, holders.values())])
        self.places, self.term_weights = np.array([pair for found in holders.values() for pair in found], np.int64).reshape(-1, 2).T

    def bounds(self, sizes: np.ndarray, bitmaps: bytes) -> np.ndarray:
        """For each request and document of a block a number that its score can't exceed."""
        rows = np.frombuffer(bitmaps, np.uint8).reshape(-1, -(-len(sizes) // 8))
        damp = 8.0 * length_factor(sizes, self.documents, self.terms)
        most = np.array([*(n - 1 for n in COUNTS[1:]), 0], float)[:, None] + np.zeros(len(sizes))
        most[-1] = np.maximum(sizes, COUNTS[-1])
        worth = 1e9 * most / (1000.0 * most + damp)
        total = np.zeros(len(self.numbers) * len(sizes))
        for start in range(0, len(self.hashes), TERMS_PER_STEP):
            hashes = self.hashes[start : start + TERMS_PER_STEP]
            held, level = np.full((len(hashes), rows.shape[1]), 255, np.uint8), np.zeros((len(hashes), len(sizes)), np.uint8)
            for number in range(len(COUNTS)):
                held &= np.bitwise_and.reduce(rows[slots(hashes, number, len(rows))])
                if not held.any():
                    break
                level += np.unpackbits(held, axis=1, count=len(sizes))
            term, doc = np.nonzero(level)
            value = worth[level[term, doc] - 1, doc]
            # One entry for each request that holds the term.
            first, times = self.ends[start + term], self.ends[start + term + 1] - self.ends[start + term]
            entry = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            cell = self.places[entry] * len(sizes) + np.repeat(doc, times)
            total += np.bincount(cell, self.term_weights[entry] * np.repeat(value, times), len(total))
        return total.reshape(len(self.numbers), len(sizes)) * (1 + 1e-9)

    def scores(self, text: bytes, requests: list[int]) -> list[int]:
        """The exact scores of one document."""
        counts = term_counts(text)
        damp = 8 * length_factor(sum(counts.values()), self.documents, self.terms)
        worth = {term: 1_000_000_000 * n // (1000 * n + damp) for term, n in counts.items()}
        return [sum(w * worth.get(term, 0) for term, w in self.weights[request].items()) for request in requests]


def _candidates(requests: Broadcast, k: int, floors: dict[int, int] | None) -> Callable:
    """Pairs of a request and a document whose bound reaches the request's floor; without floors, the k greatest bounds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = requests.value.numbers
        best = np.zeros((len(numbers), k))
        least = np.array([floors.get(n, 0) for n in numbers.tolist()], float) if floors is not None else None
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = np.array(batch.column("sizes")[row].as_py(), np.int64)
                bound = requests.value.bounds(sizes, batch.column("bitmaps")[row].as_buffer())
                if least is None:
                    best = np.sort(np.concatenate([best, bound], axis=1), axis=1)[:, -k:]
                    low = best[:, 0]
                else:
                    low = least
                request, doc = np.nonzero((bound >= low[:, None]) & (bound > 0))
                ids = batch.column("doc_ids")[row].values.take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([pa.array(numbers[request]), ids, pa.array(bound[request, doc])], ["request", "doc_id", "bound"])

    return find


def _scored(docs: DataFrame, pairs: DataFrame, requests: Broadcast) -> DataFrame:
    """``request, doc_id, score`` of the given pairs, read from the texts."""

    def scores(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([requests.value.scores(text, numbers.tolist()) for text, numbers in zip(texts, wanted, strict=True)])

    wanted = pairs.groupBy(F.struct("doc_id").alias("doc")).agg(F.collect_set("request").alias("requests"))
    if pairs.count() <= PAIRS_TO_SEND:
        wanted = F.broadcast(wanted)
    read = docs.where("text is not null").select(F.struct("doc_id").alias("doc"), F.col("text").cast("binary").alias("text")).join(wanted, "doc")
    found = read.select("doc.doc_id", F.arrays_zip("requests", F.pandas_udf(scores, "array<bigint>")("text", "requests").alias("scores")).alias("found"))
    return found.select("doc_id", F.explode("found").alias("found")).select("found.requests", "doc_id", "found.scores").toDF("request", "doc_id", "score")


def _best(rows: DataFrame, k: int, by: str) -> DataFrame:
    order = Window.partitionBy("request").orderBy(F.desc(by), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def weighted_terms(docs: DataFrame, requests: DataFrame, documents: int) -> DataFrame:
    """``request, term, weight`` of all terms that some document holds: the rarer, the heavier, times its repeats."""

    def terms() -> Column:
        lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))

    wanted = requests.select("request", F.explode(terms()).alias("term")).groupBy("request", "term").count()
    held = docs.select(F.explode(F.array_distinct(terms())).alias("term"))
    held = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("held") + 1)))
    return wanted.join(held, "term").select("request", "term", (weight * F.col("count")).alias("weight"))


def search(docs: DataFrame, items: DataFrame, k: int = 10, signed: DataFrame | None = None) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  A score adds up the item's terms, repeats
    included, each by its rarity and by its count in the document, dampened in
    long documents.  Only scores above 0 count; equal ones are ranked by
    ``doc_id``.  Missing and empty texts find nothing and aren't found.  Rows
    with equal ids are separate documents, and separate items.

    ``signed`` takes stored ``signatures`` of the same documents.
    """
    spark = docs.sparkSession
    signed = staged(signatures(docs), "ranked-search") if signed is None else signed
    size = signed.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    items = staged(items.select(F.monotonically_increasing_id().alias("request"), "item_id", "text"), "ranked-search")
    terms = staged(weighted_terms(docs, items, size[0] or 0), "ranked-search")
    passes = -(-terms.count() // TERMS_PER_PASS)
    pair = StructType([StructField("request", terms.schema["request"].dataType), docs.schema["doc_id"]]).add("bound", "double")
    found = spark.createDataFrame([], StructType([*pair.fields[:2]]).add("score", "long").add("rank", "integer"))
    for number in range(passes):
        part = terms.where(F.pmod(F.xxhash64("request"), F.lit(passes)) == number).collect()
        requests = spark.sparkContext.broadcast(Requests(part, *size))
        likely = staged(_best(signed.mapInArrow(_candidates(requests, SCORED_FIRST * k, None), pair), SCORED_FIRST * k, "bound"), "ranked-search")
        known = _best(_scored(docs, likely, requests).where("score > 0"), k, "score").where(F.col("rank") == k)
        floors = {row["request"]: row["score"] for row in known.collect()}
        open_pairs = staged(signed.mapInArrow(_candidates(requests, k, floors), pair), "ranked-search")
        best = _best(_scored(docs, open_pairs, requests).where("score > 0"), k, "score")
        found = found.unionByName(staged(best, "ranked-search"))
    return found.join(items, "request").select("item_id", "rank", "doc_id", "score")
