"""Groups of near-identical documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from salesvec.llm.staging import staged
from salesvec.operators.components import connected_components

NGRAM = 5
# The n-gram order is cut into this many ranges, whose overlaps are counted one by one.
FRAGMENTS = 8
# How many of the most common n-grams are told apart by frequency.
COMMON = 100_000
# N-grams whose repeats are counted together before they leave a task.
COUNTED = 2_000_000
# Bits of the filter that picks the documents to compare (8 MB): fewer bits than ids let more documents through.
FILTER_BITS = 1 << 26
FILTER_BLOCK = 1 << 15  # bits that ``bitmap_construct_agg`` sets in one value

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(content: bytes) -> np.ndarray:
    """The distinct ``NGRAM``-word sequences of a text as sorted 64-bit hashes.

    Words are what ASCII white space separates, with A-Z in lower case.  A
    text of fewer words has one sequence, all of it; without words, none.
    """
    words = content.translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.int64)
    width = min(NGRAM, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    grams = np.full(n, width, np.uint64)
    for i in range(width):
        grams = grams * _STEP + hashes[i : i + n]
        grams ^= grams >> np.uint64(29)
    return np.unique((grams * _STEP).view(np.int64))


def _set_id(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(grams.tobytes())[:12] if len(grams) else None


def bitmap(grams: np.ndarray) -> bytes:
    """A bit for each n-gram, by hash, among two to four times as many."""
    size = max(64, 2 << len(grams).bit_length())
    bits = np.zeros(size, bool)
    bits[grams & (size - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_shared(a: bytes, a_size: int, b: bytes, b_size: int) -> int:
    """How many n-grams two sets can share at most, by their bitmaps and sizes.

    Each bit that only one set has stands for at least one n-gram that the
    other lacks.
    """

    def folded(bitmap: bytes) -> int:
        bits, width = int.from_bytes(bitmap, "little"), len(bitmap)
        while width > min(len(a), len(b)):
            width //= 2
            bits = (bits >> 8 * width) | (bits & ((1 << 8 * width) - 1))
        return bits

    x, y = folded(a), folded(b)
    return (x & y).bit_count() + min(a_size - x.bit_count(), b_size - y.bit_count())


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document its set's size, id and bitmap; on some rows the n-grams repeated in this task, with counts."""
    columns = ["doc_id", "n", "set_id", "bits", "grams", "counts"]
    sets: dict[bytes, np.ndarray] = {}
    held = 0

    def repeats() -> tuple[np.ndarray, np.ndarray]:
        values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *sets.values()]), return_counts=True)
        return values[counts > 1], counts[counts > 1]

    for batch in batches:
        rows = []
        for doc_id, content in zip(batch["doc_id"], batch["text"]):
            grams = shingles(content)
            key = _set_id(grams)
            if key is not None and key not in sets:
                sets[key] = grams
                held += len(grams)
            rows.append((doc_id, len(grams), key, bitmap(grams), None, None))
            if held > COUNTED:
                rows.append((None, -1, None, None, *repeats()))
                sets, held = {}, 0
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
    if sets:
        last = [(None, -1, None, None, *repeats())]
        yield pd.DataFrame(last, columns=columns).astype({"doc_id": "Int64"})


def _common_grams(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams, sorted, and their places by frequency; ``COMMON`` at most."""
    counted = (
        summaries.where("n < 0")
        .select(F.explode(F.arrays_zip("grams", "counts")).alias("x"))
        .groupBy(F.col("x.grams").alias("gram"))
        .agg(F.sum("x.counts").alias("n"))
    )
    # How many there are from each power of two on tells from which count on they fit.
    sizes = counted.groupBy(F.floor(F.log2(F.col("n") * 1.0)).cast("int").alias("power")).count().collect()
    least = min((r["power"] for r in sizes if sum(s["count"] for s in sizes if s["power"] >= r["power"]) <= COMMON), default=62)
    rows = counted.where(F.col("n") >= F.lit(1 << least).cast("long")).collect()
    rows.sort(key=lambda r: (r["n"], r["gram"]))
    grams = np.array([r["gram"] for r in rows], np.int64)
    order = np.argsort(grams)
    return grams[order], order + 1


def _prefixes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``doc_id, prefix, common``: each set's first n-grams in the global order.

    The order puts common n-grams last, by frequency.  Two sets that are
    similar enough share one of these first n-grams.  A set that a task has
    seen is mostly left out when it comes again.
    """
    known, place = common

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[bytes] = set()
        for batch in batches:
            rows = []
            for doc_id, content in zip(batch["doc_id"], batch["text"]):
                grams = shingles(content)
                key = _set_id(grams)
                if key is None or key in done:
                    continue
                done.add(key)
                rank = np.zeros(len(grams), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    rank = np.where(known[at] == grams, place[at], 0)
                size = len(grams) - -(-percent * len(grams) // 100) + 1
                chosen = np.argsort(rank, kind="stable")[:size]
                rows.append((doc_id, grams[chosen], rank[chosen] > 0))
            if len(done) > 100_000:
                done.clear()
            yield pd.DataFrame(rows, columns=["doc_id", "prefix", "common"])

    return docs.where("doc_id is not null").mapInPandas(first, "doc_id long, prefix array<long>, common array<boolean>")


def _fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each set cut into the ``FRAGMENTS`` ranges of the n-gram order."""
    bounds = np.array([(i << 64) // FRAGMENTS - (1 << 63) for i in range(1, FRAGMENTS)], np.int64)
    for batch in batches:
        rows = []
        for grams in map(shingles, batch["text"]):
            parts = np.split(grams, np.searchsorted(grams, bounds))
            rows.extend((_set_id(grams), i, len(grams), part) for i, part in enumerate(parts))
        yield pd.DataFrame(rows, columns=["set_id", "fragment", "n", "grams"])


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sets can be similar enough if this n-gram is the first they share."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _pairs_across(holders: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x, y`` of an n-gram's holders in different components that can link, at least one outside ``main``.

    If this n-gram is the first that two linked sets share, it comes early in
    at least one of them: two late ones have too little left to share.  Their
    sizes are close, too.  So late holders never meet each other, as pages
    would that have most of a template in common, and neither do sets of
    different size.
    """
    early = (100 + percent) * F.col("place") <= (100 - percent) * F.col("n")
    # Linked sets are in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n") / math.log(101 / percent))
    held = holders.withColumns({"early": early, "band": band})
    both, one = F.array(F.lit(True), F.lit(False)), F.array(F.lit(True))
    asking = held.where("component != main").withColumn("early", F.explode(F.when(F.col("early"), both).otherwise(one)))
    asking = asking.withColumn("band", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)))
    pairs = asking.alias("x").join(held.alias("y"), ["gram", "early", "band"])
    return pairs.where("x.component != y.component").where(_may_link("x", "y", percent))


def _close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of sets whose bitmaps leave room for a link, with the ids of their documents."""

    @F.pandas_udf("long")
    def bound(a: pd.Series, a_n: pd.Series, b: pd.Series, b_n: pd.Series) -> pd.Series:
        return pd.Series(list(map(most_shared, a, a_n, b, b_n)), dtype="int64")

    def side(name: str) -> DataFrame:
        return classes.select(
            F.col("set_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "bits")]
        )

    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("bound", bound("a_bits", "a_n", "b_bits", "b_n"))
    return both.where((100 + percent) * F.col("bound") >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b", "a_id", "b_id")


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``ids``, and a few more.

    A bitmap of the hashed ids, of the same size for any number of them, goes
    to all tasks, so texts are picked where they lie.
    """

    def placed(doc_id: Column) -> list[Column]:
        place = F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(FILTER_BITS))
        return [F.floor(place / FILTER_BLOCK).alias("block"), (place % FILTER_BLOCK).alias("bit")]

    blocks = ids.select(*placed(F.col("id"))).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.select("*", *placed(F.col("doc_id"))).join(F.broadcast(blocks), "block")
    return found.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(texts.columns)


def _linked(pairs: DataFrame, texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The links (``a`` and ``b``, ids of documents) among ``pairs`` of sets.

    The overlap is counted for each fragment of the n-gram order by itself and
    summed up for each pair.  Only the sets of pairs that are still open after
    a look at their bitmaps are made, from the text of the class's first document.
    """
    close = staged(_close_pairs(pairs, classes, percent), "close-pairs")
    compared = _with_ids(texts, close.select(F.col("a_id").alias("id")).union(close.select("b_id")))
    sets = staged(
        compared.select("text").mapInPandas(_fragments, "set_id binary, fragment int, n int, grams array<long>"), "compared-sets"
    )

    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("set_id").alias(name), "fragment", F.col("grams").alias(f"{name}_grams"), F.col("n").alias(f"{name}_n")
        )

    cut = close.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    both = cut.join(side("a"), ["a", "fragment"]).join(side("b"), ["b", "fragment"])
    pair = ["a", "b", "a_id", "b_id", (F.col("a_n") + F.col("b_n")).alias("n")]
    partial = both.select(*pair, "fragment", F.size(F.array_intersect("a_grams", "b_grams")).alias("shared"))
    # Rows that repeat a document repeat its fragments, too.
    overlap = partial.distinct().groupBy("a", "b", "a_id", "b_id", "n").agg(F.sum("shared").alias("shared"))
    links = overlap.where((100 + percent) * F.col("shared") >= percent * F.col("n"))
    return staged(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")), "links")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of 5-word sequences (``shingles``)
    overlap in at least ``percent`` of their union.  ``component_id`` is the
    smallest ``doc_id`` reachable by links, the document itself included.

    No link between components is missed, yet groups aren't compared pair by
    pair.  Documents with equal sets are one.  Sets are compared only if they
    share one of their rarest n-grams: first all with the one that has it
    foremost, which joins most groups; then, where the holders of an n-gram are
    still in several components, those outside the foremost one's component
    with all others that can link by size and by place of the n-gram.

    A null text, or one without words, has no shingles and links with nothing.
    A null ``doc_id`` gives a null ``component_id`` and names no group; rows
    with one ``doc_id`` are in the group of either.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    summaries = staged(
        texts.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            _summaries, "doc_id long, n int, set_id binary, bits binary, grams array<long>, counts array<long>"
        ),
        "shingle-sets",
    )
    documents = summaries.where("n >= 0").select("doc_id", "n", "set_id")
    sets = summaries.where("set_id is not null and doc_id is not null").groupBy("set_id")
    classes = staged(sets.agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "set-classes")

    # N-grams that only one set has among its first ones go; common ones are known to be shared.
    index = _prefixes(texts, _common_grams(summaries), percent).select(
        "doc_id", F.posexplode(F.arrays_zip("prefix", "common")).alias("place", "x")
    )
    part = F.when(F.col("x.common"), F.pmod(F.hash("doc_id"), F.lit(1 << 20))).otherwise(-1)
    index = index.select(F.col("x.prefix").alias("gram"), part.alias("part"), "doc_id", "place")
    holders = Window.partitionBy("gram", "part").orderBy("doc_id")
    alone = F.lag("place").over(holders).isNull() & F.lead("place").over(holders).isNull()
    shared = index.withColumn("alone", alone).where("part >= 0 or not alone")
    sized = documents.where("set_id is not null").distinct()
    shared = staged(shared.join(sized, "doc_id").select("gram", "set_id", "n", "place").distinct(), "shared-ngrams")

    foremost = shared.groupBy("gram").agg(F.min(F.struct("place", "set_id", "n")).alias("f")).select("gram", "f.*")
    pairs = shared.alias("x").join(foremost.alias("y"), "gram").where("x.set_id != y.set_id").where(_may_link("x", "y", percent))
    pairs = staged(_ordered(pairs), "set-pairs")
    links = _linked(pairs, texts, classes, percent)
    reached = connected_components(links)
    owner = classes.select("set_id", "id").join(reached, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    placed = staged(shared.join(owner, "set_id"), "placed-ngrams")
    divided = placed.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("place", "set_id", "component")).alias("f")
    )
    divided = divided.where("low != high").select("gram", F.col("f.component").alias("main"))
    rest = _pairs_across(placed.join(divided, "gram"), percent)
    rest = staged(_ordered(rest).join(pairs, ["a", "b"], "left_anti"), "set-pairs")
    components = reached
    if not rest.isEmpty():
        components = connected_components(links.union(_linked(rest, texts, classes, percent)))

    groups = classes.select("set_id", "id").join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return documents.join(groups, "set_id", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    ids = F.col("x.set_id"), F.col("y.set_id")
    return pairs.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()
