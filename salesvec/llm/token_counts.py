"""Count tokens once per distinct text, with a cache of earlier counts."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvec.session import run_dir
from salesvec.sources.fs import FileSystem

# Texts are encoded in batches of at most this many characters, if one text isn't longer.
BATCH_CHARS = 1_000_000
CUT_CHARS = 100_000
WORD_START = "▁"


def _words_stand_alone(model) -> bool:
    """Whether a sentencepiece model never joins a word to the space after it.

    Then a text may be cut at single spaces: each part starts with the word
    mark that stood for the space.
    """
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model.normalize("a  b ") == WORD_START + "a" + 2 * WORD_START + "b" + WORD_START and not any(
        WORD_START in piece.lstrip(WORD_START) for piece in pieces
    )


def _cutter(model) -> Callable[[str], list[str]]:
    """Cuts texts at single spaces into parts of about ``CUT_CHARS`` characters.

    Both neighbours of such a space are letters or digits that the model leaves
    as they are, so none of them vanishes or turns into another space.
    """

    @lru_cache(maxsize=4096)
    def plain(character: str) -> bool:
        return character.isalnum() and model.normalize(character) == WORD_START + character

    def parts(text: str) -> list[str]:
        found, start = [], 0
        while len(text) - start > CUT_CHARS:
            spaces = re.compile(r"(?<=\w) (?=\w)").finditer(text, start + CUT_CHARS)
            space = next((s.start() for s in spaces if plain(text[s.start() - 1]) and plain(text[s.end()])), None)
            if space is None:
                break
            found.append(text[start:space])
            start = space + 1
        return [*found, text[start:]]

    return parts


def token_counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """The counting function of a tokenizer file: ``.model`` (sentencepiece) or ``.json`` (tokenizers).

    Begin, end and other special tokens aren't added; texts are neither cut
    short nor padded.
    """
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        cut = _cutter(model) if _words_stand_alone(model) else lambda text: [text]

        def count(texts: list[str]) -> list[int]:
            parts = [cut(text) for text in texts]
            sizes = map(len, model.encode([p for some in parts for p in some], num_threads=1))
            return [sum(itertools.islice(sizes, len(some))) for some in parts]

        return count
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    raise ValueError(f"not a tokenizer file: {name}")


def _batches(texts: pd.Series) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def with_token_counts(docs: DataFrame, tokenizer_file: str, cache: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``cache`` is a folder of counts by tokenizer and text digest; without one
    a new folder is made for this run.  Texts whose digest it lacks are
    encoded, each distinct text once, and their counts appended to it.  The
    tokenizer's digest covers the whole file, so a changed vocabulary starts
    afresh.

    Texts are normalised in one way only, as others could change a count: a
    null text is an empty one, with 0 bytes and 0 tokens.  A null or repeated
    ``doc_id`` is a row like any other.  Other columns are ignored.  The
    tokenizer file is read where this function is called, not on executors.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    folder = f"{cache or run_dir(spark, 'token-counts')}/tokenizer={hashlib.sha256(content).hexdigest()}"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    stored_columns = "digest binary, n_tokens long"

    @F.pandas_udf("long")
    def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(tokenizer_file, content)
        for batch in batches:
            yield pd.Series([n for part in _batches(batch) for n in count(part)], dtype="int64")

    misses = texts.select("digest", "text").dropDuplicates(["digest"])
    if FileSystem(spark).exists(folder):
        misses = misses.join(spark.read.schema(stored_columns).parquet(folder), "digest", "left_anti")
    misses.select("digest", count_tokens("text").alias("n_tokens")).write.mode("append").parquet(folder)
    # Two runs may have added the same text at the same time.
    counts = spark.read.schema(stored_columns).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sized.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
