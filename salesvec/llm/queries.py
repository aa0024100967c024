"""One runnable function per query: ``(spark, data folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvec.llm.decontamination import find_contamination
from salesvec.llm.language import fit_language_profiles, with_language
from salesvec.llm.mixing import mix_sources
from salesvec.llm.pseudonyms import pseudonymised
from salesvec.llm.quality import fit_quality_model, with_quality_score
from salesvec.llm.ranked_search import search
from salesvec.llm.secrets import secret_spans
from salesvec.llm.sharding import shard_rows
from salesvec.llm.shingle_join import near_duplicate_groups
from salesvec.llm.token_counts import with_token_counts
from salesvec.llm.url_filter import judge_urls

SHARDS = 24
SOURCE_WEIGHTS = [5, 2, 1]
GOOD_FROM = 0.3
TOKEN_LIMIT = 4096
URL_ENTRIES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document by its id, the same in every run: 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    return pseudonymised(table(spark, sf_dir, "documents"), key="documents").select("doc_id", "text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from four folds of five of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = fit_quality_model(docs, labels.where(fold(5) != 0))
    scored = with_quality_score(docs, model)
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    return mix_sources(table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by format, and all spans as text."""
    found = secret_spans(table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ["assign", "access", "hex"]),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = table(spark, sf_dir, "documents")
    guessed = with_language(docs.select("doc_id", "text"), fit_language_profiles(docs.where(fold(3) != 1)))
    return guessed.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts."""
    return shard_rows(table(spark, sf_dir, "documents"), SHARDS)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and from how many items."""
    found = find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is over a context of 4096.

    The tokenizer defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = with_token_counts(table(spark, sf_dir, "documents"), tokenizer_file)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-identical documents that each document is in."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which entry of the list."""
    entries = spark.createDataFrame(URL_ENTRIES, "entry string, verdict string")
    return judge_urls(table(spark, sf_dir, "pages"), entries).select("page_id", "host", "path", "rule", "verdict")
