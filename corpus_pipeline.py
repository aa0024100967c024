"""From raw documents to shuffled training shards, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns the documents that go on.  Columns
beyond ``doc_id, text, source`` go on as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvec.llm.decontamination import find_contamination
from salesvec.llm.mixing import mix_sources
from salesvec.llm.quality import fit_quality_model, with_quality_score
from salesvec.llm.queries import GOOD_FROM, SHARDS, SOURCE_WEIGHTS, table
from salesvec.llm.sharding import shard_rows
from salesvec.llm.shingle_join import near_duplicate_groups
from salesvec.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from the labelled ones among all documents of the folder.
    """
    model = fit_quality_model(table(spark, folder, "documents"), table(spark, folder, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_quality_score(rows, model).where(F.col("score") >= GOOD_FROM).select("row.*")


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``row, text, doc_id`` with one id for each different document.

    Documents that share an id but not the text, or have none, get new ids
    below all others.  So they are judged by their own texts.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    name = F.struct("doc_id", digest.alias("digest")).alias("name")
    names = docs.select(name).distinct()
    unclear = names.groupBy("name.doc_id").count().where("count > 1 or doc_id is null").select(F.struct("doc_id").alias("id"))
    unclear = names.select("name", F.struct("name.doc_id").alias("id")).join(unclear, "id", "left_semi")
    unclear = staged(unclear.select("name", F.monotonically_increasing_id().alias("number")), "document-names")
    if unclear.isEmpty():
        return docs.select(F.struct("*").alias("row"), "text", "doc_id")
    lowest = docs.agg(F.min("doc_id")).first()[0] or 0
    own_id = F.coalesce(F.lit(lowest - 1) - F.col("number"), "doc_id")
    return docs.select(F.struct("*").alias("row"), "text", "doc_id", name).join(unclear, "name", "left").select("row", "text", own_id.alias("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows equal in id and text are one document.  Of documents that share an
    id, or have none, each is judged by its own text.
    """
    rows = with_own_ids(docs)
    groups = near_duplicate_groups(rows.select("doc_id", "text"))
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = rows.join(others, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select("row.*").union(once.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    # The whole row stands in for its id, so each row is judged where it lies, also without an id of its own.
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    return find_contamination(rows, table(spark, folder, "benchmark")).where("n_hit = 0").select("doc_id.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of documents, some of them several times.

    A document that the budget cuts through is taken whole.  Rows equal in
    id, source and text are taken equally often.
    """
    # Ids may be missing or repeated, so source and text tell rows apart, too.
    identity = F.struct("doc_id", "source", F.crc32("text").alias("text"))
    taken = mix_sources(docs.select(identity.alias("doc_id"), "source", "text"), SOURCE_WEIGHTS).where("taken > 0")
    times = taken.groupBy("doc_id").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), identity.alias("doc_id")).join(times, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each row with its shard and its slot there, and its size.

    Of the documents' columns those named like a result are replaced.
    """
    # The whole row goes along as one column, so that its names meet no others.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    placed = shard_rows(rows, SHARDS, keep=["row"])
    made = [name for name in placed.columns if name != "row"]
    return placed.select(*made, *[F.col("row")[name].alias(name) for name in docs.columns if name not in made])


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
