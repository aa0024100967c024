"""The full refresh: all five vector jobs merged into the shared vector table.

The jobs are independent, so they run as concurrent Spark jobs from driver
threads: small stages of one job fill the cores another leaves idle, and the
driver-side work of each overlaps the others.  Each namespace's merge is one
atomic manifest commit tagged with the run id; commits of different
namespaces retry on the newest manifest instead of overwriting each other.
A refresh restarted with the same run id skips namespaces that run already
committed and redoes the rest; since an upsert is idempotent apart from
``written_at``, a namespace redone after a stop between its write and its
commit gives the same rows.  Rejects and per-namespace counts of the run are
written next to it.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvec import DIMENSION, METRIC
from salesvec.operators.records import RECORD, metadata_json, rejects_of
from salesvec.plans.jobs import JOBS
from salesvec.plans.runner import JobResult, run_job
from salesvec.sources.tables import SalesTables
from salesvec.sources.vector_table import VectorTable


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a refresh between or inside namespaces."""


@dataclass
class RefreshResult:
    run_id: str
    results: dict[str, JobResult] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


REJECTS = "namespace string, source_id string, reason string"
EMBEDDING_JOBS = ("product_descriptions_2024", "segmentcriteria")


def all_candidates(tables: SalesTables, dimension: int = DIMENSION, embedder=None) -> DataFrame:
    """Candidates of all five jobs in one frame (``namespace, id, values, metadata, reason``)."""
    frames = []
    for ns, job in JOBS.items():
        args = {"embedder": embedder} if ns in EMBEDDING_JOBS else {}
        cands = job.build(tables, dimension=dimension, **args)
        frames.append(cands.select("namespace", "id", "values", metadata_json(F.col("metadata")).alias("metadata"), "reason"))
    return reduce(DataFrame.unionByName, frames)


def refresh_all(
    spark: SparkSession,
    tables: SalesTables,
    table: VectorTable,
    work: str,
    run_id: str | None = None,
    dimension: int = DIMENSION,
    metric: str = METRIC,
    stop_hook=None,
    concurrency: int = len(JOBS),
    embedder=None,
    namespaces: dict[str, str] | None = None,
) -> RefreshResult:
    """Run the five jobs, up to ``concurrency`` at a time, and upsert each into its namespace.

    ``embedder`` serves the two jobs that embed text, and ``namespaces`` may
    send a job's records to another namespace than its own.  The rejects and
    counts of all jobs of this run, those of earlier attempts included, are
    written to ``<work>/rejects`` and ``<work>/run_counts``.

    ``stop_hook(namespace, phase)`` is called before and after each
    namespace's job, and as ``written`` between its write and its commit; raising ``StopRequested`` there interrupts the run like
    a stop would: jobs already running finish and commit, no further job
    starts, and the exception is raised once they are done.
    """
    run_id = run_id or uuid.uuid4().hex
    table.ensure(dimension, metric)
    out = RefreshResult(run_id)
    done = table.committed_by(run_id)
    target = {ns: (namespaces or {}).get(ns, ns) for ns in JOBS}
    out.skipped = [ns for ns in JOBS if target[ns] in done]
    stopping = threading.Event()

    def one(ns: str) -> JobResult | None:
        if stopping.is_set():
            return None
        try:
            if stop_hook:
                stop_hook(ns, "before")
            result = run_job(
                spark, JOBS[ns], tables, table, f"{work}/{ns}-{uuid.uuid4().hex[:8]}", run_id=run_id, dimension=dimension,
                namespace=target[ns], before_commit=(lambda: stop_hook(ns, "written")) if stop_hook else None,
                **({"embedder": embedder} if ns in EMBEDDING_JOBS else {}),
            )
            if stop_hook:
                stop_hook(ns, "after")
            return result
        except BaseException:
            stopping.set()
            raise

    pending = [ns for ns in JOBS if target[ns] not in done]
    error = None
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(pending) or 1))) as pool:
        futures = {ns: pool.submit(one, ns) for ns in pending}
        for ns, future in futures.items():
            try:
                result = future.result()
            except BaseException as exc:
                error = error or exc
                continue
            if result is not None:
                out.results[ns] = result
    if error is not None:
        raise error
    # Jobs without records have no commit, so their own results tell.
    details = table.commit_details(run_id) | {
        r.namespace: {"counts": r.counts, "rejects": r.rejects_path} for r in out.results.values()
    }
    if details:
        rejects = spark.read.schema(REJECTS).parquet(*[d["rejects"] for d in details.values()])
        rejects.write.mode("overwrite").parquet(f"{work}/rejects")
        counts = [(ns, reason, int(n)) for ns, d in details.items() for reason, n in d["counts"].items()]
        spark.createDataFrame(counts, "namespace string, reason string, rows long").write.mode("overwrite").parquet(
            f"{work}/run_counts"
        )
    return out


def run_summary(cands: DataFrame) -> DataFrame:
    """Rows per (namespace, reason), ``record`` for emitted records; zero pairs omitted."""
    return cands.groupBy("namespace", "reason").agg(F.count(F.lit(1)).alias("rows"))


def rejected_records(cands: DataFrame) -> DataFrame:
    """Every refused candidate: namespace, source key as text, first reason."""
    return rejects_of(cands)


def change_log(stored: DataFrame, produced: DataFrame) -> DataFrame:
    """What a refresh does per (namespace, id): added, replaced, refreshed or kept.

    ``produced`` holds ``namespace, id, values`` of the records of the run.
    Metadata differences do not count.
    """
    s = stored.select("namespace", "id", F.col("values").alias("_old"), F.lit(True).alias("_stored"))
    s = s.dropDuplicates(["namespace", "id"])
    p = produced.select("namespace", "id", F.col("values").alias("_new"), F.lit(True).alias("_produced"))
    j = s.join(p, ["namespace", "id"], "full_outer")
    same = (F.size("_old") == F.size("_new")) & F.coalesce(F.col("_old") == F.col("_new"), F.lit(False))
    change = (
        F.when(F.col("_stored").isNull(), F.lit("added"))
        .when(F.col("_produced").isNull(), F.lit("kept"))
        .when(same, F.lit("refreshed"))
        .otherwise(F.lit("replaced"))
    )
    return j.select("namespace", "id", change.alias("change"))


def produced_records(cands: DataFrame) -> DataFrame:
    return cands.where(F.col("reason") == F.lit(RECORD)).select("namespace", "id", "values", "metadata")
