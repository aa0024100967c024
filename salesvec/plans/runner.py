"""Running a vector job: stage candidates once, write rejects, upsert records, log counts.

The candidates are written to the run folder before records and rejects are
split, so the embedder and the aggregates run exactly once per run; that
write also cuts the lineage.  Counts come from ``DataFrame.observe`` on the
staging write and on the input scans, so no extra pass is needed for them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesvec import DIMENSION, METRIC
from salesvec.operators.records import REASONS, RECORD, rejects_of, records_of
from salesvec.plans.jobs import JOBS, VectorJob
from salesvec.sources.tables import SalesTables
from salesvec.sources.vector_table import Commit, VectorTable

log = logging.getLogger("salesvec")

CANDIDATE_COLUMNS = ["namespace", "id", "values", "metadata", "reason"]


class ObservedTables(SalesTables):
    """Input tables whose scans count the rows they read."""

    def __init__(self, base: SalesTables):
        super().__init__(base.spark, base.root)
        self._base = base
        self.observations: dict[str, Observation] = {}

    def table(self, name: str) -> DataFrame:
        obs = Observation(f"read_{name}_{uuid.uuid4().hex[:8]}")
        self.observations[name] = obs
        return self._base.table(name).observe(obs, F.count(F.lit(1)).alias("rows"))

    def rows_read(self) -> dict[str, int]:
        out = {}
        for name, obs in self.observations.items():
            try:
                out[name] = int(obs.get.get("rows", 0))
            except Exception:
                out[name] = 0
        return out


@dataclass
class JobResult:
    namespace: str
    candidates: DataFrame
    counts: dict[str, int]
    rows_read: dict[str, int]
    commit: Commit | None = None
    rejects_path: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def records(self) -> DataFrame:
        return records_of(self.candidates)

    @property
    def rejects(self) -> DataFrame:
        return rejects_of(self.candidates)


def stage_candidates(spark: SparkSession, cands: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write candidates once and read them back; returns the staged frame and counts by reason."""
    obs = Observation(f"candidates_{uuid.uuid4().hex[:8]}")
    aggs = [F.count(F.lit(1)).alias("candidates")]
    aggs += [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in [RECORD, *REASONS]]
    cands.select(*CANDIDATE_COLUMNS).observe(obs, *aggs).write.mode("error").parquet(path)
    schema = cands.select(*CANDIDATE_COLUMNS).schema
    staged = spark.read.schema(schema).parquet(path)
    counts = {k: int(v) for k, v in obs.get.items()}
    return staged.select(*CANDIDATE_COLUMNS), counts


def run_job(
    spark: SparkSession,
    job: VectorJob | str,
    tables: SalesTables,
    table: VectorTable | None,
    work: str,
    run_id: str | None = None,
    dimension: int = DIMENSION,
    metric: str = METRIC,
    upsert: bool = True,
    namespace: str | None = None,
    before_commit: Callable[[], None] | None = None,
    **job_args,
) -> JobResult:
    """Run one vector job end to end.

    ``table`` is ensured (created, or checked for ``dimension`` and
    ``metric``) before anything runs.  Candidates are staged under
    ``<work>/candidates`` and the rejects, with their reasons, written to
    ``<work>/rejects``.  Records go to ``namespace``, the job's own by default.
    The commit keeps the counts and the path of the rejects; ``before_commit``
    is called when the merged rows are written, but not yet visible.  A job
    with no records writes nothing to the vector table.
    """
    job = JOBS[job] if isinstance(job, str) else job
    if table is not None:
        table.ensure(dimension, metric)
    observed = ObservedTables(tables)
    namespace = job.namespace if namespace is None else namespace
    cands = job.build(observed, dimension=dimension, **job_args).withColumn("namespace", F.lit(namespace))
    staged, counts = stage_candidates(spark, cands, f"{work}/candidates")
    rejects_path = f"{work}/rejects"
    rejects_of(staged).write.mode("error").parquet(rejects_path)
    commit = None
    if upsert and table is not None and counts.get(RECORD, 0) > 0:
        commit = table.upsert(
            namespace, records_of(staged), run_id=run_id, details={"counts": counts, "rejects": rejects_path},
            before_commit=before_commit,
        )
    result = JobResult(namespace, staged, counts, observed.rows_read(), commit, rejects_path)
    log.info(
        "job %s: rows read %s, candidates %d, records %d, rejects %s",
        job.namespace,
        result.rows_read,
        counts.get("candidates", 0),
        counts.get(RECORD, 0),
        {r: counts.get(r, 0) for r in REASONS if counts.get(r, 0)},
    )
    return result
