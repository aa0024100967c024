"""The shared vector table: Parquet files per namespace and bucket behind a versioned manifest.

Layout under the table root::

    _manifest/v00000001.json   dimension, metric, since when the version is
                               current, and per namespace the folder that
                               holds each bucket's rows now
    snapshots/<uuid>/...       Parquet files of one change

Every change writes new files first and then commits a new manifest version
by an atomic rename that refuses to overwrite, so a reader always sees each
namespace wholly before or wholly after a merge, and a stopped run leaves at
worst unreferenced files.  Each commit records the run that made it, so a
restarted refresh can skip namespaces it already committed.

A namespace's rows are dealt into buckets by a hash of their id.  An upsert
(insert new ids, replace existing ones, delete nothing) rewrites only the
buckets of its ids; the others' files go on as they are.  A namespace that
outgrows its buckets is dealt into more of them by the next upsert.

Older versions stay readable until ``expire_versions`` removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvec import DIMENSION, METRIC
from salesvec.functions import vectors as V
from salesvec.operators.records import metadata_json
from salesvec.sources import schemas
from salesvec.sources.fs import FileSystem

MANIFEST = "_manifest"
OLDEST = "oldest_readable"
# About 250 MB of vectors.
ROWS_PER_BUCKET = 20_000


class ManifestMismatch(ValueError):
    """The stored table was created with another dimension or metric."""


class ConcurrentCommit(RuntimeError):
    """Another writer committed the manifest version this writer wanted."""


@dataclass
class Commit:
    namespace: str
    version: int
    rows_in: int


class VectorTable:
    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self.fs = FileSystem(spark)
        self._made: set[str] = set()

    # -- manifest ---------------------------------------------------------------
    def _versions(self) -> list[int]:
        names = self.fs.list_names(f"{self.root}/{MANIFEST}")
        return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))

    def manifest(self, version: int | None = None) -> dict | None:
        """A version of the manifest, the newest by default."""
        versions = self._versions()
        if not versions:
            return None
        text = self.fs.read_text(f"{self.root}/{MANIFEST}/v{version or versions[-1]:08d}.json")
        return json.loads(text)

    def _commit(self, manifest: dict, expected_version: int, current_from: dt.datetime | None = None) -> int:
        version = expected_version + 1
        since = current_from or dt.datetime.now(dt.timezone.utc)
        manifest = dict(manifest, version=version, current_from=since.isoformat())
        folder = f"{self.root}/{MANIFEST}"
        self.fs.mkdirs(folder)
        tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
        self.fs.write_text(tmp, json.dumps(manifest, sort_keys=True))
        if not self.fs.rename(tmp, f"{folder}/v{version:08d}.json"):
            raise ConcurrentCommit(f"manifest version {version} of {self.root} exists already")
        return version

    def ensure(self, dimension: int = DIMENSION, metric: str = METRIC) -> dict:
        """Create the table if absent; otherwise check its dimension and metric."""
        current = self.manifest()
        if current is None:
            self._commit({"dimension": dimension, "metric": metric, "namespaces": {}}, 0)
            return self.manifest()
        if current["dimension"] != dimension or current["metric"] != metric:
            raise ManifestMismatch(
                f"{self.root} holds {current['dimension']}-wide {current['metric']} vectors, "
                f"not {dimension}-wide {metric}"
            )
        return current

    @property
    def dimension(self) -> int:
        return self._require()["dimension"]

    def _require(self) -> dict:
        current = self.manifest()
        if current is None:
            raise FileNotFoundError(f"no vector table at {self.root}")
        return current

    def namespaces(self) -> list[str]:
        return sorted(self._require()["namespaces"])

    def committed_by(self, run_id: str) -> set[str]:
        """Namespaces whose current snapshot was committed by ``run_id``."""
        return set(self.commit_details(run_id))

    def commit_details(self, run_id: str) -> dict[str, dict]:
        """What ``run_id`` kept with its commits, by namespace."""
        return {ns: e.get("details", {}) for ns, e in self._require()["namespaces"].items() if e.get("run_id") == run_id}

    # -- reading ----------------------------------------------------------------
    def read(self, namespaces: list[str] | None = None, manifest: dict | None = None) -> DataFrame:
        """Rows of the given namespaces (all by default), with the declared schema.

        ``manifest`` pins the version read; the current one by default.  An
        expired version is refused.
        """
        if manifest and self.fs.exists(oldest := f"{self.root}/{MANIFEST}/{OLDEST}") and manifest["version"] < int(self.fs.read_text(oldest)):
            raise LookupError(f"version {manifest['version']} of {self.root} has expired")
        entries = (manifest or self._require())["namespaces"]
        wanted = sorted(entries) if namespaces is None else [ns for ns in namespaces if ns in entries]
        return self._files([path for ns in wanted for path in entries[ns]["paths"].values()])

    def _files(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schemas.VECTOR_RECORDS)
        return self.spark.read.schema(schemas.VECTOR_RECORDS).parquet(*[f"{self.root}/{p}" for p in paths])

    # -- writing ----------------------------------------------------------------
    def import_records(self, stored: DataFrame, run_id: str | None = None) -> int:
        """Make stored rows (``VECTOR_RECORDS`` shape) the whole content, in place of what is there.

        One write, partitioned by namespace; rows that share (namespace, id)
        are copies, so one of each is kept.
        """
        manifest = self.manifest() or self.ensure()
        rows = _in_stored_shape(stored).dropDuplicates(["namespace", "id"])
        counts = {r["namespace"]: r["count"] for r in stored.groupBy("namespace").count().collect()}
        if None in counts:
            raise ValueError("stored rows need a namespace")
        buckets = {ns: self._buckets_for(n) for ns, n in counts.items()}
        paths = self._write(rows, buckets)
        entries = {
            ns: {"buckets": n, "paths": paths.get(ns, {}), "rows": counts[ns], "run_id": run_id} for ns, n in buckets.items()
        }
        return self._commit(dict(manifest, namespaces=entries), manifest["version"])

    def _buckets_for(self, rows: int) -> int:
        return 1 << max(0, -(-rows // self.rows_per_bucket) - 1).bit_length()

    def _write(self, rows: DataFrame, buckets: dict[str, int]) -> dict[str, dict[str, str]]:
        """Write rows of the given namespaces in one job; the folders by namespace and bucket."""
        folder = f"snapshots/{uuid.uuid4().hex}"
        self._made.add(folder)
        if buckets and list(buckets.values()) == [1]:
            rows.write.parquet(f"{self.root}/{folder}")
            return {ns: {"0": folder} for ns in buckets}
        # The prefix keeps an empty name apart from a missing one.
        rows = rows.withColumns({"_ns": F.concat(F.lit("n"), "namespace"), "_bucket": _bucket(buckets)})
        if max(buckets.values(), default=1) > 1:
            rows = rows.repartition("_ns", "_bucket")
        rows.write.partitionBy("_ns", "_bucket").parquet(f"{self.root}/{folder}")
        paths: dict[str, dict[str, str]] = {}
        for name in self.fs.list_names(f"{self.root}/{folder}"):
            if name.startswith("_ns="):
                names = self.fs.list_names(f"{self.root}/{folder}/{name}")
                paths[unquote(name[4:])[1:]] = {n[8:]: f"{folder}/{name}/{n}" for n in names if n.startswith("_bucket=")}
        return paths

    def _merged(self, manifest: dict, incoming: DataFrame, counts: dict[str, int]) -> dict[str, dict]:
        """The entries of the namespaces in ``counts`` after an upsert of ``incoming``, whose rows are written here."""
        old = {ns: manifest["namespaces"].get(ns) or {"buckets": self._buckets_for(n), "paths": {}, "rows": 0} for ns, n in counts.items()}
        buckets, rows, whole = {}, {}, set()
        for ns, n in counts.items():
            buckets[ns], rows[ns] = old[ns]["buckets"], old[ns]["rows"] + n
            room = 2 * buckets[ns] * self.rows_per_bucket
            if rows[ns] > room:
                # Replaced rows were counted as new ones so far.
                rows[ns] = self._files(list(old[ns]["paths"].values())).count() + n
            if rows[ns] > room:
                buckets[ns] = self._buckets_for(rows[ns])
                whole.add(ns)
        touched = {(ns, "0") for ns in counts}
        if max(buckets.values()) > 1:
            found = incoming.select("namespace", _bucket(buckets).alias("bucket")).distinct().collect()
            touched = {(r["namespace"], str(r["bucket"])) for r in found}
        replaced = {ns: {b: p for b, p in e["paths"].items() if ns in whole or (ns, b) in touched} for ns, e in old.items()}
        stored = self._files([path for paths in replaced.values() for path in paths.values()])
        kept = stored.join(incoming.select("namespace", "id"), ["namespace", "id"], "left_anti").select(incoming.columns)
        written = self._write(kept.unionByName(incoming), buckets)
        out = {}
        for ns, entry in old.items():
            untouched = {b: p for b, p in entry["paths"].items() if b not in replaced[ns]}
            out[ns] = {"buckets": buckets[ns], "paths": untouched | written.get(ns, {}), "rows": rows[ns]}
        return out

    def upsert_stored(self, stored: DataFrame, current_from: dt.datetime | None = None) -> int:
        """Upsert rows of any namespaces as they are (``VECTOR_RECORDS`` shape) in one commit; its version.

        ``current_from`` dates the version; it is now by default.
        """
        manifest = self._require()
        incoming = _in_stored_shape(stored).dropDuplicates(["namespace", "id"])
        counts = {r["namespace"]: r["count"] for r in stored.groupBy("namespace").count().collect()}
        if not counts:
            return manifest["version"]
        based_on = {ns: manifest["namespaces"].get(ns) for ns in counts}
        return self._commit_namespaces(self._merged(manifest, incoming, counts), based_on, current_from=current_from)

    def prepare_incoming(
        self, namespace: str, records: DataFrame, written_at: dt.datetime | None = None
    ) -> tuple[DataFrame, int]:
        """Incoming records in the stored shape, one per id, only rows an index accepts, and their number.

        Rows with a vector of the wrong length or with non-finite elements are
        refused.  Should one id come twice, the row with the greater content
        hash wins, so the choice does not depend on partitioning.
        """
        dimension = self.dimension
        meta = F.col("metadata")
        if isinstance(records.schema["metadata"].dataType, T.StructType):
            meta = metadata_json(meta)
        ts = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
        shaped = records.select(
            F.lit(namespace).alias("namespace"),
            F.col("id").cast("string").alias("id"),
            F.col("values").cast("array<double>").alias("values"),
            meta.alias("metadata"),
        ).where(
            F.col("id").isNotNull()
            & (F.size("values") == F.lit(dimension))
            & F.coalesce(V.vector_is_finite(F.col("values")), F.lit(False))
        )
        # Ids are almost always unique already; a narrow id-only job counts the
        # accepted ids and decides whether the wide rows need the (sort-based)
        # de-duplication at all.
        per_id = shaped.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        summary = per_id.agg(F.count(F.lit(1)).alias("ids"), F.max("n").alias("most")).first()
        ids, most = int(summary["ids"]), int(summary["most"] or 0)
        if most > 1:
            pick = F.xxhash64("values", "metadata")
            one = shaped.groupBy("id").agg(F.max_by(F.struct("values", "metadata"), pick).alias("_row"))
            shaped = one.select("id", "_row.values", "_row.metadata")
        stored = shaped.select(F.lit(namespace).alias("namespace"), "id", "values", "metadata", ts.alias("written_at"))
        return stored, ids

    def upsert(
        self,
        namespace: str,
        records: DataFrame,
        run_id: str | None = None,
        written_at: dt.datetime | None = None,
        details: dict | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> Commit:
        """Insert new ids and replace existing ones in ``namespace``; delete nothing.

        A narrow id-only job counts the accepted incoming rows; when there
        are none the table is left unchanged.  Otherwise one Spark job writes
        the merged buckets anew and one manifest commit switches to them.  ``details`` are kept with the commit.
        ``before_commit`` is called between the two; if it raises, readers go
        on seeing the table as it was.  Callers should pass staged records, as
        both jobs read them.
        """
        manifest = self.ensure(self.dimension, self._require()["metric"])
        incoming, rows_in = self.prepare_incoming(namespace, records, written_at)
        if rows_in == 0:
            return Commit(namespace, manifest["version"], 0)
        entry = self._merged(manifest, incoming, {namespace: rows_in})[namespace]
        if before_commit:
            before_commit()
        based_on = manifest["namespaces"].get(namespace)
        new_version = self._commit_namespaces({namespace: entry | {"run_id": run_id, "details": details or {}}}, {namespace: based_on})
        return Commit(namespace, new_version, rows_in)

    def _commit_namespaces(
        self, changed: dict[str, dict], based_on: dict[str, dict | None], attempts: int = 50, current_from: dt.datetime | None = None
    ) -> int:
        """Put the changed namespaces' entries into a new manifest version.

        Writers of other namespaces may commit meanwhile; the commit is then
        retried on the newest manifest.  If one of these moved on from
        ``based_on``, the new files would undo that change, so the commit is
        refused.
        """
        for _ in range(attempts):
            current = self._require()
            if any(current["namespaces"].get(ns) != entry for ns, entry in based_on.items()):
                raise ConcurrentCommit(f"namespaces {sorted(based_on)} of {self.root} changed during the merge")
            try:
                return self._commit(dict(current, namespaces=current["namespaces"] | changed), current["version"], current_from)
            except ConcurrentCommit:
                continue
        raise ConcurrentCommit(f"gave up committing namespaces {sorted(based_on)} of {self.root} after {attempts} attempts")

    # -- old versions -----------------------------------------------------------
    def expire_versions(self, retention: dt.timedelta, now: dt.datetime | None = None) -> tuple[list[dict], list[str]]:
        """Remove versions that no reader of the last ``retention`` can have begun with.

        A version stays if it was current at any moment since ``now`` minus
        ``retention``; the newest always does.  Returns the readable versions'
        manifests and the folders that nothing readable uses but which another
        ``VectorTable`` object wrote: those are left for the table's owner to
        delete.  Folders written through this object are deleted here.
        """
        manifests = [self.manifest(version) for version in self._versions()]
        since = [dt.datetime.fromisoformat(m["current_from"]) for m in manifests]
        start = (now or dt.datetime.now(dt.timezone.utc)) - retention
        readable = [m for m, until in zip(manifests, [*since[1:], None], strict=True) if until is None or until > start]
        # Written first, so that nobody begins to read what is about to go.
        self.fs.write_text(f"{self.root}/{MANIFEST}/{OLDEST}", str(readable[0]["version"]))
        used, all_paths = _paths_of(readable), _paths_of(manifests)
        unused = sorted(path for path in all_paths - used if self.fs.exists(f"{self.root}/{path}"))
        own = [path for path in unused if "/".join(path.split("/")[:2]) in self._made]
        for path in own:
            self.fs.delete_folder(f"{self.root}/{path}")
        return readable, [path for path in unused if path not in own]


def _paths_of(manifests: list[dict]) -> set[str]:
    return {path for m in manifests for entry in m["namespaces"].values() for path in entry["paths"].values()}


def _in_stored_shape(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.VECTOR_RECORDS.fields])


def _bucket(buckets: dict[str, int]) -> Column:
    """The bucket of a row, given the number of buckets of each namespace."""
    number = F.create_map(*[F.lit(x) for pair in buckets.items() for x in pair])[F.col("namespace")]
    return F.pmod(F.xxhash64("id"), number).cast("int")
