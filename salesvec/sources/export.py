"""Exports of vector rows: JSON-lines folders and batched sends to an external sink.

Folder export
    Spark's JSON writer with ``maxRecordsPerFile`` writes at most 100 rows
    per file, one sub-folder per namespace, into a fresh folder under the
    output root; a small pointer file committed by atomic rename then
    publishes it, so readers see the old export or the new one, never a mix.

Batched export
    ``mapInPandas`` cuts each partition into batches of at most
    ``batch_size`` records, hands each to a sink, and yields one receipt per
    batch.  Batch ids are derived from the partition and position, so a
    retried task sends the same batches under the same ids, and a sink that
    writes by id stays idempotent.  Receipts are written once and read
    back, so evaluating the result again sends nothing.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvec import DIMENSION
from salesvec.sources.fs import FileSystem

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("records", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


# -- folder export ------------------------------------------------------------------
def export_folder(stored: DataFrame, out_root: str, max_lines: int = 100) -> tuple[str, DataFrame]:
    """Write stored rows as JSON lines per namespace and publish the export.

    Each line has ``id``, ``values`` (non-finite elements as null) and
    ``metadata`` (the parsed JSON object, or the raw text when it does not
    parse).  Returns the published folder and one row per written file:
    ``namespace, file, lines``.  Rows are written by the tasks that read them,
    so a large namespace spreads over many.  Rows without a namespace share
    the folder of the empty one, and are listed under it.
    """
    spark = stored.sparkSession
    folder = f"{out_root.rstrip('/')}/export-{uuid.uuid4().hex}"
    clean = F.transform("values", lambda x: F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x))
    meta = F.coalesce(F.try_parse_json("metadata"), F.col("metadata").cast("variant"))
    rows = stored.select("namespace", "id", clean.alias("values"), meta.alias("metadata"))
    (
        rows.write.option("maxRecordsPerFile", max_lines)
        .option("ignoreNullFields", "false")
        .partitionBy("namespace")
        .json(folder)
    )
    _publish(spark, out_root, folder)
    written = spark.read.schema("value string, namespace string").text(folder)
    files = written.groupBy(F.coalesce("namespace", F.lit("")).alias("namespace"), F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).cast("int").alias("lines")
    )
    # The path is a URI, in which a plus stands for itself.
    file = F.url_decode(F.replace(F.substring_index("path", "/", -2), F.lit("+"), F.lit("%2B")))
    listing = files.select("namespace", file.alias("file"), "lines")
    return folder, listing


def _publish(spark: SparkSession, out_root: str, folder: str) -> None:
    """Point ``<out_root>/_published`` at ``folder`` by committing the next version file."""
    fs = FileSystem(spark)
    pub = f"{out_root.rstrip('/')}/_published"
    fs.mkdirs(pub)
    versions = [int(n[1:-5]) for n in fs.list_names(pub) if n.startswith("v") and n.endswith(".json")]
    version = max(versions, default=0) + 1
    tmp = f"{pub}/.tmp-{uuid.uuid4().hex}"
    fs.write_text(tmp, json.dumps({"folder": folder.rsplit("/", 1)[-1]}))
    if not fs.rename(tmp, f"{pub}/v{version:08d}.json"):
        raise RuntimeError(f"another export was published at {out_root} meanwhile")


def published_folder(spark: SparkSession, out_root: str) -> str | None:
    """The folder of the latest published export under ``out_root``."""
    fs = FileSystem(spark)
    pub = f"{out_root.rstrip('/')}/_published"
    versions = sorted(n for n in fs.list_names(pub) if n.startswith("v") and n.endswith(".json"))
    if not versions:
        return None
    return f"{out_root.rstrip('/')}/" + json.loads(fs.read_text(f"{pub}/{versions[-1]}"))["folder"]


# -- batched export -----------------------------------------------------------------
Sink = Callable[[str, str, pd.DataFrame], None]


class JsonLinesSink:
    """Writes each batch to ``<root>/<batch_id>.jsonl``; rewriting a batch id replaces its file.

    ``root`` is a full URI or a path that all executors share.

    With ``dimension`` set it refuses, like a vector index, a batch holding a
    vector of another length or with a non-finite element; with
    ``metadata_bytes``, one holding longer metadata.
    """

    def __init__(self, root: str, dimension: int | None = DIMENSION, metadata_bytes: int | None = None):
        self.root = re.sub("^file:/(?!/)", "file:///", root.rstrip("/"))
        self.dimension = dimension
        self.metadata_bytes = metadata_bytes

    def __call__(self, namespace: str, batch_id: str, batch: pd.DataFrame) -> None:
        lines = []
        for rec in batch.itertuples(index=False):
            values = np.asarray(rec.values, dtype=np.float64) if rec.values is not None else None
            if self.dimension is not None:
                if values is None or values.shape != (self.dimension,) or not np.isfinite(values).all():
                    raise ValueError(f"record {rec.id!r} is not a finite {self.dimension}-wide vector")
            if self.metadata_bytes is not None and len((rec.metadata or "").encode()) > self.metadata_bytes:
                raise ValueError(f"record {rec.id!r} has more than {self.metadata_bytes} bytes of metadata")
            lines.append(json.dumps({"id": rec.id, "values": None if values is None else values.tolist(), "metadata": rec.metadata}))
        fs, base = pafs.FileSystem.from_uri(self.root) if "://" in self.root else (pafs.LocalFileSystem(), self.root)
        fs.create_dir(base, recursive=True)
        tmp = f"{base}/.{batch_id}.{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp) as out:
            out.write(("\n".join(lines) + "\n").encode())
        fs.move(tmp, f"{base}/{batch_id}.jsonl")


def _batches(sink: Sink, batch_size: int, on_error: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        seq = 0
        pending: list[pd.DataFrame] = []
        size = 0
        current: str | None = None

        def send(batch: pd.DataFrame) -> pd.DataFrame:
            nonlocal seq
            namespace = str(batch["namespace"].iloc[0])
            batch_id = f"{namespace}-p{part:05d}-b{seq:06d}"
            seq += 1
            try:
                sink(namespace, batch_id, batch.drop(columns=["namespace"]).reset_index(drop=True))
                status, error = "ok", None
            except Exception as exc:
                if on_error != "skip":
                    raise
                status, error = "failed", str(exc)
            return pd.DataFrame(
                {"namespace": [namespace], "batch_id": [batch_id], "records": [len(batch)], "status": [status], "error": [error]}
            ).astype({"records": "int32"})

        def pieces(frame: pd.DataFrame):
            ns = frame["namespace"].to_numpy()
            cuts = np.flatnonzero(ns[1:] != ns[:-1]) + 1
            start = 0
            for cut in [*cuts.tolist(), len(frame)]:
                yield frame.iloc[start:cut]
                start = cut

        for frame in frames:
            for piece in pieces(frame):
                if len(piece) == 0:
                    continue
                ns = piece["namespace"].iloc[0]
                if current is not None and ns != current and size:
                    yield send(pd.concat(pending, ignore_index=True))
                    pending, size = [], 0
                current = ns
                pending.append(piece)
                size += len(piece)
                while size >= batch_size:
                    buf = pd.concat(pending, ignore_index=True)
                    yield send(buf.iloc[:batch_size])
                    rest = buf.iloc[batch_size:]
                    pending, size = [rest], len(rest)
        if size:
            yield send(pd.concat(pending, ignore_index=True))

    return run


def export_batches(
    records: DataFrame,
    sink: Sink,
    receipts_path: str,
    namespace: str | None = None,
    batch_size: int = 100,
    on_error: str = "fail",
) -> DataFrame:
    """Send records (``id, values, metadata``) to ``sink`` in batches; return the receipts.

    Records go to ``namespace``, or, when it is None, to their own
    ``namespace`` column; a batch never mixes namespaces.

    ``on_error="skip"`` records a failed batch as a ``failed`` receipt and
    goes on; ``"fail"`` stops the task, and with it the export, at the first
    failed batch.  Batches sent before a stop stay sent.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    meta = F.col("metadata")
    if isinstance(records.schema["metadata"].dataType, T.StructType):
        meta = F.to_json(meta, {"ignoreNullFields": "false"})
    ns = F.lit(namespace) if namespace is not None else F.col("namespace")
    rows = records.select(
        ns.alias("namespace"), F.col("id").cast("string").alias("id"), F.col("values"), meta.alias("metadata")
    )
    if namespace is None:
        rows = rows.sortWithinPartitions("namespace")
    receipts = rows.mapInPandas(_batches(sink, batch_size, on_error), RECEIPT_SCHEMA)
    receipts.write.mode("error").parquet(receipts_path)
    return records.sparkSession.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
