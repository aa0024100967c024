"""A keyed Parquet table: merge rows by key, switch by an atomic commit.

Used by the streaming jobs to keep running aggregates that a micro-batch
updates.  A merge only writes the incoming rows; readers take the latest rows
of each key, so replaying the same micro-batch gives the same table.  Once
more rows were merged than the table had, it is written anew as a whole, so
the work grows with the merged rows and not with the table at each merge.
Keys compare NULL-safe, so a NULL key is one key like any other.
Each commit records the micro-batch id it applied.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvec.sources.fs import FileSystem

# Readers never have to bring together more merges than this.
MOST_MERGES = 50


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.fs = FileSystem(spark)

    def _versions(self) -> list[int]:
        names = self.fs.list_names(f"{self.root}/_log")
        return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))

    def state(self) -> dict:
        versions = self._versions()
        if not versions:
            return {"version": 0, "path": None, "batch_id": None}
        return json.loads(self.fs.read_text(f"{self.root}/_log/v{versions[-1]:08d}.json"))

    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{path}")

    def read(self) -> DataFrame:
        state = self.state()
        if state["path"] is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self._stored(state["path"])
        merged = state.get("merged", [])
        if not merged:
            return rows
        rows = rows.withColumn("_merge", F.lit(0))
        for place, path in enumerate(merged, 1):
            rows = rows.unionByName(self._stored(path).withColumn("_merge", F.lit(place)))
        latest = F.rank().over(Window.partitionBy(*self.keys).orderBy(F.desc("_merge")))
        return rows.withColumn("_latest", latest).where("_latest = 1").drop("_merge", "_latest")

    def merge(self, incoming: DataFrame, batch_id: int | None = None) -> None:
        """Add ``incoming``; its rows replace stored ones with the same key."""
        current = self.state()
        if current["path"] is None:
            return self.replace(incoming, batch_id)
        path = self._write(incoming)
        merged = [*current.get("merged", []), path]
        more = current.get("merged_rows", 0) + self._stored(path).count()
        self._commit({**current, "merged": merged, "merged_rows": more, "batch_id": batch_id})
        if len(merged) >= MOST_MERGES or more > current.get("rows", 0):
            self.replace(self.read(), batch_id)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Store ``rows`` in place of the whole content."""
        current = self.state()
        path = self._write(rows)
        self._commit({"version": current["version"], "path": path, "rows": self._stored(path).count(), "batch_id": batch_id})

    def _write(self, rows: DataFrame) -> str:
        path = f"data/{uuid.uuid4().hex}"
        rows.select(*[f.name for f in self.schema.fields]).write.parquet(f"{self.root}/{path}")
        return path

    def _commit(self, state: dict) -> None:
        """Make ``state`` the next version after the one it was made from."""
        version = state["version"] + 1
        self.fs.mkdirs(f"{self.root}/_log")
        tmp = f"{self.root}/_log/.tmp-{uuid.uuid4().hex}"
        self.fs.write_text(tmp, json.dumps({**state, "version": version}))
        if not self.fs.rename(tmp, f"{self.root}/_log/v{version:08d}.json"):
            raise RuntimeError(f"concurrent commit on {self.root}")
