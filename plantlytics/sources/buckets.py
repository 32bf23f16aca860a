"""Tables that are kept current by key without being rewritten.

Rows lie in hash buckets of their key, each bucket in a folder of its own.  A merge writes
new folders for the buckets it changes and then one small file that names the current
folder of every bucket.  That file is the commit: readers see the whole merge or
nothing of it, and a merge that fails leaves only folders that nothing names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantlytics.sources.sinks import _fs

BUCKETS = 64
_BUCKET = "_bucket"


class BucketedTable:
    """One row per ``key``; of two rows with the same key the one with the greater ``version`` counts.

    ``buckets`` is fixed when the table is first written.  Choose it so that a bucket is a
    few hundred megabytes at most.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, version: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.version = spark, root.rstrip("/"), key, version
        self.buckets = buckets

    def _commits(self) -> list[str]:
        fs, path = _fs(self.spark, f"{self.root}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def state(self) -> dict | None:
        """The newest commit: number of buckets, schema, newest version merged and each bucket's folder."""
        names = self._commits()
        if not names:
            return None
        row = self.spark.read.text(f"{self.root}/_commits/{names[-1]}", wholetext=True).first()
        return json.loads(row[0])

    def _commit(self, state: dict) -> None:
        """Name the new folders; fails if another merge committed in the meantime."""
        fs, path = _fs(self.spark, f"{self.root}/_commits/{state['number']:08d}.json")
        _, draft = _fs(self.spark, f"{self.root}/_commits/.{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"another merge into {self.root} was committed first")

    def _rows(self, state: dict, buckets: list[int] | None = None) -> DataFrame:
        paths = [f"{self.root}/{path}" for bucket, path in sorted(state["folders"].items())
                 if buckets is None or int(bucket) in buckets]
        schema = StructType.fromJson(state["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame | None:
        state = self.state()
        return None if state is None else self._rows(state)

    def newest_version(self):
        """The greatest ``version`` merged so far, as text; None for a new table."""
        return (self.state() or {}).get("newest")

    def _newer(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """The rows whose key is not stored, or stored with a smaller version."""
        known = stored.select(self.key, F.struct(F.col(self.version).alias("version")).alias("_known"))
        new, old = F.col(self.version), F.col("_known.version")
        newer = F.col("_known").isNull() | F.coalesce(new > old, old.isNull() & new.isNotNull())
        return rows.join(known, self.key, "left").where(newer).drop("_known")

    def merge(self, rows: DataFrame) -> int:
        """Merge rows, at most one per key, and return how many were new or newer.

        Stored rows with the same or a greater version stay, so merging rows again, or in
        another order, changes nothing and writes nothing.  A null version counts as the least.
        """
        state = self.state() or {"number": 0, "buckets": self.buckets, "folders": {}, "newest": None,
                                 "schema": rows.schema.jsonValue()}
        bucket = F.pmod(F.xxhash64(self.key), F.lit(state["buckets"])).cast("int")
        new = rows.withColumn(_BUCKET, bucket)
        if state["folders"]:
            touched = [r[0] for r in new.select(_BUCKET).distinct().collect()]
            new = self._newer(new, self._rows(state, touched))
        new = new.persist()
        sizes = {r[0]: r["count"] for r in new.groupBy(_BUCKET).count().collect()}
        if sizes:
            kept = self._rows(state, list(sizes)).withColumn(_BUCKET, bucket).join(new.select(self.key), self.key, "left_anti")
            folder = f"data/{uuid.uuid4().hex}"
            kept.unionByName(new).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}")
            newest = [v for v in (state["newest"], new.agg(F.max(self.version).cast("string")).first()[0]) if v is not None]
            self._commit(state | {
                "number": state["number"] + 1, "newest": max(newest, default=None),
                "folders": state["folders"] | {str(b): f"{folder}/{_BUCKET}={b}" for b in sizes}})
        new.unpersist()
        return sum(sizes.values())
