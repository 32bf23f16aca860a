"""Writers: zone tables, versioned tables, month partitions and file exports.

Parquet has no MERGE, so tables that are updated in place (upserts, history
snapshots, idempotent loads) are written as numbered version folders.  A new
version is written next to the old one and becomes current once Spark has
committed it (its ``_SUCCESS`` marker exists), so a job never overwrites the
path it is reading and a failed write leaves the previous version current.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")

# ISO-8601 with microseconds and the UTC offset, for text exports.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a zone table.  ``append`` adds rows, ``overwrite`` replaces the table.
    Appending an empty DataFrame is a no-op: callers check emptiness first when
    an append must not create files (see ``append_if_any``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def append_if_any(df: DataFrame, path: str) -> bool:
    """Append ``df`` to a Parquet table unless it has no rows; returns whether it wrote."""
    if df.isEmpty():
        return False
    df.write.mode("append").parquet(path)
    return True


class VersionedTable:
    """A table kept as ``<root>/v000001``, ``v000002``, ...; the highest committed
    version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m and committed(self.spark, f"{self.root}/{name}"):
                found.append(int(m.group(1)))
        return found

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/v{max(versions):06d}" if versions else None

    def read(self, schema: str | None = None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def commit(self, df: DataFrame, partition_by=None) -> str:
        """Write ``df`` as the next version and return its path."""
        all_names = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_dirs(self.spark, self.root)) if m]
        nxt = (max(all_names) + 1) if all_names else 1
        path = f"{self.root}/v{nxt:06d}"
        write_table(df, path, "errorifexists", partition_by)
        return path


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Dynamic partition overwrite: only partitions present in ``df`` are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; timestamps as ISO-8601 UTC, empty strings kept apart from nulls."""
    (df.write.mode("errorifexists").option("header", "true")
     .option("timestampFormat", ISO_TIMESTAMP)
     .option("emptyValue", '""').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_jsonl(df: DataFrame, path: str) -> None:
    """JSON lines with ISO-8601 UTC timestamps and null fields written out."""
    (df.write.mode("errorifexists")
     .option("timestampFormat", ISO_TIMESTAMP)
     .option("ignoreNullFields", "false")
     .json(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
               properties: dict | None = None) -> None:
    """Bulk append over JDBC; every task inserts its rows in batches."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
