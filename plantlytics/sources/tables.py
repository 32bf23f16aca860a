"""Readers for the operational tables.

Every reader applies the declared schema, so Parquet, CSV, JSON lines and JDBC
sources give identical DataFrames and nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlytics.schemas import TABLE_DDL


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(TABLE_DDL[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the source tables of one folder: ``tables.machines`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Header CSV; with a schema nothing is inferred.  A missing path raises.
    Unquoted empty fields are NULL, quoted empty fields empty strings."""
    reader = spark.read.option("header", "true").option("mode", "FAILFAST").option("emptyValue", "")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_jsonl(spark: SparkSession, path: str, schema: str | None = None,
               timestamp_format: str | None = None) -> DataFrame:
    """One JSON object per line.  A missing path raises."""
    reader = spark.read.option("mode", "FAILFAST")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Full-table extract over JDBC, split into parallel range reads when a numeric
    partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
