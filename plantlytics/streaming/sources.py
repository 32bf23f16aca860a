"""Streaming sources and sink helpers.

A table's landing area is either a folder of Parquet files that keeps receiving
new files (the usual case) or a single Parquet file; both are read as a file
stream under the declared schema, so nothing is inferred and new files are
picked up incrementally with their progress recorded in the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantlytics.schemas import TABLE_DDL
from plantlytics.sources.sinks import _fs


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = 16 * 2**30) -> DataFrame:
    """Stream of the rows of source table ``name`` stored under ``root``.

    A backlog is taken in batches of up to ``max_bytes_per_trigger``.  Late rows make most
    batches touch most days, so many small files must not mean many batches.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = (spark.readStream.schema(TABLE_DDL[name])
              .option("maxBytesPerTrigger", str(max_bytes_per_trigger)))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_available_now(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
