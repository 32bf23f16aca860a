"""Session settings and the shared working folder.

All times in this library are UTC, so every job pins the session time zone.
Written tables go to a shared folder: ``spark.plantlytics.workspace`` if the session
names one, else ``<spark.checkpoint.dir>/plantlytics``, else the SQL warehouse
folder.  Nothing here picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.plantlytics.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "plantlytics", extra: dict | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, Arrow)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Dates, hours and months in every job are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def workspace(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    named = spark.conf.get(WORKSPACE_CONF, None)
    if named:
        return named.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/plantlytics"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/plantlytics"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never read what they overwrite."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
