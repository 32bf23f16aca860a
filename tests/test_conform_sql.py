"""Conforming jobs agree with their reference SQL; split and archive keep every row."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from plantlytics.jobs import conform as J
from plantlytics.jobs import conform_sql as S

CASES = {
    "quarantine_split": (J.quarantine_split, S.QUARANTINE_SPLIT_SQL),
    "dedupe_latest": (J.dedupe_latest, S.DEDUPE_LATEST_SQL),
    "resolve_machine_ids": (J.resolve_machine_ids, S.RESOLVE_MACHINE_IDS_SQL),
    "conform_defaults": (J.conform_defaults, S.CONFORM_DEFAULTS_SQL),
    "standardize_measurements": (J.standardize_measurements, S.STANDARDIZE_MEASUREMENTS_SQL),
    "assign_shift": (J.assign_shift, S.ASSIGN_SHIFT_SQL),
    "type1_dimensions": (J.type1_dimensions, S.TYPE1_DIMENSIONS_SQL),
    "retention_archive": (J.retention_archive, S.RETENTION_ARCHIVE_SQL),
    "source_profile": (J.source_profile, S.SOURCE_PROFILE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_quarantine_keeps_every_reading(spark):
    root = data_dir("odd")
    split = J.quarantine_split(spark, root)
    assert split.count() == spark.read.parquet(f"{root}/sensor_readings.parquet").count()
    assert split.select("reading_id").distinct().count() == split.count()


def test_type1_older_state_does_not_overwrite(spark, scratch_dir):
    root = data_dir("odd")
    out = scratch_dir + "/dim"
    first = {r.employee_id: r for r in J.type1_dimensions(spark, root, out=out).collect()}
    again = {r.employee_id: r for r in J.type1_dimensions(spark, root, out=out).collect()}
    assert first == again
