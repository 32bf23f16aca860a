"""Machine identifiers from other systems.

Telemetry may carry a machine's control-system tag and maintenance a machine's
asset tag instead of its id.  The lookup maps every known identifier to the
machine id, preferring an exact machine id, then a control-system tag, then an
asset tag; matching is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.versions import broadcast_checked


def machine_id_lookup(machines: DataFrame) -> DataFrame:
    """(raw_id, machine_id, id_kind) for every machine id and tag, one row per raw_id."""
    m = machines.select("machine_id", "scada_tag_name", "asset_tag_number")
    ids = m.select(F.col("machine_id").alias("raw_id"), "machine_id",
                   F.lit("machine_id").alias("id_kind"), F.lit(1).alias("_prio"))
    scada = m.where(F.col("scada_tag_name").isNotNull()).select(
        F.col("scada_tag_name").alias("raw_id"), "machine_id", F.lit("scada_tag").alias("id_kind"),
        F.lit(2).alias("_prio"))
    asset = m.where(F.col("asset_tag_number").isNotNull()).select(
        F.col("asset_tag_number").alias("raw_id"), "machine_id", F.lit("asset_tag").alias("id_kind"),
        F.lit(3).alias("_prio"))
    best = F.min(F.struct("_prio", "machine_id", "id_kind")).alias("_m")
    return (ids.unionByName(scada).unionByName(asset).groupBy("raw_id").agg(best)
            .select("raw_id", F.col("_m.machine_id").alias("machine_id"), F.col("_m.id_kind").alias("id_kind")))


def resolve_machine_ids(df: DataFrame, machines: DataFrame, column: str = "machine_id",
                        keep_kind: bool = False) -> DataFrame:
    """Replace tags in ``column`` by machine ids; unknown values stay as they are."""
    lookup = broadcast_checked(machine_id_lookup(machines)).select(
        F.col("raw_id").alias("_raw_id"), F.col("machine_id").alias("_resolved"),
        F.col("id_kind").alias("_id_kind"))
    joined = df.join(lookup, F.col(column) == F.col("_raw_id"), "left")
    out = joined.withColumn(column, F.coalesce(F.col("_resolved"), F.col(column)))
    if keep_kind:
        out = out.withColumn("id_kind", F.coalesce(F.col("_id_kind"), F.lit("unknown")))
    return out.drop("_raw_id", "_resolved", "_id_kind")


def known_machines(df: DataFrame, machines: DataFrame, column: str = "machine_id") -> DataFrame:
    """Rows whose ``column`` is a machine id (semi join on the small machine table)."""
    ids = broadcast_checked(machines.select(F.col("machine_id").alias("_mid")).distinct())
    return df.join(ids, F.col(column) == F.col("_mid"), "left_semi")
