"""Latest row per key and size-checked broadcasts.

``latest_per_key`` is an aggregate, not a window: ``max(struct(order..., rest...))``
is computed partially on every map task before the shuffle, so a key that holds
a third of all rows is combined where it lies instead of landing whole in one
sorting task.  Struct comparison is deterministic, so ties between identical
copies resolve the same way every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def current_orders(orders: DataFrame) -> DataFrame:
    """Each production order in its newest extracted version."""
    return latest_per_key(orders, "order_id", "updated_at")


def latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Newest version (greatest updated_at) of each key of a versioned reference table."""
    return latest_per_key(df, key, "updated_at")


def once_per_id(df: DataFrame, key: str) -> DataFrame:
    """Rows that agree in ``key`` are copies of one record: keep one of them."""
    return df.dropDuplicates([key])


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger sides are joined by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
