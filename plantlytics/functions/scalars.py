"""Combining one-row aggregates without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates (disjoint names):
    a union padded with NULLs, folded by a global aggregate."""
    cols = [c for f in frames for c in f.columns]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
