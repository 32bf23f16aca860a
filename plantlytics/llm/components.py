"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.llm.common import stored


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours, and the node itself, to the smallest of them all.

    ``links`` holds directed pairs (node, other).  Only the per-node minimum is grouped,
    so a hub's many neighbours are never gathered in one place.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node"), F.least("node", "least").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    Node ids are longs.  Repeated links and links of a node to itself change nothing;
    rows with a null end are ignored.  Nodes without links are not returned.
    """
    pairs = stored(links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
                   .where("a is not null and b is not null and a <> b")
                   .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    mark = None
    while True:
        both = pairs.selectExpr("high node", "low other").union(pairs.selectExpr("low node", "high other"))
        large = _toward_minimum(both).where("other > node").selectExpr("other high", "least low").distinct()
        small = _toward_minimum(large.selectExpr("high node", "low other"))
        pairs = stored(small.selectExpr("other high", "least low").union(small.selectExpr("node high", "least low"))
                       .where("high <> low").distinct(), "links")
        before, mark = mark, pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38)"))).first()
        if mark == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select(F.col("low"), F.col("low")).distinct())
