"""Sharding by k-d tree: documents go to shards of nearly equal size.

The tree's points are the distinct texts, placed by their size and their checksum and
weighted by the bytes of all their copies.  A node is cut at the weighted median of the
dimension in which it is widest, until there is a leaf for each shard.  Medians are found for all
nodes of a level at once, by histograms that zoom in on the middle; only those
histograms, of bounded size, reach the driver.  Copies of a text stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table

SHARDS = 8
BINS = 1024
#: A cut is fine enough when the bin that holds the median has less than this share of the node's bytes.
TOLERANCE = 0.0005
#: Each dimension as a long whose order settles ties by the other one.
DIMENSIONS = {"by_size": "size * 4294967296 + text_crc32", "by_checksum": "text_crc32 * 2147483648 + size"}


Tree = dict[int, tuple[str, int]]


def _node(tree: Tree, depth: int, at: int = 1) -> Column:
    """The node of a row ``depth`` levels down; the children of node n are 2n and 2n + 1."""
    if depth == 0 or at not in tree:
        return F.lit(at << depth)
    dimension, cut = tree[at]
    return F.when(F.expr(DIMENSIONS[dimension]) <= cut, _node(tree, depth - 1, 2 * at)).otherwise(
        _node(tree, depth - 1, 2 * at + 1))


def _cut_nodes(placed: DataFrame) -> Tree:
    """A dimension and a cut, the weighted median, for each node of ``placed``."""
    size, checksum = F.log2("size"), F.col("text_crc32") / 2 ** 32
    spans = placed.groupBy("node").agg(
        F.sum("bytes").alias("bytes"),
        ((F.max(size) - F.min(size)) / 32 > F.max(checksum) - F.min(checksum)).alias("sized"),
        *[f(F.expr(d)).alias(f"{name}_{f.__name__}") for name, d in DIMENSIONS.items() for f in (F.min, F.max)]).collect()
    total = {s["node"]: s["bytes"] for s in spans}
    widest = {s["node"]: "by_size" if s["sized"] else "by_checksum" for s in spans}
    window = {s["node"]: (s[f"{widest[s['node']]}_min"], s[f"{widest[s['node']]}_max"]) for s in spans}
    before, tree = dict.fromkeys(window, 0), {}
    sized = F.col("node").isin([n for n, d in widest.items() if d == "by_size"])
    values = placed.select("node", "bytes", F.when(sized, F.expr(DIMENSIONS["by_size"])).otherwise(
        F.expr(DIMENSIONS["by_checksum"])).alias("value"))
    while window:
        bounds = placed.sparkSession.createDataFrame(
            [(n, low, high, (high - low) // BINS + 1) for n, (low, high) in window.items()],
            "node int, low long, high long, step long")
        bins = values.join(F.broadcast(bounds), "node").where("value between low and high").groupBy(
            "node", "low", "step", F.expr("(value - low) div step").alias("bin")).agg(
            F.sum("bytes").alias("bytes"), F.min("value").alias("first"), F.max("value").alias("last")).orderBy("node", "bin")
        halves: dict[int, list] = {}
        for row in bins.collect():
            halves.setdefault(row["node"], []).append(row)
        for n, rows in halves.items():
            seen = before[n]
            for row in rows:
                if 2 * (seen + row["bytes"]) >= total[n]:
                    break
                seen += row["bytes"]
            if row["first"] == row["last"] or row["bytes"] <= TOLERANCE * total[n]:
                # the whole bin goes to the side that is then nearer to half
                left = 2 * seen + row["bytes"] <= total[n]
                tree[n] = (widest[n], row["last"] if left else row["first"] - 1)
                del window[n]
            else:
                before[n], window[n] = seen, (row["first"], row["last"])
    return tree


def build_tree(points: DataFrame, shards: int = SHARDS) -> Tree:
    """Cuts that divide ``points`` (size, text_crc32 and their weight ``bytes``) into equal leaves.

    ``shards`` is a power of two.  An empty table gives an empty tree.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    tree: Tree = {}
    for depth in range(shards.bit_length() - 1):
        tree |= _cut_nodes(points.withColumn("node", _node(tree, depth)))
    return tree


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """``key``, size, text_crc32, ``shard`` and ``slot``, the row's place in its shard, for every row.

    The size is the text's bytes in UTF-8 and one more; a null text counts as empty.
    Repeated rows each get a slot.  A text whose copies outweigh a shard makes it larger.
    """
    raw = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = stored(docs.select(F.col(key), (F.octet_length(raw).cast("long") + 1).alias("size"),
                              F.crc32(raw).alias("text_crc32"), F.spark_partition_id().alias("part")), "shard-rows")
    points = stored(rows.groupBy("size", "text_crc32").agg(F.sum("size").alias("bytes")), "shard-points")
    tree = build_tree(points, shards)
    placed = rows.withColumn("shard", (_node(tree, shards.bit_length() - 1) - shards).cast("int"))
    # number the rows within each part of a shard, then add what the parts before it hold
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key, "text_crc32"))
    return placed.withColumn("place", within).join(offsets, ["shard", "part"]).select(
        key, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    return assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
