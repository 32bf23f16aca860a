"""SimHash near-duplicate detection with deletion-variant signatures.

A document's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set.  Fingerprints are linked if they differ in at most two bits.
Two differing bits fall into two halves so that one half differs by one bit at most, so
every fingerprint is indexed by each half with each of its bits masked in turn.  Equal
keys are candidates, verified by the number of differing bits.

Keys that only two fingerprints share give the pair itself.  Where more share a key,
all pairs would grow with the square of the group.  Those fingerprints are indexed
again by all values within one bit of the whole fingerprint: two of them share such a
value exactly if they differ in two bits or fewer, so each value's members need only be
tied to the smallest one.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table
from plantlytics.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
ROWS_PER_TASK = 100_000
_HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; 0 for a text without words."""
    # bytes.lower() and bytes.split() know ASCII only: A-Z, and the six ASCII white-space characters
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    parts = [found[i:] for i in range(min(shingle, len(found)))]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _HASH_SEED) for s in zip(*parts)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[start:start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``fingerprint``, the 64 bits as a signed long."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    @F.pandas_udf("long")
    def of_text(texts):
        return texts.map(lambda t: np.uint64(fingerprint(t, shingle)).astype(np.int64)).astype(np.int64)

    return rows.select("row", of_text("text").alias("fingerprint"))


def _linked(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within MAX_DISTANCE bits of each other."""
    half = F.expr("""explode(transform(sequence(0, 63), i -> shiftleft(cast(i as bigint), 32) |
        (case when i < 32 then a & 4294967295L else shiftrightunsigned(a, 32) end) & ~shiftleft(1L, i % 32)))""")
    # read as stored, these short rows would make a few tasks, though each becomes 64 rows
    parts = max(fingerprints.sparkSession.sparkContext.defaultParallelism, math.ceil(fingerprints.count() / ROWS_PER_TASK))
    index = fingerprints.repartition(parts).select("a", half.alias("key"))
    shared = stored(index.groupBy("key").agg(F.count("*").alias("n"), F.min("a").alias("low"), F.max("a").alias("high"))
                    .where("n > 1"), "simhash-keys")
    pairs = shared.where(f"n = 2 and bit_count(low ^ high) <= {MAX_DISTANCE}").select(
        F.col("low").alias("a"), F.col("high").alias("b"))
    crowded = stored(index.join(shared.where("n > 2").select("key").hint("merge"), "key", "left_semi").select("a").distinct(),
                     "simhash-crowded")
    near = crowded.select("a", F.explode(F.expr(
        "concat(array(a), transform(sequence(0, 63), i -> a ^ shiftleft(1L, i)))")).alias("value"))
    least = near.groupBy("value").agg(F.count("*").alias("n"), F.min("a").alias("b")).where("n > 1").drop("n")
    return pairs.union(near.join(least, "value").where("a <> b").select("a", "b"))


def near_duplicate_groups(prints: DataFrame, key: str = "doc_id") -> DataFrame:
    """``fingerprint``, ``root`` and ``component_id`` for each distinct fingerprint of ``prints``.

    ``root`` names the component and ``component_id`` is the smallest non-null ``key`` in
    it (null if there is none).  Texts without words share fingerprint 0 and so one group.
    """
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash-classes")
    roots = connected_components(_linked(classes.select(F.col("fingerprint").alias("a"))), "a", "b")
    named = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return named.join(groups, "root").select("fingerprint", "root", "component_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    prints = stored(with_fingerprint(table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "fingerprint"), "simhash-prints")
    groups = near_duplicate_groups(prints)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest id.

    Rows without an id come last.  Of repeated rows one stays.
    """
    # the texts' own hash, unlike the fingerprint, is cheap to compute again when the rows are read for the result
    prints = stored(with_fingerprint(docs.select(key, text), text).select(
        F.col(f"row.{key}").alias("id"), F.xxhash64(f"row.{text}").alias("text_key"), "fingerprint"), "simhash-prints")
    # an id is unique to a group only together with a text, as ids may repeat
    order = F.struct(F.col("id").isNull().alias("without"), F.coalesce("id", F.lit(0)).alias("id"), "text_key")
    groups = near_duplicate_groups(prints, "id").select("fingerprint", "root")
    chosen = stored(prints.join(groups, "fingerprint").groupBy("root").agg(F.min(order).alias("of")).select("of.*"),
                    "simhash-chosen")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).isNull().alias("without"),
                       F.coalesce(key, F.lit(0)).alias("id"), F.xxhash64(text).alias("text_key"))
    keys = ["without", "id", "text_key"]
    return rows.join(chosen, keys, "left_semi").dropDuplicates(keys).select("row.*")
