"""Repeated passages across documents, by MinHash banding of paragraphs.

Texts are compared in two ways.  Paragraphs (lines of SHINGLE_WORDS words or more; very long ones
in parts that the text itself names) are sets of five-word shingles.  BANDS keys of
BAND_ROWS minimum hashes each bring paragraphs with a similarity of 0.8 under a common
key with 98 % chance, equal ones always.  All different paragraphs under a key are
compared by their exact Jaccard similarity.  As a passage can also start in
the middle of a paragraph, windows of WINDOW_WORDS words are looked up too.  They start
where three words have the least hash of their surroundings, so a passage of about 55 words
or more that occurs twice has a whole window in common.

Connected paragraphs form a cluster, of which one copy stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table, text_slices
from plantlytics.llm.components import connected_components

ANCHOR_WINDOW = 28
WINDOW_WORDS = 24
SHINGLE_WORDS = 5
#: Longer paragraphs are cut, on average every PART_WORDS words, where the words' hash says so.
LONG_PARAGRAPH = 256
PART_WORDS = 128
BANDS, BAND_ROWS = 6, 3
LEAST_SIMILARITY = 0.8
#: Larger groups under one key are split by the shingles that similar paragraphs must share.
LARGE_GROUP = 20_000
#: Bits of the filter that picks the paragraphs to compare; it has this size for any corpus.
FILTER_BITS = 1 << 26

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SALTS = np.random.default_rng(7).integers(1, 2 ** 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = x * _MIX
    return x ^ (x >> np.uint64(31))


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(n):
            out = _mixed(out + words[i:i + len(out)])
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``size`` of them, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _paragraphs(lengths: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of a text's paragraphs, from the number of words of its lines."""
    ends = np.cumsum(lengths)
    starts, cuts = ends - lengths, np.flatnonzero(names % np.uint64(PART_WORDS) == 0)
    line = np.searchsorted(ends, cuts, side="right")
    starts = np.unique(np.concatenate([starts[lengths > 0], cuts[lengths[line] > LONG_PARAGRAPH]]))
    sizes = np.diff(starts, append=ends[-1])
    return starts[sizes >= SHINGLE_WORDS], sizes[sizes >= SHINGLE_WORDS]


def _windows(names: np.ndarray, n_words: int) -> np.ndarray:
    """First words of the windows that a text names; it has none if it is shorter than one."""
    if n_words < WINDOW_WORDS:
        return np.array([], np.int64)
    around = np.lib.stride_tricks.sliding_window_view(names, min(ANCHOR_WINDOW, len(names)))
    return np.unique(np.minimum(around.argmin(axis=1) + np.arange(len(around)), n_words - WINDOW_WORDS))


class Units:
    """Paragraphs, and windows unless left out, of some texts.

    ``text``, ``first`` and ``size`` say where each lies, ``shingles`` has the hashes of all,
    one after the other, and ``starts`` where each begins there.  Paragraphs come first.
    Words are lower-cased (A-Z) and split at white space.
    """

    def __init__(self, texts: list[str | None], windows: bool = True):
        places: tuple[list, list] = ([], [])  # of paragraphs and of windows: (text, first words, sizes, shingles)
        for number, text in enumerate(texts):
            lines = [line.split() for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]
            words = np.array([xxhash.xxh3_64_intdigest(w) for line in lines for w in line], np.uint64)
            if len(words) < SHINGLE_WORDS:
                continue
            names, found = _runs(words, 3), _runs(words, SHINGLE_WORDS)
            kinds = [_paragraphs(np.array([len(line) for line in lines]), names)]
            if windows:
                at = _windows(names, len(words))
                kinds.append((at, np.full(len(at), WINDOW_WORDS)))
            for of_kind, (first, size) in zip(places, kinds):
                of_kind.append((np.full(len(first), number), first, size, found[_ranges(first, size - SHINGLE_WORDS + 1)]))
        none = (np.array([], np.int64),) * 3 + (np.array([], np.uint64),)
        self.text, self.first, self.size, self.shingles = map(np.concatenate, zip(none, *places[0], *places[1]))
        self.paragraphs = sum(len(p[0]) for p in places[0])
        self.counts = self.size - SHINGLE_WORDS + 1
        self.starts = np.cumsum(self.counts) - self.counts

    def names(self) -> np.ndarray:
        """One number for each sequence of words; windows and paragraphs never share one."""
        if not len(self.starts):
            return np.array([], np.int64)
        place = _ranges(np.zeros(len(self.counts), np.int64), self.counts).astype(np.uint64)
        with np.errstate(over="ignore"):
            named = np.add.reduceat(_mixed(self.shingles + _mixed(place + np.uint64(1))), self.starts)
        named = (named >> np.uint64(1)) << np.uint64(1)
        named[self.paragraphs:] |= np.uint64(1)
        return named.view(np.int64)

    def bands(self) -> np.ndarray:
        """A row of BANDS keys for each paragraph."""
        out = np.zeros((self.paragraphs, BANDS), np.uint64)
        if self.paragraphs:
            starts = self.starts[:self.paragraphs]
            shingles = self.shingles[:starts[-1] + self.counts[self.paragraphs - 1]]
            for i, salt in enumerate(_SALTS):
                least = np.minimum.reduceat(_mixed(shingles ^ salt), starts)
                out[:, i // BAND_ROWS] = _mixed(out[:, i // BAND_ROWS] + least + np.uint64(i))
        return out.view(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        units = Units(part.column("text").to_pylist())
        keys = units.bands()
        bands = pa.ListArray.from_arrays(
            np.minimum(np.arange(len(units.first) + 1), len(keys)).astype(np.int32) * BANDS, keys.ravel())
        yield pa.RecordBatch.from_arrays(
            [part.column("row").take(pa.array(units.text)), pa.array(units.first.astype(np.int32)),
             pa.array(units.size.astype(np.int32)), pa.array(units.names()), bands],
            names=["row", "first_word", "n_words", "paragraph", "bands"])


def _places(names: np.ndarray) -> np.ndarray:
    return (_mixed(names.view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter_of(paragraphs: DataFrame) -> np.ndarray:
    """A bit field of fixed size in which every given paragraph has its bit set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            held[_places(batch.column(0).to_numpy())] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())], names=["bits"])

    return paragraphs.mapInArrow(run, "bits binary").rdd.map(lambda r: np.frombuffer(r.bits, np.uint8)).treeReduce(np.bitwise_or)


def _passes(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    places = _places(names)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _shingle_sets(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The distinct shingles, sorted, of every paragraph that the filter lets through."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            units = Units(part.column("text").to_pylist(), windows=False)
            names, places = np.unique(units.names(), return_index=True)
            chosen = _passes(shared.value, names)
            sets = [np.unique(units.shingles[units.starts[i]:units.starts[i] + units.counts[i]].view(np.int64))
                    for i in places[chosen]]
            yield pa.RecordBatch.from_arrays([pa.array(names[chosen]), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["paragraph", "shingles"])

    return rows.select("text").mapInArrow(run, "paragraph long, shingles array<long>").groupBy("paragraph").agg(
        F.first("shingles").alias("shingles"))


def similar_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (place, place) that connect all sets that are similar, directly or through others.

    Each set is compared with all later ones that it is not connected to yet.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    root, links = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        later = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        if not len(later):
            continue
        flat = shingles[_ranges(starts[later], sizes[later])]
        held = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        shared = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes[later]) - sizes[later])
        for j in later[shared >= LEAST_SIMILARITY * (len(own) + sizes[later] - shared)].tolist():
            if root[j] != root[i]:
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for group in batch.column("members"):
            names = group.values.field("paragraph").to_numpy()
            lists = group.values.field("shingles")
            flat, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            sets = [flat[a:b] for a, b in zip(cuts, cuts[1:])]
            found += [(names[i], names[j]) for i, j in similar_links(sets)]
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _similar(index: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b) between different paragraphs that connect all similar ones under a common key."""
    keys = index.select("paragraph", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.min("paragraph").alias("low"), F.max("paragraph").alias("high")).where("low <> high")
    members = stored(keys.join(crowded.select("band"), "band").distinct(), "paragraph-keys")
    if members.isEmpty():
        return members.selectExpr("paragraph a", "paragraph b")
    sets = _shingle_sets(rows, _filter_of(members.select("paragraph")))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("members"))
    # Sets with a similarity of s have one of their first n - ceil(s * n) + 1 shingles in common.
    first = F.slice("shingles", 1, F.size("shingles") - F.ceil(LEAST_SIMILARITY * F.size("shingles")).cast("int") + 1)
    groups = F.when(F.col("members") > LARGE_GROUP, F.transform(first, lambda s: F.xxhash64("band", s))).otherwise(F.array("band"))
    dealt = members.join(sizes, "band").join(sets, "paragraph").select(F.explode(groups).alias("group"), "paragraph", "shingles")
    return dealt.groupBy("group").agg(F.collect_list(F.struct("paragraph", "shingles")).alias("members")).where(
        F.size("members") > 1).select("members").mapInArrow(_links, "a long, b long")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each paragraph or window that occurs, or nearly so, elsewhere in the corpus.

    ``key``, ``first_word`` and ``n_words`` say where it is, ``cluster`` names the group of
    alike passages, and ``removed`` is false for the one that stays: that with the
    smallest key and place.  A null key comes last.  Passages of one text that overlap are
    not repeats of each other, nor are those of repeated rows, which count as one document.
    Null and empty texts and lines of fewer than SHINGLE_WORDS words have no paragraphs.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"), F.xxhash64(key, text).alias("key"))
    index = stored(rows.select(F.struct(F.col(key).alias("id"), "key").alias("row"), "text").mapInArrow(
        _index, f"row struct<id {docs.schema[key].dataType.simpleString()}, key long>, first_word int, n_words int, "
                "paragraph long, bands array<long>"), "paragraphs")
    roots = connected_components(_similar(index, rows), "a", "b").select(F.col("node").alias("paragraph"), "root")
    order = F.struct(F.col("row.id").isNull().alias("without"), "row.id", "row.key", "first_word", "n_words")

    def apart(a: Column, b: Column) -> Column:
        return (a["key"] != b["key"]) | (F.abs(a["first_word"] - b["first_word"]) >= F.least(a["n_words"], b["n_words"]))

    places = index.groupBy("paragraph").agg(F.min(order).alias("first"), F.max(order).alias("last")).join(roots, "paragraph", "left")
    named = stored(places.where(F.col("root").isNotNull() | apart(F.col("first"), F.col("last"))).withColumn(
        "cluster", F.coalesce("root", "paragraph")), "named-paragraphs")
    clusters = named.groupBy("cluster").agg(F.min("first").alias("stays"), F.max("last").alias("last")).where(
        apart(F.col("stays"), F.col("last")))
    repeated = stored(named.join(clusters.drop("last"), "cluster").select("paragraph", "cluster", "stays"), "repeated-paragraphs")
    return index.join(repeated, "paragraph").select(
        F.col("row.id").alias(key), "first_word", "n_words", "cluster", apart(order, F.col("stays")).alias("removed"))


def passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated passage of the documents, with its cluster and whether it is removed."""
    return repeated_passages(table(spark, folder, "documents"))
