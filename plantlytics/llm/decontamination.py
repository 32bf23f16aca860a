"""Benchmark decontamination: find test passages in training documents and remove them.

Texts are lower-cased (A-Z) and cut into words: runs of digits, ASCII letters and
characters beyond ASCII.  Every window of consecutive words of a benchmark item goes
into a hash set that is broadcast.  Each document's windows are looked up in it by a
rolling hash, and every hit is verified word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table, text_slices

WINDOW_WORDS = 10
#: Benchmark text is broadcast in blocks of about this size; each block costs one more pass.
BLOCK_BYTES = 32_000_000

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _WORD_BYTES else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class WindowIndex:
    """The windows of a block of benchmark items, keyed by a hash of their word numbers."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[int, ...], set[str | None]]] = {}
        by_length = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text or "")]
            n = min(size, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                by_length[n][tuple(ids[i:i + n])].add(item)
        self.windows = {n: dict(found) for n, found in by_length.items()}
        self.hashes = {n: np.unique(np.array([self._hash(np.array(w, np.uint64), n)[0] for w in found], np.uint64))
                       for n, found in self.windows.items()}

    @staticmethod
    def _hash(ids: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros(len(ids) - n + 1, np.uint64)
        with np.errstate(over="ignore"):
            for i in range(n):
                out = (out + ids[i:i + len(out)]) * _STEP
                out ^= out >> np.uint64(29)
        return out

    def find(self, text_words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which words lie inside an occurring window, and the items whose windows occur."""
        hit, items = np.zeros(len(text_words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, text_words, [0] * len(text_words)), np.uint64, len(text_words))
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            found = self._hash(ids, n)
            at = np.searchsorted(hashes, found)
            for i in np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == found).tolist():
                owners = self.windows[n].get(tuple(ids[i:i + n].tolist()))
                if owners:
                    hit[i:i + n] = True
                    items |= owners
        return hit, items


def _cut(text: str, hit: np.ndarray) -> str:
    """``text`` without the stretches from the first to the last word of each run of hit words."""
    raw = text.encode("utf-8", "surrogatepass")
    spans = [m.span() for m in _WORD.finditer(raw.translate(_TO_WORDS))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    out, at = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        out.append(raw[at:spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")


def _count_blocks(benchmark: DataFrame, text: str) -> int:
    """In how many blocks the items have to be broadcast."""
    return int((benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES) + 1


def _block(benchmark: DataFrame, item: str, text: str, number: int, blocks: int) -> list[tuple[str | None, str | None]]:
    """The items of one block, dealt by hash."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).distinct().collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
                       size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``n_words``, ``n_hit``, ``items`` and ``clean_text``.

    An item shorter than a window is one window itself; an item or document that is null
    or has no words never hits.  ``items`` holds distinct item ids in string order; an
    item without an id marks words but is not listed.  ``clean_text`` is the text without
    the hit stretches (null: null).  Repeated rows each keep their row.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    blocks = _count_blocks(benchmark, text)
    for i in range(blocks):
        shared, last = spark.sparkContext.broadcast(WindowIndex(_block(benchmark, item, text, i, blocks), size)), i == blocks - 1

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in text_slices(batches):
                texts, counts, n_hits, hits, items = [], [], [], [], []
                for value, before, known in zip(*(part.column(c).to_pylist() for c in ("text", "hit", "items"))):
                    text_words = words(value or "")
                    hit, owners = index.find(text_words)
                    if before is not None:
                        hit |= np.frombuffer(before, bool)
                    counts.append(len(text_words))
                    n_hits.append(int(hit.sum()))
                    # the last pass cuts the text, so no second one needs workers of its own
                    texts.append(_cut(value, hit) if last and n_hits[-1] else value)
                    hits.append(hit.tobytes() if n_hits[-1] and not last else None)
                    items.append(sorted({*known, *owners} - {None}))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                     pa.array(n_hits, pa.int64()), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                    names=["row", "text", "n_words", "n_hit", "hit", "items"])

        found = found.mapInArrow(scan, found.schema)
        if not last:  # so that a task holds one block at a time
            found = stored(found, "scanned")
    return found.select("row", "n_words", "n_hit", "items", F.col("text").alias("clean_text"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
