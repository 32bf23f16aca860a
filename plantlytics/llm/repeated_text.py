"""Removal of long repeated byte strings, by a sparse suffix index.

A byte goes if a string of 200 bytes that covers it starts in two places or more of the
corpus.  Sorting every suffix would move the corpus many times over, so only sampled
suffixes take part.  Each 200-byte string names one: the suffix whose first 64 bytes
have the least hash inside the string.  Equal strings name equal suffixes at the same
place in them, so strings need comparing only with those that share a suffix.

Neighbouring strings mostly name the same suffix.  They are kept together as one piece,
and most pieces are settled whole:

1. a suffix that starts in one place only: none of its strings is repeated;
2. the same piece in two places: all of its strings are repeated;
3. what is left lies at the ends of repeated passages; only there the text is fetched
   again and the single strings are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table, text_slices

LENGTH = 200
LEAD = 64
CHUNK = 250_000
#: Suffixes with more different pieces than this have their strings compared by a shuffle instead of within a task.
PIECES_PER_TASK = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(31)


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes, built from runs of half the length."""
    whole, done, out = data.astype(np.uint64) + np.uint64(1), 0, None
    size, base = 1, _BASE
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                # prepend the runs of this size to what the smaller sizes have covered
                n = len(data) - done - size + 1
                out = whole if out is None else whole[:n] * factor + out[size:size + n]
                factor = base if done == 0 else factor * base
                done += size
            if size * 2 > length:
                break
            whole = whole[:-size] * base + whole[size:]
            base = base * base
            size *= 2
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(32))


def _least_place(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes the place of the least, the first of equal ones."""
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    return (least & np.uint64((1 << 31) - 1)).astype(np.int64)


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of text number, first start, number of starts, suffix hash and piece hash."""
    parts = [(i, at, t[at:at + CHUNK + LENGTH - 1]) for i, t in enumerate(texts)
             for at in range(0, len(t) - LENGTH + 1, CHUNK)]
    while parts:
        held, n = [], 0
        while parts and (not held or n + len(parts[-1][2]) <= CHUNK):
            held.append(parts.pop())
            n += len(held[-1][2])
        joined = b"".join(p[2] for p in held)
        sizes = np.array([len(p[2]) for p in held])
        ends = np.cumsum(sizes)
        hashes = _rolling(np.frombuffer(joined, np.uint8), LEAD)
        place = _least_place(hashes, LENGTH - LEAD + 1)
        part = np.repeat(np.arange(len(held)), sizes)[:len(place)]
        first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (part[1:] != part[:-1])]))
        last = np.minimum(np.append(first[1:], len(place)), ends[part[first]] - LENGTH + 1)
        first, last = first[last > first], last[last > first]
        view = memoryview(joined)
        digests = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                            zip(first.tolist(), (last + LENGTH - 1).tolist())], np.uint64)
        of = part[first]
        offset = np.array([p[1] for p in held]) - (ends - sizes)
        yield (np.array([p[0] for p in held])[of], first + offset[of], last - first,
               hashes[place[first]].view(np.int64), digests.view(np.int64))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        keys = [part.column(c).to_numpy() for c in ("k1", "k2")]
        for text, start, n, suffix, piece in pieces([(t or "").encode() for t in part.column("text").to_pylist()]):
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(k[text]) for k in keys), pa.array(start), pa.array(n.astype(np.int32)), pa.array(suffix),
                 pa.array(piece)], names=["k1", "k2", "start", "n", "suffix", "piece"])


def _with_text(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches with the text taken out of their rows, so that it is shuffled once only."""
    return text_slices(b.append_column("text", pc.struct_field(b.column("row"), [column])) for b in batches)


def _fetch(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces that are to be compared, of one row of each text."""
    for part in _with_text(batches, column):
        rows = []
        for k1, k2, text, wanted in zip(*(part.column(c).to_pylist() for c in ("k1", "k2", "text", "wanted"))):
            raw = text.encode()
            rows += [w | {"k1": k1, "k2": k2, "bytes": raw[w["start"]:w["start"] + w["n"] + LENGTH - 1]} for w in wanted]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_FETCHED)


_FETCHED = pa.schema([("k1", pa.int64()), ("k2", pa.int32()), ("suffix", pa.int64()), ("start", pa.int64()),
                      ("n", pa.int32()), ("crowded", pa.bool_()), ("bytes", pa.binary())])
_FETCHED_DDL = "k1 long, k2 int, suffix long, start long, n int, crowded boolean, bytes binary"


def _strings(batch: pa.RecordBatch) -> np.ndarray:
    """For every 200-byte string of the pieces: its hash, start and text key, as rows of an array."""
    n = batch.column("n").to_numpy().astype(np.int64)
    hashes = _rolling(np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8), LENGTH)
    size = n + LENGTH - 1
    of = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    return np.stack([hashes[(np.cumsum(size) - size)[of] + within].view(np.int64),
                     batch.column("start").to_numpy()[of] + within,
                     batch.column("k1").to_numpy()[of], batch.column("k2").to_numpy()[of].astype(np.int64)])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings that occur twice among a task's pieces, which hold all pieces of their suffixes."""
    found = [_strings(b) for b in batches if b.num_rows]
    if not found:
        return
    hashes, start, k1, k2 = np.concatenate(found, axis=1)
    del found
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    hit = np.flatnonzero(count[place] > 1)
    joins = (np.diff(hit) == 1) & (np.diff(start[hit]) == 1) & (np.diff(k1[hit]) == 0)
    first = np.concatenate([[True], ~joins])[:len(hit)]
    last = np.concatenate([~joins, [True]])[:len(hit)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(k1[hit[first]]), pa.array(k2[hit[first]].astype(np.int32)), pa.array(start[hit[first]]),
         pa.array(start[hit[last]] + LENGTH)], names=["k1", "k2", "from", "to"])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            hashes, start, k1, k2 = _strings(batch)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (k1, k2.astype(np.int32), start, hashes)],
                                             names=["k1", "k2", "from", "string"])


def _cut(batches: Iterator[pa.RecordBatch], column: str, as_text: bool) -> Iterator[pa.RecordBatch]:
    for part in _with_text(batches, column):
        kept, removed, runs = [], [], []
        for text, copies, spans in zip(*(part.column(c).to_pylist() for c in ("text", "copies", "spans"))):
            raw = (text or "").encode()
            if copies > 1 and len(raw) >= LENGTH:
                spans = [{"from": 0, "to": len(raw)}]
            out, at, n = [], 0, 0
            for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
                if a > at or not n:
                    out.append(raw[at:a])
                    n += 1
                at = max(at, b)
            kept.append(b"".join([*out, raw[at:]]))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(n)
        if as_text:
            kept = [raw.decode("utf-8", "ignore") for raw in kept]
        row = part.column("row")
        others = [f.name for f in row.type if f.name != column]
        rest = pa.StructArray.from_arrays([pc.struct_field(row, [c]) for c in others], names=others)
        yield pa.RecordBatch.from_arrays(
            [rest, pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["row", "kept", "n_removed", "n_spans"])


def _hashable(docs: DataFrame) -> list[str]:
    """The columns that Spark can hash: all but those with maps or variants in them."""
    return [f.name for f in docs.schema if not re.search(r"\b(map<|variant\b)", f.dataType.simpleString())]


def without_repeats(docs: DataFrame, text: str = "text", pieces_per_task: int = PIECES_PER_TASK,
                    as_text: bool = False) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``.

    Every row stays, if only with no bytes left.  A null text counts as empty.  Rows with
    equal texts of 200 bytes or more, repeated rows too, lose all of them.  With
    ``as_text``, ``kept`` is text, without characters of which only a part is left.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(value).alias("k1"),
                        F.hash(value).alias("k2"), F.xxhash64(*_hashable(docs)).alias("tag"))
    texts = stored(keyed.groupBy("k1", "k2").agg(F.count("*").alias("copies"), F.min("tag").alias("one")), "texts")
    index = stored(keyed.select("k1", "k2", F.col(f"row.{text}").alias("text")).mapInArrow(
        _index, "k1 long, k2 int, start long, n int, suffix long, piece long"), "suffixes").withColumn(
        "at", F.xxhash64("k1", "k2", "start"))

    repeated = index.groupBy("suffix").agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low <> high")
    shared = stored(index.join(repeated.select("suffix").hint("merge"), "suffix", "left_semi"), "shared-suffixes")
    classes = shared.groupBy("suffix", "piece").agg(
        (F.min("at") != F.max("at")).alias("whole"),
        F.min(F.struct("k1", "k2", "start", "n")).alias("sample"))
    classes = stored(classes, "pieces")
    open_ = classes.groupBy("suffix").agg(F.count("*").alias("n"), F.bool_and("whole").alias("settled")).where(
        "not settled").select("suffix", (F.col("n") > pieces_per_task).alias("crowded"))
    wanted = classes.join(open_, "suffix").groupBy("sample.k1", "sample.k2").agg(
        F.collect_list(F.struct("suffix", "sample.start", "sample.n", "crowded")).alias("wanted"))
    wanted = stored(wanted.join(texts, ["k1", "k2"]).select("k1", "k2", "one", "wanted"), "wanted-pieces")
    whole = stored(shared.join(classes.where("whole").select("suffix", "piece"), ["suffix", "piece"], "left_semi").select(
        "k1", "k2", F.col("start").alias("from"), (F.col("start") + F.col("n") + LENGTH - 1).alias("to")), "whole-pieces")

    rest = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"))

    # both joins deal the texts by the same keys, so Spark shuffles them once; "tag ^ one" keeps it so
    fetched = keyed.join(wanted.hint("merge"), ["k1", "k2"]).where("tag ^ one = 0").mapInArrow(
        lambda batches: _fetch(batches, text), _FETCHED_DDL)
    # many small tasks, as each holds all strings of its pieces
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = fetched.where("not crowded").repartition(tasks, "suffix").mapInArrow(_compare, "k1 long, k2 int, from long, to long")
    single = fetched.where("crowded").mapInArrow(_expand, "k1 long, k2 int, from long, string long")
    twice = single.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    single = single.join(twice, "string", "left_semi").select("k1", "k2", "from", (F.col("from") + LENGTH).alias("to"))
    # a set, as each copy of a text has the same spans; texts with copies go whole and need none
    spans = whole.union(ends).union(single).groupBy("k1", "k2").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    marks = texts.where("copies > 1").select("k1", "k2", "copies").join(spans, ["k1", "k2"], "full").withColumn(
        "copies", F.coalesce("copies", F.lit(1))).withColumn("spans", F.when(F.col("copies") == 1, F.col("spans")))
    return keyed.join(marks.hint("merge"), ["k1", "k2"], "left").withColumn("copies", F.coalesce("copies", F.lit(1))).mapInArrow(
        lambda batches: _cut(batches, text, as_text),
        f"row {rest.schema['row'].dataType.simpleString()}, kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats, and a digest of what remains."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "row.doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
