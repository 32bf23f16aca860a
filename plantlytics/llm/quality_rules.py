"""Quality rules for documents, with cross-document line frequency.

A document's own text is measured first: words, symbols, repeated lines and repeated
word windows.  Then lines are counted over the corpus: a line that many different
texts of one host carry is page furniture (menus, notices) and is removed.  A document
that is left with few words of its own, or a small share of its words, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table, text_slices

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
#: Largest share of words, in percent, that may lie in repeated windows.
MOST_REPEATED = 20
#: A line is furniture if more than this many texts of its host carry it, however large the host is.
LINE_TEXTS = 20
#: On small hosts more than this many are enough, if they are also more than this share of the host's texts.
SMALL_HOST_TEXTS = 2
SMALL_HOST_SHARE = 0.5
#: Furniture lines that are sent to every task; more are joined.
MOST_BROADCAST_LINES = 4_000_000
#: Outside furniture a document needs LEAST_WORDS too, and this share of its words.
OWN_SHARE = 0.1

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    codes, n = ids, len(numbers)
    for i in range(1, size):  # number the windows of i + 1 words; ranks keep the codes below n * len(words)
        if n > 2 ** 62 // len(numbers):
            codes = np.unique(codes, return_inverse=True)[1]
            n = int(codes.max()) + 1
        codes = codes[:-1] * len(numbers) + ids[i:]
        n *= len(numbers)
    _, place, count = np.unique(codes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[place] > 1)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, again, 1)
    np.add.at(inside, again + size, -1)
    return int((np.cumsum(inside) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of MEASURES; words are runs without the six ASCII white-space characters."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    blanks = len(raw) - sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line.split()]
    return (len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words))


def _held(lines: pa.ListArray, known: np.ndarray) -> pa.Array:
    """For each text the distinct keys of its lines that are in ``known`` (sorted), or null if none is."""
    keys = lines.flatten().to_numpy()
    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lines), 0).to_numpy())
    found: list[set | None] = [None] * len(lines)
    for text, key in zip(np.searchsorted(ends, hits, side="right").tolist(), keys[hits].tolist()):
        found[text] = (found[text] or set()) | {key}
    return pa.array([None if keys is None else sorted(keys) for keys in found], pa.list_(pa.int64()))


def with_measures(docs: DataFrame, text: str = "text", lines: Column | None = None, known: np.ndarray | None = None) -> DataFrame:
    """``row`` (all columns of ``docs``) and the MEASURES of its text; a null text has no words.

    With ``lines``, the keys of a text's lines, there is also ``common``: those of them in ``known``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), *([] if lines is None else [lines.alias("lines")]))
    names = [x.split()[0] for x in MEASURES.split(", ")]
    shared = docs.sparkSession.sparkContext.broadcast(known)
    looked_up = lines is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.array([measure(t) for t in part.column("text").to_pylist()], np.int64).reshape(-1, len(names))
            common = [_held(part.column("lines"), shared.value)] if looked_up else []
            yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, found.T.copy()), *common],
                                             names=["row", *names, *["common"] * looked_up])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {MEASURES}"
                                + ", common array<long>" * looked_up)


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _line_key(line: Column) -> Column:
    """Hash of a line without case, digits and outer blanks."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), r"\d+", "0"))


def _text_id(text: Column, host: Column) -> Column:
    """One number for all copies of a text on a host; documents without a host form a host of their own."""
    return F.xxhash64(F.coalesce(host.cast("string"), F.lit("")), text)


def _on_host(line_key: Column, host: Column) -> Column:
    return F.xxhash64(F.coalesce(host.cast("string"), F.lit("")), line_key)


def furniture_lines(docs: DataFrame, text: str = "text", host: str = "source") -> tuple[DataFrame, DataFrame]:
    """The keys of lines that are furniture on their host, and those of all lines by text.

    Copies of one text count once.
    """
    texts = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("text"),
                        _text_id(F.col(text), F.col(host)).alias("text_id"))
    lines = texts.select("host", "text_id", F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''")
    lines = stored(lines.select("host", "text_id", _line_key(F.col("line")).alias("key")).distinct(), "lines")
    spread = lines.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_HOST_TEXTS)
    sizes = lines.select("host", "text_id").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    furniture = stored(spread.join(sizes, "host").where(
        (F.col("n") > LINE_TEXTS) | (F.col("n") > SMALL_HOST_SHARE * F.col("texts"))).select("host", "key"), "furniture")
    return furniture, lines


def _measured_with_common(docs: DataFrame, text: str, host: str) -> DataFrame:
    """``with_measures``, and ``common``: the keys of the text's lines that are furniture, or null if it has none.

    Up to MOST_BROADCAST_LINES furniture lines (8 bytes each) go to every task, so texts stay where
    they are.  More are joined to the texts that carry them.
    """
    furniture, lines = furniture_lines(docs, text, host)
    if furniture.count() > MOST_BROADCAST_LINES:
        common = stored(lines.join(furniture, ["host", "key"]).groupBy("text_id").agg(
            F.collect_list(_on_host(F.col("key"), F.col("host"))).alias("common")), "common-lines")
        found = with_measures(docs, text).withColumn("text_id", _text_id(F.col("row")[text], F.col("row")[host]))
        return found.join(common, "text_id", "left").drop("text_id")
    keys = [r[0] for r in furniture.select(_on_host(F.col("key"), F.col("host"))).collect()]
    if not keys:
        return with_measures(docs, text).withColumn("common", F.lit(None).cast("array<long>"))
    of_lines = F.transform(F.split(F.col(text), "\n"), lambda line: _on_host(_line_key(line), F.col(host)))
    return with_measures(docs, text, of_lines, np.sort(np.array(keys, np.int64)))


def apply_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``row``, its MEASURES, ``clean_text`` without furniture lines, ``base_failed`` and ``kept``.

    Every row gets a verdict, repeated rows each their own.  A null text stays null and
    fails, as it has no words.
    """
    row_text, row_host = F.col("row")[text], F.col("row")[host]
    found = _measured_with_common(docs, text, host)
    own = F.filter(F.split(row_text, "\n"), lambda line: ~F.array_contains("common", _on_host(_line_key(line), row_host)))
    clean = F.when(F.col("common").isNull(), row_text).otherwise(F.array_join(own, "\n"))
    left = F.size(F.filter(F.split("clean_text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    rich = (left >= LEAST_WORDS) & (left >= OWN_SHARE * F.col("n_words"))
    return found.withColumn("clean_text", clean).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(rich, F.lit(False))).drop("common")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_rules(docs).select(
        "row.doc_id", *[x.split()[0] for x in MEASURES.split(", ")], "base_failed", "kept")
