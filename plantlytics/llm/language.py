"""Language identification by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each rotated by its place, and a text is the sum of
its sequences.  A language's prototype is the sum of the normalised vectors of its
training texts; a document gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import table, text_slices

DIMENSIONS = 512
SYMBOLS = 512
UNKNOWN = "und"
#: Training reads about this many texts of each language at most, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 2000


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    """The vector number of each code point: 0 for all but letters."""
    slots = np.zeros(0x110000, np.int64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    slots[letters] = [1 + c % (SYMBOLS - 1) for c in letters]
    return slots


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def _sequences(text: str | None) -> np.ndarray:
    """Codes of the three-symbol sequences with a letter in the middle; words are padded by a blank."""
    points = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _letter_slots()[points]
    middle = np.flatnonzero(symbols[1:-1])
    return (symbols[middle] * SYMBOLS + symbols[middle + 1]) * SYMBOLS + symbols[middle + 2]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of length 1 for each text; zeros for a text without letters."""
    coded = [np.unique(_sequences(t), return_counts=True) for t in texts]
    distinct, column = np.unique(np.concatenate([c for c, _ in coded]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(c) for c, _ in coded])
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    first, second, third = _letter_vectors()
    counts = np.concatenate([n for _, n in coded]).astype(np.float32)
    for start in range(0, len(distinct), 4096):
        codes = distinct[start:start + 4096]
        vectors = first[codes // SYMBOLS ** 2] * second[codes // SYMBOLS % SYMBOLS] * third[codes % SYMBOLS]
        inside = (column >= start) & (column < start + 4096)
        weights = np.zeros((len(texts), len(codes)), np.float32)
        weights[row[inside], column[inside] - start] = counts[inside]
        out += weights @ vectors.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                        per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A prototype vector of length 1 for each non-null language of ``labelled``."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)).alias("draw")).where("lang is not null")
    # One number for each language, so texts are drawn where they lie.
    most = {r["lang"]: int(per_language / r["count"] * 1_000_003) for r in rows.groupBy("lang").count().collect()}
    if not most:
        return {}
    limits = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])
    sample = rows.where(F.col("draw") < limits[F.col("lang")]).select("lang", "text")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches, limit=300_000):
            vectors = text_vectors(part.column("text").to_pylist()).astype(np.float64)
            for i, name in enumerate(part.column("lang").to_pylist()):
                sums[name] = sums.get(name, 0) + vectors[i]
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * DIMENSIONS, "place": list(range(DIMENSIONS)), "value": total.tolist()})

    sums = sample.mapInArrow(add_up, "lang string, place long, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).toPandas()
    out = {}
    for name, rows_of in sums.sort_values("place").groupby("lang"):
        vector = rows_of["value"].to_numpy()
        if np.abs(vector).max() > 0:
            out[str(name)] = vector / np.linalg.norm(vector)
    return out


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang_pred`` and ``score``, the cosine cut to 0..1.

    A text that is null or has no letter gets ``und`` and 0, as does any text without
    prototypes.  Equal cosines go to the first language in alphabetical order.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            langs, scores = [], []
            batch = pa.RecordBatch.from_arrays([pa.array(part, pa.string(), from_pandas=True)], names=["text"])
            for piece in text_slices([batch], limit=300_000):
                vectors = text_vectors(piece.column("text").to_pylist())
                cosines = np.round(vectors @ matrix.T, 6) if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                known = np.abs(vectors).max(axis=1) > 0 if names else np.zeros(len(vectors), bool)
                langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, cosines[np.arange(len(best)), best].clip(0, 1), 0.0).tolist()
            yield pd.DataFrame({"lang": langs, "score": scores})

    return docs.select(F.struct("*").alias("row"), nearest(F.col(text)).alias("found")).select(
        "row", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def held_out(key: str = "doc_id"):
    """A quarter of the ids, chosen by their checksum, never takes part in training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    prototypes = language_prototypes(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = predict_language(docs.select("doc_id", "text"), prototypes)
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
