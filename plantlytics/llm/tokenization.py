"""Byte-level BPE encoding and decoding by tree reduction.

A text is cut in two around its middle, down to short leaves, and the tokens of the
parts are joined again.  A cut in the middle could split a word, so the parts end at the
nearest places on both sides that no match of the split pattern crosses and none looks
past from the left: before white space, and between a letter or digit and punctuation.
What lies between these places is encoded by itself.  So every character is encoded
once, also where a text has no such place for long, as between ideographs.
Decoding looks up each token's bytes and concatenates them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import table, text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
WINDOW_CHARS = 32
#: White space and punctuation are listed, as Python and the tokenizer may know different versions of Unicode.
SAFE_CUT = re.compile(r"(?<=\S)(?=[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])"
                      r"|(?<=[^\W_])(?=[!-/:-@\[-`{-~\u3001\u3002\uff01\uff0c\uff0e\uff1a\uff1b\uff1f])")


class TreeEncoder:
    """Encodes texts by the ranks in a rank file's content."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, leaf: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.leaf = leaf
        self._bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self._bpe.encode_ordinary(text)
        start, end = self._around(text, len(text) // 2)
        return self.encode(text[:start]) + self._bpe.encode_ordinary(text[start:end]) + self.encode(text[end:])

    @staticmethod
    def _around(text: str, middle: int) -> tuple[int, int]:
        """The last safe place up to ``middle`` and the first after it; the text's ends count as safe."""
        after = SAFE_CUT.search(text, middle + 1)
        start, size = 0, WINDOW_CHARS
        while not start and size < 2 * middle:
            start = max((m.start() for m in SAFE_CUT.finditer(text, max(middle - size, 0), middle + 1)), default=0)
            size *= 2
        return start, after.start() if after else len(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=4)
def _encoder(rank_lines: bytes) -> TreeEncoder:
    return TreeEncoder(rank_lines)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``token_ids``, an array of int, for every row of ``docs``.

    A null text counts as empty and has no tokens.  Repeated rows stay; other columns
    are left out, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for part in text_slices(batches):
            tokens = [np.array(encoder.encode(t), dtype=np.int32) for t in part.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate(tokens))
            yield pa.RecordBatch.from_arrays([part.column("kept"), ids], names=["kept", "token_ids"])

    kept_type = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kept_type}, token_ids array<int>").select("kept.*", "token_ids")


def decode(tokens: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """``tokens`` with one more column, ``decoded``: the bytes that the ids stand for (null: null)."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def to_bytes(ids):
        encoder = _encoder(shared.value)
        return ids.map(lambda x: None if x is None else encoder.decode(x.tolist()))

    return tokens.withColumn("decoded", to_bytes(column))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks()
    tokens = decode(encode(table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
