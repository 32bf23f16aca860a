"""Byte-level BPE encoding of words by guess and check, and decoding.

A text's words are guessed first: each is cut greedily into the longest tokens that
fit.  Most guesses are what merging would give.  Tokens next to each other are right
exactly if no merge across their border would have come before the merges that made
them, so one vectorised check of all adjacent pairs finds the wrong guesses, and only
those words are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from plantlytics.llm.common import table, text_slices

MODEL_FILE = "byte_bpe_50k.json"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose tokens a worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 500_000
LONG_WORD = 64
#: Stands between words that are guessed together; a letter above U+00FF is in no token.
BETWEEN = "\u0100"
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: visible bytes themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts by the vocabulary and merges of a tokenizer file's content (byte-level BPE)."""

    def __init__(self, model: bytes):
        told = json.loads(model)
        letters = _byte_letters()
        vocab = {bytes(map(letters.__getitem__, t)): i for t, i in told["model"]["vocab"].items()}
        self._bytes = {i: t for t, i in vocab.items()}
        self._single = [vocab[bytes([b])] for b in range(256)]
        self._special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self._bytes |= {i: t.encode() for t, i in self._special.items()}
        self._border = regex.compile("|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) or r"(?!)")
        self._library = Tokenizer.from_str(model.decode())

        size = max(self._bytes) + 1
        # Token t is made by merge number made[t] of left[t] and right[t]; single bytes are there from the start.
        self._made = np.full(size, -1)
        self._left, self._right = np.arange(size), np.arange(size)
        self._merges: dict[tuple[int, int], int] = {}
        self._result: list[int] = []
        for rank, merge in enumerate(told["model"]["merges"]):
            a, b = (bytes(map(letters.__getitem__, part)) for part in (merge if isinstance(merge, list) else merge.split(" ")))
            a, b, both = vocab[a], vocab[b], vocab[a + b]
            if self._made[both] >= 0 or len(self._bytes[both]) == 1:
                raise ValueError(f"two merges make token {both}")
            self._made[both], self._left[both], self._right[both] = rank, a, b
            self._merges[a, b] = rank
            self._result.append(both)
        pairs = np.array([a * size + b for a, b in self._merges])
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order
        self._longest = ahocorasick.Automaton()
        for token, i in self._reachable(vocab).items():
            self._longest.add_word(token.decode("latin-1"), i)
        self._longest.make_automaton()
        self._known: dict[str, tuple[int, ...]] = {}

    def _reachable(self, vocab: dict[bytes, int]) -> dict[bytes, int]:
        """The tokens that merging makes of their own bytes; others are never guessed."""
        merged = np.argsort(self._made, kind="stable")
        merged = merged[self._made[merged] >= 0]
        made = self._made[merged]
        fine = np.ones(len(self._made), bool)
        wrong = self._clash(self._left[merged], self._right[merged], made, made - 1)
        for token, clash in zip(merged.tolist(), wrong.tolist()):
            fine[token] = not clash and fine[self._left[token]] and fine[self._right[token]]
        return {t: i for t, i in vocab.items() if len(t) == 1 or (self._made[i] >= 0 and fine[i])}

    def _clash(self, a: np.ndarray, b: np.ndarray, a_until: np.ndarray, b_until: np.ndarray) -> np.ndarray:
        """Whether a merge across the border of each pair (a, b) comes before those that its tokens take part in.

        ``a_until`` and ``b_until`` number the merges that use up a and b.  The pairs are
        taken apart from the latest merge back to single bytes, so every two pieces that
        ever met at the border are looked up.  Of equal merges the left one comes first.
        """
        found = np.zeros(len(a), bool)
        at = np.arange(len(a))
        while len(at):
            code = a * len(self._made) + b
            place = np.minimum(np.searchsorted(self._pairs, code), len(self._pairs) - 1)
            across = np.where(self._pairs[place] == code, self._ranks[place], NEVER)
            clash = (across < a_until) & (across <= b_until)
            found[at[clash]] = True
            made_a, made_b = self._made[a], self._made[b]
            undo_a = made_a > made_b
            a_until, b_until = np.where(undo_a, made_a, a_until), np.where(undo_a, b_until, made_b)
            on = ~clash & (np.maximum(made_a, made_b) >= 0)
            a, b = np.where(undo_a, self._right[a], a), np.where(undo_a, b, self._left[b])
            at, a, b, a_until, b_until = (x[on] for x in (at, a, b, a_until, b_until))
        return found

    def _merge(self, word: bytes) -> list[int]:
        """Merge from single bytes, always the pair with the least rank, the leftmost first."""
        ids = [self._single[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank_of, result = self._merges.get, self._result
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            ids[i:i + 2] = [result[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for long words, with a heap of the pairs that can merge."""
        n, merges = len(ids), self._merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or merges.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self._result[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (new := merges.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (new, k))
        return [i for i in ids if i >= 0]

    def _encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Tokens of different words: greedy guesses, of which the wrong ones are merged anew."""
        raw = [w.encode() for w in words]
        joined = BETWEEN.join(w.decode("latin-1") for w in raw)
        found = np.array(list(self._longest.iter_long(joined)), np.int64).reshape(-1, 2)
        ids, sizes = found[:, 1], np.fromiter(map(len, raw), np.int64, len(raw))
        of = np.searchsorted(np.cumsum(sizes + 1) - 1, found[:, 0])  # the word that a token ends in
        inside = np.flatnonzero(of[1:] == of[:-1])
        never = np.full(len(inside), NEVER)
        wrong = of[inside[self._clash(ids[inside], ids[inside + 1], never, never)]]
        ends = np.searchsorted(of, np.arange(len(raw) + 1)).tolist()
        flat = ids.tolist()
        tokens = [tuple(flat[a:b]) for a, b in zip(ends, ends[1:])]
        for i in np.unique(wrong).tolist():
            tokens[i] = tuple(self._merge(raw[i]))
        return tokens

    def _split(self, text: str) -> list[str]:
        """Words of a text without special tokens.

        Characters that Python's Unicode tables do not have yet may be letters to one
        library and not to the other, so the tokenizer's own splitter decides there.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text.  Strings of special tokens become those tokens."""
        parts = []  # per text: lists of words, and ids of the special tokens between them
        for text in texts:
            cuts = list(self._border.finditer(text))
            ends = [0, *chain.from_iterable(m.span() for m in cuts), len(text)]
            parts.append(([self._split(text[a:b]) for a, b in zip(ends[::2], ends[1::2])],
                          [self._special[m.group()] for m in cuts]))
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        new = list(set().union(*(words for pieces, _ in parts for words in pieces)).difference(self._known))
        tokens = dict(zip(new, self._encode_words(new)))
        self._known |= tokens
        out = []
        for pieces, special in parts:
            ids = [list(chain.from_iterable(map(self._known.__getitem__, words))) for words in pieces]
            for i, token in enumerate(special):
                ids[i].append(token)
            out.append(np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids))))
        for word in new:
            if len(word) > LONG_WORD:
                del self._known[word]
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> WordEncoder:
    return WordEncoder(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A tokenizer file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``token_ids``, an array of int, for every row of ``docs``.

    A null text counts as empty and has no tokens.  Repeated rows stay; other columns
    are left out, whatever their names.  An empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for part in text_slices(batches):
            tokens = encoder.encode_all(part.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("kept"), pa.ListArray.from_arrays(offsets, np.concatenate(tokens))],
                names=["kept", "token_ids"])

    kept_type = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kept_type}, token_ids array<int>").select("kept.*", "token_ids")


def decode(tokens: DataFrame, model: bytes, column: str = "token_ids") -> DataFrame:
    """``tokens`` with one more column, ``decoded``: the text that the ids stand for (null: null)."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def to_text(ids):
        encoder = _encoder(shared.value)
        return ids.map(lambda x: None if x is None else encoder.decode(x.tolist()))

    return tokens.withColumn("decoded", to_text(column))


@F.pandas_udf(StringType())
def _ids_digest(ids):
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest())


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of every document."""
    model = read_model()
    tokens = decode(encode(table(spark, folder, "documents"), model), model)
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         _ids_digest("token_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
