"""Ranked lexical search: the best documents for each question, by dual-tree search.

Documents and questions are vectors over terms: a document's coordinate says how much a
term counts in it, a question's how rare the term is.  Both sides lie in trees whose nodes
hold the coordinate maxima of all that is below them.  The product of two nodes is then at
least every score between their questions and their documents.  A pair of nodes that stays
below the weakest score that any of its questions has on its list is left out as a whole,
which changes no result.

All documents are searched for a stated set of questions, block by block.  Tasks hold a
batch of documents and ten places per question, and send on only those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from plantlytics.llm.common import stored, table, text_slices

MOST_RESULTS = 10
#: Questions are searched together until they have this many different terms.
BLOCK_TERMS = 1 << 16
#: Children of a node in the tree of documents.
FAN_OUT = 8
#: Terms are runs of other characters than these; only A-Z are lower-cased.
_BREAKS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_FOLD = bytes(0x20 if b in _BREAKS else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8.  In a term every character outside ASCII counts as a letter."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Node:
    """Questions ``first`` to ``last`` (exclusive) and the largest weight of each of their terms."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    children: tuple[Node, ...] = ()


def _tree(leaves: list[Node]) -> Node:
    if len(leaves) == 1:
        return leaves[0]
    left, right = _tree(leaves[:len(leaves) // 2]), _tree(leaves[len(leaves) // 2:])
    terms, place = np.unique(np.concatenate([left.terms, right.terms]), return_inverse=True)
    weights = np.zeros(len(terms), np.int64)
    np.maximum.at(weights, place, np.concatenate([left.weights, right.weights]))
    return Node(left.first, right.last, terms, weights, (left, right))


def question_tree(questions: list[tuple[int, list[int]]], weights: np.ndarray) -> tuple[Node, np.ndarray]:
    """A tree over questions given as (number, terms), and their numbers in its order.

    Questions with the same frequent terms, mostly of one language, lie together.
    """
    ranked = sorted((sorted(terms, key=lambda t: (weights[t], t)), number) for number, terms in questions)
    leaves = [Node(i, i + 1, np.array(terms, np.int64), weights[terms]) for i, (terms, _) in enumerate(ranked)]
    return _tree(leaves), np.array([number for _, number in ranked])


@dataclass
class Search:
    """The best documents so far for every question of a tree."""

    root: Node
    most: int
    found: list[list[tuple]] = field(init=False)
    weakest: np.ndarray = field(init=False)

    def __post_init__(self):
        self.found = [[] for _ in range(self.root.last)]
        self.weakest = np.ones(self.root.last, np.int64)  # a score has to be above zero

    def _offer(self, question: int, keys: list, documents: np.ndarray, scores: np.ndarray) -> None:
        if len(scores) > self.most:
            enough = scores >= np.partition(scores, -self.most)[-self.most]
            documents, scores = documents[enough], scores[enough]
        new = [(-s, keys[d] is None, keys[d]) for d, s in zip(documents.tolist(), scores.tolist())]
        best = sorted(self.found[question] + new, key=lambda r: r if r[2] is not None else r[:2])[:self.most]
        self.found[question] = best
        if len(best) == self.most:
            self.weakest[question] = -best[-1][0]

    def add(self, keys: list, document: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Search a batch of documents, given as entries (document, term, value) of their vectors."""
        if not len(term):
            return
        present, row = np.unique(term, return_inverse=True)
        # Documents with the same strongest term lie together, so the maxima of their group stay low.
        strongest = np.zeros(len(keys), np.int64)
        rising = np.argsort(value, kind="stable")
        strongest[document[rising]] = row[rising]
        order = np.argsort(strongest, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        levels = [np.zeros((len(present), len(keys)), np.int32)]
        levels[0][row, place[document]] = value
        while levels[-1].shape[1] > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], FAN_OUT), axis=1))
        waiting = [(self.root, len(levels) - 1, np.zeros(1, np.int64))]
        while waiting:
            node, level, nodes = waiting.pop()
            at = np.minimum(np.searchsorted(present, node.terms), len(present) - 1)
            shared = present[at] == node.terms
            values = levels[level][np.ix_(at[shared], nodes)]
            if level == 0 and not node.children:
                scores = node.weights[shared] @ values.astype(np.int64)
                good = scores >= self.weakest[node.first]
                if good.any():
                    self._offer(node.first, keys, order[nodes[good]], scores[good])
                continue
            bounds = node.weights[shared].astype(np.float64) @ values
            nodes = nodes[bounds * (1 + 1e-9) >= self.weakest[node.first:node.last].min()]
            if not len(nodes):
                continue
            if level and (not node.children or FAN_OUT ** level >= node.last - node.first):
                below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                waiting.append((node, level - 1, below[below < levels[level - 1].shape[1]]))
            else:
                waiting.extend((child, level, nodes) for child in node.children)


def _question_blocks(questions: DataFrame, text: str) -> Iterator[tuple[dict[bytes, int], list[tuple[int, list[int]]]]]:
    """The numbers of the terms of a block of questions, and its questions as (number, terms)."""
    terms, block = {}, []
    for row in questions.select("number", text).toLocalIterator():
        block.append((row[0], [terms.setdefault(t, len(terms)) for t in sorted(set(terms_of(row[1])))]))
        if len(terms) >= BLOCK_TERMS:
            yield terms, block
            terms, block = {}, []
    if terms:
        yield terms, block


def _index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``key``, ``n_terms`` and how often each of ``terms`` occurs, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for part in text_slices(batches):
            sizes, found = [], []
            for text in part.column("text").to_pylist():
                words = terms_of(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(counts)
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = [np.fromiter((x for c in found for x in part_of(c)), np.int32, offsets[-1])
                     for part_of in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(offsets, x) for x in lists)],
                names=["key", "n_terms", "terms", "counts"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_terms long, terms array<int>, counts array<int>")


def _best_of_block(docs: DataFrame, terms: dict[bytes, int], block: list[tuple[int, list[int]]], most: int) -> DataFrame:
    index = stored(_index(docs, terms), "term-index")
    n_docs, n_terms = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    spread = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row a term
    weights = np.zeros(len(terms), np.int64)
    for term, df in spread:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    root, numbers = question_tree(block, weights)
    shared = docs.sparkSession.sparkContext.broadcast(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value, most)
        for part in batches:
            terms_, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
            sizes = part.column("n_terms").to_numpy()
            document = np.repeat(np.arange(len(sizes)), np.diff(terms_.offsets.to_numpy()))
            length = 10 + 90 * sizes * n_docs // max(n_terms, 1)
            value = 1_000_000_000 * counts // (1000 * counts + 8 * length[document])
            search.add(part.column("key").to_pylist(), document, terms_.flatten().to_numpy(), value)
        rows = [(number, key, -score) for number, best in zip(numbers.tolist(), search.found) for score, _, key in best]
        question, keys, scores = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(question, pa.int64()), pa.array(keys, key_type), pa.array(scores, pa.int64())],
                                         names=["number", "key", "score"])

    key_type = to_arrow_type(docs.schema["key"].dataType)
    return index.mapInArrow(run, f"number long, key {docs.schema['key'].dataType.simpleString()}, score long")


def search(docs: DataFrame, questions: DataFrame, key: str = "doc_id", text: str = "text", question: str = "item_id",
           most: int = MOST_RESULTS) -> DataFrame:
    """The ``most`` best documents of each question: ``question``, ``rank`` from 1, ``key`` and ``score``.

    Equal scores go by rising key, null keys last.  Every row of ``questions`` is a question of
    its own, also if it repeats another, and so is every row of ``docs`` a document.  Null
    and empty texts have no terms: such documents are on no list, such questions have no list.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = stored(questions.select(question, text).withColumn("number", F.monotonically_increasing_id()), "questions")
    found = [_best_of_block(rows, terms, block, most) for terms, block in _question_blocks(asked, text)]
    if not found:
        found = [rows.select(F.lit(0).cast("long").alias("number"), "key", F.lit(0).cast("long").alias("score")).limit(0)]
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(asked.select("number", question), "number").select(question, "rank", F.col("key").alias(key), "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
