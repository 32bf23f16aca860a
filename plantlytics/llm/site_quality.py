"""Document quality by hierarchical empirical Bayes.

A naive Bayes classifier, trained on labelled documents, gives the evidence of each
text.  It weighs only what marks bad documents: the words of good ones are those of
their topics, and a few bad words in a long text should not drown in them.  Sites then lend their experience: the share of good documents of a host is drawn
towards the global share, and that of a section of the host towards the host's, the
more so the fewer documents there are.  A document's posterior combines its evidence
with its section's share as the prior.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table, text_slices

FEATURES = 1 << 22
#: Training reads about this many labelled documents at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: A feature counts only if the classes differ by this many standard errors.
LEAST_DEVIATION = 5.0
#: ... and if it is this many times as frequent in bad documents.
LEAST_RATIO = 15.0
#: Posterior below which a document is rejected.
LEAST_QUALITY = 0.5

_SPLIT = bytes(b + 32 if 0x41 <= b <= 0x5A else b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in b".,'\"-")


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers: words, symbols by how dense they are, and how varied the words are."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(_SPLIT).split()
    found = set(words)
    marks = len(raw) - len(raw.translate(None, _MARKS))
    shape = [b"\0marks%d" % min(9, 20 * marks // (len(words) + 1)), b"\0size%d" % len(words).bit_length(),
             b"\0variety%d" % (10 * len(found) // (len(words) + 1))]
    return np.unique(np.fromiter((zlib.crc32(w) % FEATURES for w in (*found, *shape)), np.int64))


class Weights(NamedTuple):
    """Features that mark bad documents, in order, their log-odds, and what makes up for the mean loss."""

    features: np.ndarray
    log_odds: np.ndarray
    constant: float

    def weigh(self, found: np.ndarray) -> float:
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        hit = self.features[at] == found if len(self.features) else np.zeros(len(found), bool)
        return float(self.log_odds[at[hit]].sum() + self.constant)


def train(labelled: DataFrame, good: str = "good", text: str = "text", key: str = "doc_id",
          most: int = TRAINING_DOCUMENTS) -> tuple[Weights, float]:
    """The weights, and the share of good documents, from a bounded sample.

    Copies of one text count once.  Rows whose ``good`` is null are ignored.  Without
    both classes no feature has a weight.
    """
    rows = labelled.where(F.col(good).isNotNull()).select(
        F.col(good).cast("boolean").alias("good"), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("draw"))
    share = most / max(1, rows.count())
    sample = rows.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(
        ["text"]).select("good", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, totals = np.zeros((2, FEATURES), np.int32), [0, 0]
        for part in text_slices(batches):
            for is_good, value in zip(part.column("good").to_pylist(), part.column("text").to_pylist()):
                seen[int(is_good)][features(value)] += 1
                totals[int(is_good)] += 1
        at = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_pydict({"feature": [-1, *at.tolist()], "bad": [totals[0], *seen[0][at].tolist()],
                                          "fine": [totals[1], *seen[1][at].tolist()]})

    counts = sample.mapInArrow(count, "feature long, bad long, fine long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("fine").alias("fine")).where("feature = -1 or bad + fine >= 5").toPandas()
    total = counts[counts["feature"] == -1]
    bad, fine = (int(total[c].sum()) for c in ("bad", "fine"))
    if not bad or not fine:
        return Weights(np.array([], np.int64), np.array([]), 0.0), (fine + 1) / (bad + fine + 2)
    rest = counts[counts["feature"] >= 0].sort_values("feature")
    p_fine, p_bad = (rest["fine"] + 0.5) / (fine + 1), (rest["bad"] + 0.5) / (bad + 1)
    pooled = (rest["fine"] + rest["bad"] + 1) / (fine + bad + 2)
    deviation = (p_bad - p_fine) / np.sqrt(pooled * (1 - pooled).clip(1e-9) * (1 / fine + 1 / bad))
    clear = (deviation > LEAST_DEVIATION) & (p_bad > LEAST_RATIO * p_fine)
    log_odds = np.log(p_fine / p_bad)[clear]
    return Weights(rest["feature"][clear].to_numpy(), log_odds.to_numpy(),
                   -float((p_fine[clear] * log_odds).sum())), fine / (bad + fine)


def evidence(docs: DataFrame, weights: Weights, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``evidence``, the log-odds that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.weigh(features(t)) for t in texts], dtype=float)

    return docs.select(F.struct("*").alias("row"), weigh(F.col(text)).alias("evidence"))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrunk(groups: DataFrame, keys: list[str], parent: str) -> DataFrame:
    """Add ``share``: each group's share of good documents, drawn towards the column ``parent``.

    The pull is worth as many documents as the spread between groups suggests: the
    narrower the spread, the less a group's own count says.
    """
    off = F.pow(F.col("good") / F.col("n") - F.col(parent), 2)
    noise = F.col(parent) * (1 - F.col(parent))
    spread = groups.agg(F.sum(F.col("n") * off - noise).alias("over"), F.sum("n").alias("n"),
                        F.sum(F.col("n") * noise).alias("noise")).first()
    between = max(1e-4, (spread["over"] or 0) / max(1, spread["n"] or 0))
    pull = min(1000.0, max(1.0, (spread["noise"] or 0) / max(1, spread["n"] or 0) / between))
    return groups.withColumn("share", (F.col("good") + pull * F.col(parent)) / (F.col("n") + pull))


def site_posteriors(scored: DataFrame, prior: float, host: str = "host", section: str = "section") -> DataFrame:
    """``host``, ``section`` and ``share``, the share of good documents expected there.

    ``scored`` has a row for each document with its ``evidence``.  Only sums per section
    are grouped, so a host with most of the documents is no heavier than others.
    """
    good = 1 / (1 + F.exp(-(F.col("evidence") + float(np.log(prior / (1 - prior))))))
    sections = stored(scored.groupBy(host, section).agg(F.sum(good).alias("good"), F.count("*").alias("n")), "sections")
    total = sections.agg(F.sum("good"), F.sum("n")).first()
    overall = ((total[0] or 0) + prior) / ((total[1] or 0) + 1)
    hosts = _shrunk(sections.groupBy(host).agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn(
        "overall", F.lit(overall)), [host], "overall").select(host, F.col("share").alias("host_share"))
    return _shrunk(sections.join(hosts, host), [host, section], "host_share").select(host, section, "share")


def classify(docs: DataFrame, labelled: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """``row``, ``evidence``, ``site_share``, ``quality`` (0 to 1) and ``kept`` for every row of ``docs``.

    ``labelled`` has doc_id, text and good.  Documents without a host or section share an
    unnamed one.  A null or empty text is judged by its few features and its site.
    """
    weights, prior = train(labelled)
    scored = stored(evidence(docs, weights).select(
        F.struct(*[F.col("row")[c].alias(c) for c in docs.columns if c != "text"]).alias("row"), "evidence",
        F.coalesce(F.col(f"row.{host}").cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(f"row.{section}").cast("string"), F.lit("")).alias("section")), "evidence")
    sites = stored(site_posteriors(scored, prior), "sites")
    odds = F.col("evidence") + _log_odds(F.col("share"))
    return scored.join(sites, ["host", "section"]).select(
        "row", "evidence", F.col("share").alias("site_share"), (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "kept", F.col("quality") >= LEAST_QUALITY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and verdict of every document, learnt from the labels: good is fine prose that is not toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    labels = table(spark, folder, "labels").where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.min(F.col("quality") - F.coalesce("toxic", F.lit(0))) > 0).alias("good"))
    return classify(docs, docs.join(labels, "doc_id")).select(
        "row.doc_id", "evidence", "site_share", "quality", "kept")
