"""The corpus pipeline: from raw documents to token ids, in stages that are each written as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm import decontamination, quality_rules, repeated_text, simhash, tokenization
from plantlytics.llm.common import stored, table


def _with_text(found: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The documents' own columns with a new text, and its length where they carry one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and page furniture from the others."""
    return _with_text(quality_rules.apply_rules(docs).where("kept"), docs.columns, "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that occur in several places; a character that a cut splits goes too, and a null text becomes empty."""
    return _with_text(repeated_text.without_repeats(docs, as_text=True), docs.columns, "kept")


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark"))
    return _with_text(found, docs.columns, "clean_text")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, with the text that they decode to."""
    ranks = tokenization.read_ranks()
    found = tokenization.decode(tokenization.encode(docs, ranks), ranks)
    return found.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.col("decoded").cast("string").alias("decoded_text"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmarks),
    ("tokenization", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
