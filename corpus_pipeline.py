"""From raw documents to packed training sequences, one table after another.

Every stage reads what the one before wrote, so a stopped run can go on after the
last finished stage, and no stage repeats the work of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import near_duplicates, packing, quality, queries, secrets, toxicity
from wardline.session import checkpoint_root, new_work_dir
from wardline.sources.sinks import read_or_empty
from wardline.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules find good."""
    return quality.keep_good(docs)


def civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    checkpoint_root(spark)
    labels = queries.learnable_labels(read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    checkpoint_root(spark)
    return near_duplicates.keep_first(docs)


def safe_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in them replaced by a mark."""
    return secrets.remove_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", good_text),
    ("toxicity", civil_text),
    ("near_duplicates", distinct_text),
    ("secrets", safe_text),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences.

    Every stage's table is written below ``folder``, by default a new one. Given the
    folder of a stopped run, finished stages are read from there and not repeated.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        # A stage is finished once its name leads to its table; half a table is never read.
        finished = read_or_empty(spark, f"{folder}/{name}", "path string").first()
        path = finished.path if finished else f"{folder}/{name}-{uuid.uuid4().hex}"
        if not finished:
            stage(spark, docs, sf_dir).write.parquet(path)
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(path)
    return docs
