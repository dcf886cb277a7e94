"""Prepares ``documents`` for training: filters, repairs and packs them, stage by stage.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``; the last returns packed token pieces.  A null text
counts as an empty one, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerline
from ledgerline.llm import contamination, near_duplicates, packing, secrets, toxicity
from ledgerline.llm.storage import saved, unused
from ledgerline.session import table_path

# Ship the package's code with each task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(ledgerline)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` does not take for toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit(toxicity.labelled_documents(docs, labels))
    score = unused("toxicity", docs)
    return toxicity.score(docs, model, out=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a ``benchmark`` item."""
    return contamination.without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live credentials masked in their texts."""
    return secrets.without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, each with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
