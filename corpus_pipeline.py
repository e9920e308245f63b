"""Documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote, so a run that loses executors
repeats a stage's tasks and never an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sieveline.llm import mixing, near_duplicates, packing, quality_model, repetition
from sieveline.llm.common import documents, new_folder
from sieveline.llm.queries import GOOD_FROM
from sieveline.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.keep_good(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds poor."""
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.keep_quality(docs, model, GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, 80% similarity)."""
    return near_duplicates.drop_near_duplicates(docs, 5, 80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target weight."""
    return mixing.repeat_documents(docs, weights=(3, 1, 2), budget=1.5, most_epochs=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in windows of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048, 0)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet below the storage root and read again."""
    docs, folder = documents(spark, sf_dir), new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
