"""The corpus operators applied to a folder of tables: ``documents``, ``embeddings`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import language, mixing, near_duplicates, nearest, packing, phrases, quality_model, repetition, token_files, toxicity
from sieveline.llm.common import documents, id_remainder, new_folder
from sieveline.sources.tables import read_table

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
LABEL_FOLDS, LABEL_HELD_OUT = 5, 0
TOXIC_FROM, GOOD_FROM = 0.5, 0.3  # scores from which a text counts as toxic, or as good
QUERIES_EVERY, NEIGHBOURS = 100, 10


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _judged(scores: DataFrame, limit: float) -> DataFrame:
    held_out = (id_remainder("doc_id", LABEL_FOLDS) == LABEL_HELD_OUT).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds of labelled documents."""
    docs, held_out = documents(spark, folder), id_remainder("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = documents(spark, folder)
    learned = read_table(spark, folder, "labels").where(id_remainder("doc_id", LABEL_FOLDS) != LABEL_HELD_OUT)
    return _judged(toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, learned)), TOXIC_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs = documents(spark, folder)
    learned = read_table(spark, folder, "labels").where(id_remainder("doc_id", LABEL_FOLDS) != LABEL_HELD_OUT)
    return _judged(quality_model.score_quality(docs, quality_model.fit_quality(docs, learned)), GOOD_FROM)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in windows of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), _tokenizer("byte_bpe_50k.json"), 2048, 0)


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition measures of every document, and whether it is kept."""
    return repetition.score_texts(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding, by exact inner product."""
    rows = nearest.scale_vectors(read_table(spark, folder, "embeddings"))
    found = nearest.nearest(rows, rows.where(F.col("id") % QUERIES_EVERY == 0), NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents to files and return each document's place, length and checksum as read back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, _tokenizer("word_bpe_49k.json"), 2)
    return token_files.read_digests(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half corpora takes from every document."""
    mixed = mixing.mix_sources(documents(spark, folder).select("doc_id", "source", "text"), (3, 1, 2), 1.5, 2)
    taken = F.col("mix.size") * F.col("mix.repeats")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85% similarity."""
    groups = near_duplicates.near_duplicates(documents(spark, folder), 3, 85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest two- and three-word phrases of every language."""
    return phrases.collocations(documents(spark, folder))
