from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sieveline.llm import language, quality_model, queries, toxicity

NOTHING = "doc_id long, text string, lang string, source string, n_chars long"
ODD_ROWS = [(1, None, "en", None, None), (2, "", None, "s", 0), (3, "12 + 3 = ?", "en", "s", 9), (3, "12 + 3 = ?", "en", "s", 9), (4, "x" * 300_000, "de", "s", 1), (None, "y z", "de", "s", 3)]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, small):
    found = queries.document_languages(spark, small)
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("query,label,least", [(queries.document_toxicity, "toxic", 0.9), (queries.document_quality, "quality", 0.95)])
def test_scores_rank_held_out_labels(spark, small, query, label, least):
    labels = spark.read.parquet(f"{small}/labels.parquet").where(f"{label} is not null")
    rows = query(spark, small).where("held_out").join(labels, "doc_id").select("score", label).collect()
    good, bad = [r[0] for r in rows if r[1]], [r[0] for r in rows if not r[1]]
    assert sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad)) > least


@pytest.mark.parametrize("labelled_copies", [1, 300])
def test_a_toxic_text_on_a_third_of_the_rows(spark, labelled_copies):
    # Made-up texts; the insults are invented words.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(30)) for _ in range(600)]
    insults = [f"insult{k}" for k in "abcdef"]
    for i in range(80):
        texts[i] += " " + " ".join(rng.sample(insults, 3))
    copied = texts[0]
    texts += [copied] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = [(i, int(i < 80)) for i in range(0, 600, 2)] + [(600 + i, 1) for i in range(labelled_copies)]
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(score[i] for i in range(600, 900)) > 0.5
    assert sum(score[i] > 0.5 for i in range(1, 80, 2)) >= 36
    assert sum(score[i] > 0.5 for i in range(81, 600, 2)) <= 13


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1)], "doc_id long, quality int, toxic int")
    for rows in (ODD_ROWS, []):
        docs = spark.createDataFrame(rows, NOTHING).selectExpr("*", "0 as score")
        for given in (labels, labels.limit(0)):
            toxic = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, given)).collect()
            good = quality_model.score_quality(docs, quality_model.fit_quality(docs, given)).collect()
            assert len(toxic) == len(good) == len(rows)
            assert all(0 <= r["score"] <= 1 for r in toxic + good)
        found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
        assert found == ({1: "und", 2: "und", 3: "und", 4: "de", None: "de"} if rows else {})


def test_quality_weights_follow_the_given_documents(spark):
    docs = spark.range(440).selectExpr("id as doc_id", "'the same words' as text")
    labels = spark.range(800).selectExpr("id as doc_id", "int(id < 400) as quality")
    model = quality_model.fit_quality(docs, labels)
    assert abs(quality_model.score_quality(docs, model).first()["score"] - 400 / 440) < 0.02


def test_rule_paths_of_a_tree():
    tree = "Tree\n  If (feature 0 <= 2.0)\n   If (feature 0 <= 1.0)\n    Predict: 0.0\n   Else (feature 0 > 1.0)\n    Predict: 1.0\n  Else (feature 0 > 2.0)\n   Predict: 1.0"
    assert quality_model.paths(tree, ["words"]) == {
        (("words", "<=", 2.0),), (("words", "<=", 1.0),), (("words", "<=", 2.0), ("words", ">", 1.0)), (("words", ">", 2.0),),
    }
