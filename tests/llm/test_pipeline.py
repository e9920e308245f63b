from __future__ import annotations

import os

import corpus_pipeline
from sieveline.llm import queries


def test_stages_keep_columns_and_pack_every_remaining_document(spark, sf_small):
    docs = queries.documents(spark, sf_small)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0 < docs.count() <= before
            before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.where("piece = 0").count() == docs.count()


def test_every_stage_takes_an_empty_table(spark, sf_small):
    docs = queries.documents(spark, sf_small).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0


def test_odd_rows_pass_every_stage(spark, data_root, sf_small):
    odd = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "word " * 100, None, "s", 500), (3, "word " * 100, None, "s", 500)],
        queries.documents(spark, sf_small).schema,
    ).selectExpr("*", "'mine' as mix", "'mine' as statistics")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd, sf_small)
        assert result.count() >= 0
        if name != "packing":
            assert result.columns == odd.columns, name


def test_queries_run_on_the_smallest_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for query in (queries.packed_sequences, queries.token_file_digests, queries.source_mix, queries.nearest_vectors, queries.repetition_rules, queries.duplicate_groups):
        assert query(spark, folder).count() > 0
