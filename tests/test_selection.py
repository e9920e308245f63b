import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Row
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import metrics, snapshots, splits, training
from sieveline.operators.training import LogisticParams
from sieveline.plans import common, datasets, selection
from sieveline.plans import training as jobs


def test_grid_metrics_equal_a_recomputation_from_the_saved_points(spark, sf_small, tmp_path):
    split_df = jobs.split_rows(spark, sf_small)
    grid = (LogisticParams(0.01, 0.0, 30), LogisticParams(0.1, 0.5, 30))
    folder = str(tmp_path / "grid")
    results = {r.grid_index: r for r in selection.grid_search(spark, split_df, folder, grid=grid, parallelism=2).collect()}
    assert set(results) == {0, 1} and all(r.status == "ok" for r in results.values())

    # The metrics read written scores, so each model scores a row once.
    written = spark.read.parquet(os.path.join(folder, "scores", "*"))
    assert written.count() == 2 * split_df.where("split != 'test'").count()

    train = splits.mode_union(split_df, "train")
    roles = jobs.roles_for(train)
    prep = training.fit_preprocessing(splits.with_class_weights(train, P.LABEL, jobs.WEIGHT), roles)
    validation = prep.transform(training.prepare(splits.single_split(split_df, "validation"), roles))
    for i in (0, 1):
        model = LogisticRegressionModel.load(os.path.join(folder, f"point={i}"))
        out = model.transform(validation)
        scored = out.select(F.lit(1).alias("g"), P.LABEL, training.probability_of_positive(out).alias("prob_defective"))
        val = metrics.auc(metrics.score_points(scored, ["g"], "prob_defective", P.LABEL), ["g"]).first()
        assert results[i].val_auc_pr == pytest.approx(val["auc_pr"], abs=1e-12)
        assert results[i].gap_auc_pr == pytest.approx(results[i].train_auc_pr - results[i].val_auc_pr, abs=1e-12)


def test_a_promotion_overwrites_the_baseline_and_numbers_models_apart(spark, sf_small, monkeypatch):
    monkeypatch.setattr(selection, "candidate", lambda results: (LogisticParams(0.1, 0.0, 5), 0.5))
    monkeypatch.setattr(selection, "grid_results", lambda spark, data_dir: None)
    won = Row(promote=True, challenger_auc_pr=0.4)
    versions = []
    for _ in range(2):
        baseline = selection.monitoring_baseline(spark, sf_small, won)
        assert baseline.count() == splits.single_split(jobs.split_rows(spark, sf_small), "test").count()
        versions += [r[0] for r in baseline.select("model_version").distinct().collect()]
    registered = spark.read.parquet(os.path.join(sf_small, "model_versions.parquet")).agg(F.max("model_version")).first()[0]
    assert versions == [registered + 1, registered + 2]
    record = selection.baseline_history(spark, selection.baseline_root(spark, sf_small)).orderBy("model_version").collect()[-1]
    found = selection.evaluate_scores(spark, baseline, ["model_version"]).first()
    assert (record["in_sample"], record["threshold"], record["test_auc_pr"], record["n_rows"]) == (True, 0.5, 0.4, baseline.count())
    assert (record["auc_pr"], record["auc_roc"], record["f1"]) == pytest.approx((found["auc_pr"], found["auc_roc"], found["weighted_f1"]))
    assert selection.monitoring_baseline(spark, sf_small, Row(promote=False, challenger_auc_pr=0.4)).count() == 0


def test_a_later_version_trains_on_its_rolling_windows(spark, sf_small, tmp_path, monkeypatch):
    rows = datasets.training_dataset_version_read(spark, sf_small, 0)
    root = str(tmp_path / "versions")
    for known in (rows.where("timestamp < '2024-07-01'"), rows):
        snapshots.publish(spark, root, known, P.INSPECTION_TIME, 1, {})
    monkeypatch.setattr(datasets, "training_root", lambda spark, data_dir: root)
    fitted = jobs.fit_mode(spark, sf_small, params=LogisticParams(0.1, 0.0, 3), version=1)
    window = splits.SplitBounds.rolling(rows.where("timestamp < '2024-07-01'").agg(F.max(F.to_date(P.INSPECTION_TIME))).first()[0])
    assert fitted.train_rows.agg(F.min(F.to_date(P.INSPECTION_TIME))).first()[0] >= window.train_start
    assert fitted.train_rows.count() == splits.mode_union(datasets.rolling_splits(spark, root, 1), "train").count()
    assert "v1_train" in fitted.path


def test_the_refits_of_a_promotion_share_one_preprocessing(spark, sf_small, tmp_path, monkeypatch):
    split_df = jobs.split_rows(spark, sf_small)
    train_val = splits.mode_union(split_df, "train_val")
    params = LogisticParams(0.1, 0.0, 5)
    alone = jobs.fit(train_val, params, str(tmp_path / "alone"))
    fits, fit_preprocessing = [], training.fit_preprocessing
    monkeypatch.setattr(training, "fit_preprocessing", lambda *args: fits.append(args) or fit_preprocessing(*args))
    results = spark.createDataFrame([(0, 0.1, 0.0, 5, "ok", *[0.5] * 10)], selection.GRID_SCHEMA)
    decision = selection.promotion(spark, split_df, results, common.model_versions(spark, sf_small), str(tmp_path)).first()
    assert len(fits) == 1 and decision["champion_auc_pr"] is not None
    challenger = PipelineModel.load(str(tmp_path / "challenger"))
    assert challenger.stages[-1].coefficients.toArray() == pytest.approx(alone.regression.coefficients.toArray(), abs=1e-9)
