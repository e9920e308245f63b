import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sieveline.operators import training
from sieveline.operators.training import LogisticParams
from sieveline.plans import selection
from sieveline.plans import training as jobs


def test_imputer_indexer_encoder_and_variance_golden(spark):
    df = spark.createDataFrame(
        [(1.0, "b", 0.0), (2.0, "b", 1.0), (3.0, "a", 2.0), (4.0, "a", 0.0), (None, "c", 1.0), (float("nan"), None, 2.0)],
        "x double, cat string, z double",
    )
    roles = training.ColumnRoles("y", (), ("x", "z"), (), ("cat",))
    prep = training.fit_preprocessing(df, roles, variance_threshold=0.5)
    assert prep.stages[0].surrogateDF.first()["x"] == 2.0
    assert prep.stages[1].labelsArray[0] == ["a", "b", "c"]
    assert training.slot_names(prep, roles) == ["x_imp", "z_imp", "cat_a", "cat_b", "cat_c", "cat__unknown"]
    unseen = spark.createDataFrame([(1.0, "zzz", 0.0), (1.0, None, 0.0)], "x double, cat string, z double")
    encoded = PipelineModel(stages=prep.stages[:3]).transform(unseen).select("cat_ohe").collect()
    assert all(r[0].size == 4 and r[0][3] == 1.0 for r in encoded)
    assert len(training.fit_preprocessing(df, roles, n_stages=3).stages) == 3


def test_variance_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 10.0), (2.0, 20.0)], "z double, w double")
    roles = training.ColumnRoles("y", (), ("z", "w"), (), ())
    # z has sample variance exactly 1.0: dropped at threshold 1.0, kept at 0.9.
    assert training.kept_slots(training.fit_preprocessing(df, roles, variance_threshold=1.0)) == [1]
    assert training.kept_slots(training.fit_preprocessing(df, roles, variance_threshold=0.9)) == [0, 1]


def test_roles_route_columns(spark, sf_small):
    roles = {r.column_name: (r.role, r.position) for r in jobs.preprocess_column_roles(spark, sf_small).collect()}
    assert roles["is_defective"] == ("label", None)
    assert roles["machine_id"][0] == "excluded" and roles["line_id"][0] == "categorical"
    assert roles["count_units_1h"][0] == "count"
    assert sum(1 for r, _ in roles.values() if r == "imputed") == 26
    assert roles["operator_experience_yrs"] == ("imputed", 0)


def test_planted_signal_and_reload(spark, tmp_path):
    rnd = random.Random(0)
    rows = []
    for i in range(400):
        signal = rnd.gauss(0, 1)
        noise = rnd.gauss(0, 1)
        y = 1 if signal + 0.3 * rnd.gauss(0, 1) > 1.2 else 0
        rows.append((f"u{i}", signal, noise, "A" if i % 2 else "B", y))
    df = spark.createDataFrame(rows, "unit_id string, signal double, noise double, line string, is_defective long")
    fitted = jobs.fit(df, LogisticParams(0.001, 0.5, 100), str(tmp_path / "m"))
    coefs = dict(fitted.coefficients())
    assert coefs["signal_imp"] > 0
    history = fitted.convergence[1]
    assert all(b <= a + 1e-9 for a, b in zip(history, history[1:]))
    first = training.score(fitted.model, df, fitted.roles, 0.5).select("prob_defective", "prediction").collect()
    again = training.score(PipelineModel.load(fitted.path), df, fitted.roles, 0.5).select("prob_defective", "prediction").collect()
    assert first == again
    assert all((p > 0.5) == bool(y) for p, y in first)


def test_larger_penalty_never_grows_l1_norm(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(rnd.gauss(0, 1), rnd.gauss(0, 1), int(rnd.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, is_defective long")
    norms = []
    for i, reg in enumerate((0.001, 0.05)):
        fitted = jobs.fit(df, LogisticParams(reg, 1.0, 100), str(tmp_path / f"m{i}"))
        norms.append(sum(abs(c) for n, c in fitted.coefficients() if n != "intercept"))
    assert norms[1] <= norms[0] + 1e-9


def test_train_logistic_and_reports(spark, sf_small):
    coefs = {r.feature_name: r.coefficient for r in jobs.train_logistic(spark, sf_small).collect()}
    assert "intercept" in coefs and all(not math.isnan(v) for v in coefs.values())
    conv = jobs.convergence_report(spark, sf_small).first()
    assert len(conv["objective_history"]) == conv["total_iterations"] + 1
    assert conv["loss_drop"] >= 0
    top = jobs.top_coefficients(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["abs_coefficient"] >= b["abs_coefficient"] for a, b in zip(top, top[1:]))


def test_score_rows_prediction_rule(spark, sf_small):
    scored = jobs.score_rows(spark, sf_small)
    assert scored.count() == jobs.split_rows(spark, sf_small).count()
    bad = scored.where((F.col("prediction") == 1) != (F.col("prob_defective") > 0.5)).count()
    assert bad == 0


def test_leaderboard_ordering(spark):
    rows = [
        (0, 0.001, 0.0, 100, "ok", 0.5, 0.5, 0.30, 0.5, 0.5, 0.5, 0.5, 0.2, 0.0, 0.5),
        (1, 0.001, 0.5, 100, "ok", 0.5, 0.5, 0.40, 0.5, 0.5, 0.5, 0.5, 0.1, 0.0, 0.5),
        (2, 0.01, 0.0, 100, "failed", None, None, None, None, None, None, None, None, None, None),
        (3, 0.01, 0.5, 100, "ok", 0.5, 0.5, 0.40, 0.5, 0.5, 0.5, 0.5, 0.0, 0.0, 0.5),
    ]
    results = spark.createDataFrame(rows, selection.GRID_SCHEMA)
    board = selection.leaderboard(results).orderBy("rank").collect()
    assert [r.grid_index for r in board] == [1, 3, 0]
    assert [r.candidate for r in board] == [True, False, False]
    assert [r.grid_index for r in selection.leaderboard(results, min_gap_auc_pr=0.05).collect()] == [1, 0]
    params, threshold = selection.candidate(results)
    assert params.reg_param == 0.001 and params.elastic_net_param == 0.5 and threshold == 0.5


def test_unknown_modes_and_splits_fail(spark, sf_small):
    with pytest.raises(ValueError):
        selection.model_evaluation_job(spark, sf_small, split="train")
