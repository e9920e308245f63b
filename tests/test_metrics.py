import random

import pytest
from pyspark.sql import functions as F

from sieveline.operators import metrics
from sieveline.plans import evaluation

from sqlcheck import assert_same_rows

GOLDEN = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
G = ["model_version"]


def _scored(spark, rows, threshold=0.5):
    df = spark.createDataFrame([(1, p, y) for p, y in rows], "model_version long, prob_defective double, is_defective long")
    return df.withColumn("prediction", (F.col("prob_defective") > threshold).cast("long"))


def test_golden_metrics(spark):
    df = _scored(spark, GOLDEN)
    aucs = metrics.auc(metrics.score_points(df, G, "prob_defective", "is_defective"), G).first()
    assert aucs["auc_roc"] == pytest.approx(0.611111, abs=1e-6)
    assert aucs["auc_pr"] == pytest.approx(0.544444, abs=1e-6)
    w = metrics.weighted(metrics.class_metrics(metrics.confusion_counts(df, G, "is_defective", "prediction"), G), G).first()
    for c in ("accuracy", "weighted_f1", "weighted_precision", "weighted_recall"):
        assert w[c] == pytest.approx(0.666667, abs=1e-6)
    best = metrics.best_threshold(metrics.sweep_fractions(spark, df, G, "prob_defective", "is_defective"), G).first()
    assert best["threshold"] == pytest.approx(0.11) and best["f1"] == pytest.approx(0.75)


def _brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_roc_equals_pairwise_ranking_with_ties(spark):
    rnd = random.Random(7)
    # Scores on a coarse grid so ties are common; some fall outside [0, 1] buckets' interior.
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(400)] + [(0.0, 1), (1.0, 0)]
    df = _scored(spark, rows)
    got = metrics.auc(metrics.score_points(df, G, "prob_defective", "is_defective"), G).first()["auc_roc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_crowded_scores_are_spread_over_ranges_and_counted_exactly(spark):
    rnd = random.Random(11)
    rows = [(rnd.random() / 500, int(rnd.random() < 0.3)) for _ in range(600)] + [(0.9, 1), (0.95, 0)]
    df = _scored(spark, rows)
    assert df.groupBy(metrics._score_range(F.col("prob_defective"))).count().agg(F.max("count")).first()[0] < 10
    points = metrics.score_points(df, G, "prob_defective", "is_defective")
    assert metrics.auc(points, G).first()["auc_roc"] == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_curve_laws(spark):
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 3), int(rnd.random() < 0.2)) for _ in range(500)]
    pts = metrics.roc_curve(metrics.score_points(_scored(spark, rows), G, "prob_defective", "is_defective"), G)
    ordered = pts.orderBy(F.col("threshold").desc()).collect()
    fprs = [r["fpr"] for r in ordered]
    tprs = [r["tpr"] for r in ordered]
    assert fprs == sorted(fprs) and tprs == sorted(tprs)
    assert fprs[-1] == 1.0 and tprs[-1] == 1.0


def test_sweep_and_calibration_edges(spark):
    rows = [(0.3, 1), (0.01, 0), (0.0, 0), (0.1, 1), (1.0, 1), (0.31, 0)]
    df = _scored(spark, rows)
    edges = [0.0, 0.1, 0.1000001, 0.3, 0.30000000000000004, 0.9, 0.95, 1.0]
    probe = spark.createDataFrame([(p,) for p in edges], "p double")
    assert [r[0] for r in probe.select(metrics.calibration_bin(F.col("p"))).collect()] == [0, 0, 1, 2, 3, 8, 9, 9]
    sweep = {round(r["threshold"], 2): r for r in metrics.threshold_sweep(spark, df, G, "prob_defective", "is_defective").collect()}
    assert len(sweep) == 99
    # A score equal to the threshold counts as predicted positive.
    assert sweep[0.3]["recall"] == pytest.approx(2 / 3)
    assert sweep[0.31]["recall"] == pytest.approx(1 / 3)


@pytest.mark.parametrize(
    "name",
    [
        "scored_outcomes",
        "auc_roc",
        "auc_pr",
        "roc_curve",
        "pr_curve",
        "confusion_matrix",
        "weighted_metrics",
        "calibration_curve",
        "threshold_sweep",
        "best_threshold",
    ],
)
def test_evaluation_queries_match_expected_sql(spark, sf_small, duck, name):
    sql = getattr(evaluation, f"{name.upper()}_SQL")
    assert_same_rows(getattr(evaluation, name)(spark, sf_small), duck, sql)


def test_classification_report_shape(spark, sf_small):
    report = evaluation.classification_report(spark, sf_small)
    versions = evaluation.scored_outcomes(spark, sf_small).select("model_version").distinct().count()
    assert report.count() == 5 * versions
    assert set(r[0] for r in report.select("label").distinct().collect()) == {
        "Correcto", "Defectuoso", "accuracy", "macro avg", "weighted avg"
    }


def test_promotion_decision_rules(spark):
    rows = [
        (1, "u1", 0.9, 1), (1, "u2", 0.2, 0), (1, "u3", 0.95, 0),
        (2, "u1", 0.9, 1), (2, "u2", 0.1, 0), (2, "u3", 0.2, 0), (2, "u9", 0.5, 1),
    ]
    df = spark.createDataFrame(rows, "model_version long, unit_id string, prob_defective double, is_defective long")
    win = evaluation.compare_versions(df, 1, 2).first()
    assert win["promote"] and win["n_units"] == 3
    tie = evaluation.compare_versions(df, 2, 2).first()
    assert not tie["promote"]
    cold = evaluation.compare_versions(df, None, 2).first()
    assert cold["promote"] and cold["champion_auc_pr"] is None


def test_best_threshold_compares_fractions_not_doubles(spark):
    # The second F1 is larger by less than a double can show.
    n = 10**17
    rows = [("m", 0.1, 1.0, 1.0, 1.0, n - 1, n), ("m", 0.2, 1.0, 1.0, 1.0, n, n + 1), ("m", 0.3, 1.0, 1.0, 1.0, n, n + 1), ("m", 0.4, None, None, None, None, 0)]
    table = spark.createDataFrame(rows, "g string, threshold double, f1 double, precision double, recall double, f1_of long, f1_per long")
    assert metrics.best_threshold(table, ["g"]).first()["threshold"] == 0.2


def test_a_champion_without_scores_is_null_and_a_small_gain_can_be_refused(spark):
    rows = [("u1", 2, 0.9, 1), ("u2", 2, 0.1, 0)]
    challenger = spark.createDataFrame(rows, "unit_id string, model_version long, prob_defective double, is_defective long")
    assert evaluation.compare_versions(challenger, 1, 2).first()["champion_version"] is None
    champion = spark.createDataFrame([("u1", 1, 0.1, 1), ("u2", 1, 0.9, 0)], challenger.schema)
    both = challenger.union(champion)
    assert evaluation.compare_versions(both, 1, 2).first()["promote"]
    assert not evaluation.compare_versions(both, 1, 2, min_delta=0.9).first()["promote"]
