"""Production monitoring of logged scores against delayed lab labels.

Every metric runs over all labelled scores of a model version (or of a version
and month), computed by the distributed operators in ``operators.metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import joins, metrics
from sieveline.plans import common

VERSION = ("model_version",)
SCORE = "prob_defective"
PREDICTION = "prediction"
CLASS_NAMES = ("Correcto", "Defectuoso")
SCORED_COLUMNS = ("score_id", "unit_id", "model_version", "prob_defective", "prediction", "inference_timestamp")


def label_scores(scores: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Inner interval join: labels in ``(inference time, + 35 days]`` of the same unit."""
    matched = joins.interval_left_join(
        scores.where(F.col(SCORE).isNotNull()),
        clean_labels,
        key=P.UNIT,
        left_time="inference_timestamp",
        right_time=P.LABEL_TIME,
        right_columns=P.LABEL_COLUMNS,
        horizon_days=P.JOIN_HORIZON_DAYS,
    )
    return matched.where(F.col(P.LABEL_TIME).isNotNull()).select(*SCORED_COLUMNS, *P.LABEL_COLUMNS)


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged score paired with every delayed label of its unit inside the horizon."""
    return label_scores(common.score_log(spark, data_dir), common.clean_labels(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_points(scored_outcomes(spark, data_dir), VERSION, SCORE, P.LABEL)


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc(_points(spark, data_dir), VERSION).select(*VERSION, "n_rows", "n_positive", "auc_roc")


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc(_points(spark, data_dir), VERSION).select(*VERSION, "n_rows", "n_positive", "auc_pr")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_points(spark, data_dir), VERSION)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(_points(spark, data_dir), VERSION)


def _class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = metrics.confusion_counts(scored_outcomes(spark, data_dir), VERSION, P.LABEL, PREDICTION)
    return metrics.class_metrics(counts, VERSION)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted(_class_metrics(spark, data_dir), VERSION)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = metrics.confusion_counts(scored_outcomes(spark, data_dir), VERSION, P.LABEL, PREDICTION)
    return metrics.confusion_matrix(counts, VERSION)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_class_metrics(spark, data_dir), VERSION, CLASS_NAMES)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_curve(scored_outcomes(spark, data_dir), VERSION, SCORE, P.LABEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(spark, scored_outcomes(spark, data_dir), VERSION, SCORE, P.LABEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_threshold(metrics.sweep_fractions(spark, scored_outcomes(spark, data_dir), VERSION, SCORE, P.LABEL), VERSION)


def delayed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC-PR and weighted F1 per model version and UTC month of inference."""
    month = ("model_version", "month")
    scored = scored_outcomes(spark, data_dir).withColumn(
        "month", F.trunc(F.to_date("inference_timestamp"), "month")
    )
    aucs = metrics.auc(metrics.score_points(scored, month, SCORE, P.LABEL), month)
    f1 = metrics.weighted(
        metrics.class_metrics(metrics.confusion_counts(scored, month, P.LABEL, PREDICTION), month), month
    )
    return aucs.join(f1.select(*month, F.col("weighted_f1").alias("f1")), list(month)).select(
        *month, "n_rows", "n_positive", "auc_pr", "f1"
    )


def compare_versions(outcomes: DataFrame, champion: int | None, challenger: int, min_delta: float = 0.0) -> DataFrame:
    """Promotion decision: the challenger must beat the champion's AUC-PR by more than
    ``min_delta``, both measured on units scored by both; without a scored champion it wins outright."""
    version, of_unit = F.col("model_version"), Window.partitionBy(P.UNIT)
    rivals = outcomes.where(version.isin([v for v in (champion, challenger) if v is not None]))
    scored_by_both = F.bool_or(version.eqNullSafe(F.lit(champion))).over(of_unit) & F.bool_or(version == challenger).over(of_unit)
    group = ["shared", *VERSION]
    rows = rivals.withColumn("shared", scored_by_both)
    aucs = metrics.auc(metrics.score_points(rows, group, SCORE, P.LABEL), group)
    units = rows.groupBy(*group).agg(F.count_distinct(P.UNIT).alias("n_units"))
    found = {(r["shared"], r["model_version"]): r for r in units.join(aucs, group, "left").collect()}  # four rows at most
    if not any(v == champion for _, v in found):
        champion = None
    theirs, own = found.get((True, champion)), found.get((champion is not None, challenger))
    champ_pr, chall_pr = (None if r is None else r["auc_pr"] for r in (theirs, own))
    delta = None if champ_pr is None or chall_pr is None else chall_pr - champ_pr
    promote = champion is None or (delta is not None and delta > min_delta)
    decision = (champion, challenger, 0 if own is None else own["n_units"], champ_pr, chall_pr, delta, promote)
    return outcomes.sparkSession.createDataFrame([decision], _DECISION_SCHEMA)


_DECISION_SCHEMA = (
    "champion_version bigint, challenger_version bigint, n_units bigint, champion_auc_pr double, "
    "challenger_auc_pr double, delta double, promote boolean"
)


def registered_version(versions: DataFrame, alias: str) -> int | None:
    row = versions.where(F.col("alias") == alias).select("model_version").first()
    return None if row is None else int(row[0])


def champion_challenger_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on the registered challenger against the registered champion."""
    versions = common.model_versions(spark, data_dir)
    champion = registered_version(versions, "champion")
    challenger = registered_version(versions, "challenger")
    if challenger is None:
        raise ValueError("no challenger is registered")
    return compare_versions(scored_outcomes(spark, data_dir), champion, challenger)


# Expected-result SQL (DuckDB) for the tests: the same results stated directly, with
# ordered windows over every distinct score and lag() for the previous point.
SCORED_OUTCOMES_SQL = (
    "SELECT s.score_id, s.unit_id, s.model_version, s.prob_defective, s.prediction, s.inference_timestamp, "
    f"l.is_defective, l.label_available_date FROM score_log s JOIN ({common.CLEAN_LABELS_SQL}) l "
    "ON s.unit_id = l.unit_id AND l.label_available_date > s.inference_timestamp "
    f"AND l.label_available_date <= s.inference_timestamp + INTERVAL {P.JOIN_HORIZON_DAYS} DAY "
    "WHERE s.prob_defective IS NOT NULL"
)
_POINTS_SQL = (
    "SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_version) AS np, "
    "sum(neg) OVER (PARTITION BY model_version) AS nn FROM (SELECT model_version, prob_defective AS threshold, "
    f"count_if(is_defective = 1) AS pos, count_if(is_defective = 0) AS neg FROM ({SCORED_OUTCOMES_SQL}) GROUP BY ALL) "
    "WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
AUC_ROC_SQL = (
    "SELECT model_version, any_value(np + nn) AS n_rows, any_value(np) AS n_positive, "
    "CASE WHEN any_value(np) > 0 AND any_value(nn) > 0 THEN "
    "sum((fp - coalesce(lag_fp, 0)) * (tp + coalesce(lag_tp, 0)) / 2.0) / (any_value(np) * any_value(nn)) END AS auc_roc "
    "FROM (SELECT *, lag(tp) OVER w AS lag_tp, lag(fp) OVER w AS lag_fp FROM "
    f"({_POINTS_SQL}) WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC)) GROUP BY model_version"
)
AUC_PR_SQL = (
    "SELECT model_version, any_value(np + nn) AS n_rows, any_value(np) AS n_positive, "
    "CASE WHEN any_value(np) > 0 THEN sum((recall - coalesce(lag_recall, 0)) * (prec + coalesce(lag_prec, prec)) / 2.0) END AS auc_pr "
    "FROM (SELECT *, lag(recall) OVER w AS lag_recall, lag(prec) OVER w AS lag_prec FROM "
    f"(SELECT *, tp / np AS recall, tp / (tp + fp) AS prec FROM ({_POINTS_SQL})) "
    "WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC)) GROUP BY model_version"
)
ROC_CURVE_SQL = (
    "SELECT model_version, threshold, tp, fp, CASE WHEN nn > 0 THEN fp / nn END AS fpr, "
    f"CASE WHEN np > 0 THEN tp / np END AS tpr FROM ({_POINTS_SQL})"
)
PR_CURVE_SQL = (
    "SELECT model_version, threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN np > 0 THEN tp / np END AS recall, "
    f"np / (np + nn) AS prevalence FROM ({_POINTS_SQL})"
)
_COUNTS_SQL = (
    "SELECT model_version, count_if(is_defective = 0 AND prediction = 0) AS tn, count_if(is_defective = 0 AND prediction = 1) AS fp, "
    "count_if(is_defective = 1 AND prediction = 0) AS fn, count_if(is_defective = 1 AND prediction = 1) AS tp, "
    "count_if(is_defective = 0) AS n0, count_if(is_defective = 1) AS n1 "
    f"FROM ({SCORED_OUTCOMES_SQL}) GROUP BY model_version"
)
CONFUSION_MATRIX_SQL = (
    "SELECT model_version, actual, predicted, n AS n_rows, CASE WHEN support > 0 THEN n / support END AS share_of_actual FROM ("
    "SELECT model_version, 0 AS actual, 0 AS predicted, tn AS n, n0 AS support FROM c "
    "UNION ALL SELECT model_version, 0, 1, fp, n0 FROM c "
    "UNION ALL SELECT model_version, 1, 0, fn, n1 FROM c UNION ALL SELECT model_version, 1, 1, tp, n1 FROM c)"
)
CONFUSION_MATRIX_SQL = f"WITH c AS ({_COUNTS_SQL}) " + CONFUSION_MATRIX_SQL
WEIGHTED_METRICS_SQL = (
    "WITH c AS (" + _COUNTS_SQL + "), m AS (SELECT model_version, n0 + n1 AS n, n0 AS s0, n1 AS s1, "
    "CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN n0 > 0 THEN tn / n0 ELSE 0 END AS r0, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN n1 > 0 THEN tp / n1 ELSE 0 END AS r1, "
    "(tn + tp) / (n0 + n1) AS accuracy FROM c) "
    "SELECT model_version, n AS n_rows, accuracy, "
    "(s0 * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END + s1 * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) / n AS weighted_f1, "
    "(s0 * p0 + s1 * p1) / n AS weighted_precision, (s0 * r0 + s1 * r1) / n AS weighted_recall FROM m"
)
CALIBRATION_CURVE_SQL = (
    "SELECT model_version, CAST(CASE " + " ".join(f"WHEN prob_defective <= {k / 10} THEN {k - 1}" for k in range(1, 10))
    + " ELSE 9 END AS INTEGER) AS bin, count(*) AS n_rows, avg(prob_defective) AS mean_predicted, "
    f"avg(CASE WHEN is_defective = 1 THEN 1.0 ELSE 0.0 END) AS fraction_positive FROM ({SCORED_OUTCOMES_SQL}) GROUP BY ALL"
)
THRESHOLD_SWEEP_SQL = (
    "SELECT model_version, t AS threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, "
    "CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM ("
    "SELECT model_version, t, count_if(prob_defective >= t AND is_defective = 1) AS tp, "
    "count_if(prob_defective >= t AND is_defective = 0) AS fp, count_if(prob_defective < t AND is_defective = 1) AS fn "
    f"FROM ({SCORED_OUTCOMES_SQL}) CROSS JOIN (SELECT i / 100 AS t FROM range(1, 100) r(i)) GROUP BY model_version, t)"
)
BEST_THRESHOLD_SQL = (
    f"SELECT model_version, threshold, f1, precision, recall FROM ({THRESHOLD_SWEEP_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) = 1"
)
CLASSIFICATION_REPORT_SQL = (
    "WITH c AS (" + _COUNTS_SQL + "), m AS (SELECT model_version, n0 + n1 AS n, n0 AS s0, n1 AS s1, "
    "CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN n0 > 0 THEN tn / n0 ELSE 0 END AS r0, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN n1 > 0 THEN tp / n1 ELSE 0 END AS r1, "
    "(tn + tp) / (n0 + n1) AS acc FROM c), f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0, "
    "CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m) "
    "SELECT model_version, 'Correcto' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL "
    "SELECT model_version, 'Defectuoso', p1, r1, f1, s1 FROM f UNION ALL "
    "SELECT model_version, 'accuracy', NULL, NULL, acc, n FROM f UNION ALL "
    "SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f UNION ALL "
    "SELECT model_version, 'weighted avg', (s0 * p0 + s1 * p1) / n, (s0 * r0 + s1 * r1) / n, (s0 * f0 + s1 * f1) / n, n FROM f"
)
_MONTHLY_SQL = f"SELECT *, CAST(date_trunc('month', inference_timestamp) AS DATE) AS month FROM ({SCORED_OUTCOMES_SQL})"
DELAYED_PERFORMANCE_SQL = (
    "WITH so AS (" + _MONTHLY_SQL + "), pts AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, "
    "sum(pos) OVER (PARTITION BY model_version, month) AS np FROM (SELECT model_version, month, prob_defective AS threshold, "
    "count_if(is_defective = 1) AS pos, count_if(is_defective = 0) AS neg FROM so GROUP BY ALL) "
    "WINDOW w AS (PARTITION BY model_version, month ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "pr AS (SELECT model_version, month, CASE WHEN any_value(np) > 0 THEN "
    "sum((recall - coalesce(lag_recall, 0)) * (prec + coalesce(lag_prec, prec)) / 2.0) END AS auc_pr FROM ("
    "SELECT *, lag(recall) OVER w2 AS lag_recall, lag(prec) OVER w2 AS lag_prec FROM (SELECT *, tp / np AS recall, "
    "tp / (tp + fp) AS prec FROM pts) WINDOW w2 AS (PARTITION BY model_version, month ORDER BY threshold DESC)) "
    "GROUP BY model_version, month), c AS (SELECT model_version, month, count(*) AS n, count_if(is_defective = 1) AS n_positive, "
    "count_if(is_defective = 0 AND prediction = 0) AS tn, count_if(is_defective = 0 AND prediction = 1) AS fp, "
    "count_if(is_defective = 1 AND prediction = 0) AS fn, count_if(is_defective = 1 AND prediction = 1) AS tp, "
    "count_if(is_defective = 0) AS n0, count_if(is_defective = 1) AS n1 "
    "FROM so GROUP BY ALL), m AS (SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, "
    "CASE WHEN n0 > 0 THEN tn / n0 ELSE 0 END AS r0, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, "
    "CASE WHEN n1 > 0 THEN tp / n1 ELSE 0 END AS r1 FROM c) "
    "SELECT m.model_version, m.month, m.n AS n_rows, m.n_positive, pr.auc_pr, "
    "(n0 * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END + "
    "n1 * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) / (n0 + n1) AS f1 "
    "FROM m JOIN pr USING (model_version, month)"
)
