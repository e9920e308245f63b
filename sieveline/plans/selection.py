"""Training and evaluation jobs, grid search, champion-challenger promotion and refits.

The grid search fits the preprocessing once on the train split, keeps the
scaled vectors of train and validation cached, fits each grid point on them,
and evaluates all points and both splits in a single grouped metrics pass.
Its results table is written and read by the leaderboard and the promotion,
the way one would query a run log.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sieveline import presets as P
from sieveline.operators import metrics, snapshots, splits, training
from sieveline.operators.training import LogisticParams
from sieveline.plans import common, datasets, evaluation, inference
from sieveline.plans import training as jobs

log = logging.getLogger(__name__)

GRID = tuple(
    LogisticParams(reg_param=r, elastic_net_param=e, max_iter=100)
    for r in (0.001, 0.01, 0.1)
    for e in (0.0, 0.5)
)
SCORE = "prob_defective"
GRID_SCHEMA = (
    "grid_index int, reg_param double, elastic_net_param double, max_iter int, status string, "
    "train_auc_pr double, train_auc_roc double, val_auc_pr double, val_auc_roc double, val_f1 double, "
    "val_precision double, val_recall double, gap_auc_pr double, gap_auc_roc double, val_best_threshold double"
)


def written_scores(spark: SparkSession, scored: DataFrame, folder: str) -> DataFrame:
    """Write scored rows to a new folder below ``folder``: the metrics read them several times, the models score them once."""
    path = os.path.join(folder, "scores", f"run={uuid.uuid4().hex}")
    scored.write.parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def evaluate_scores(spark: SparkSession, scored: DataFrame, group: list[str]) -> DataFrame:
    """Every headline metric per group of scored rows, in one grouped pass per metric family."""
    aucs = metrics.auc(metrics.score_points(scored, group, SCORE, P.LABEL), group)
    weighted = metrics.weighted(
        metrics.class_metrics(metrics.confusion_counts(scored, group, P.LABEL, "prediction"), group), group
    )
    best = metrics.best_threshold(metrics.sweep_fractions(spark, scored, group, SCORE, P.LABEL), group)
    return (
        aucs.join(weighted.drop("n_rows"), group)
        .join(best.select(*group, F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1")), group)
    )


# ---------------------------------------------------------------- one fit and its reports


def model_training_job(
    spark: SparkSession,
    data_dir: str,
    mode: str = "train",
    reg_param: float = 0.001,
    elastic_net_param: float = 0.5,
    max_iter: int = 100,
    version: int = 0,
) -> DataFrame:
    """Fit one model on a training mode of a training-set version, save it with its reports and return a summary row."""
    params = LogisticParams(reg_param, elastic_net_param, max_iter)
    split_df = jobs.split_rows(spark, data_dir, version)
    rows = splits.mode_union(split_df, mode)
    path = jobs.model_root(spark, data_dir, jobs.fit_name(mode, params, version))
    fitted = jobs.fit(rows, params, os.path.join(path, "model"))
    jobs.coefficient_table(spark, fitted).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    spark.createDataFrame([fitted.convergence], jobs.CONVERGENCE_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(path, "convergence"))
    jobs.examples(spark, fitted, splits.single_split(split_df, "validation"), os.path.join(path, "examples"))
    stats = fitted.train_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(P.LABEL) == 1).alias("pos"),
        F.max(F.when(F.col(P.LABEL) == 1, F.col(jobs.WEIGHT))).alias("wp"),
        F.max(F.when(F.col(P.LABEL) != 1, F.col(jobs.WEIGHT))).alias("wn"),
    ).first()
    iterations, _, converged, _, _ = fitted.convergence
    return spark.createDataFrame(
        [
            (
                mode,
                int(stats["n"]),
                int(stats["pos"]),
                stats["wp"] if stats["wp"] is not None else 1.0,
                stats["wn"] if stats["wn"] is not None else 1.0,
                float(reg_param),
                float(elastic_net_param),
                int(max_iter),
                iterations,
                converged,
                os.path.join(path, "model"),
            )
        ],
        "mode string, n_rows bigint, n_positive bigint, weight_positive double, weight_negative double, "
        "reg_param double, elastic_net_param double, max_iter int, total_iterations int, converged boolean, "
        "model_path string",
    )


def evaluate_model(
    spark: SparkSession, model: PipelineModel, rows: DataFrame, split: str, threshold: float, folder: str
) -> DataFrame:
    """Score one split with a model, write every curve and table, return the headline row."""
    roles = jobs.roles_for(rows)
    scored = training.score(model, splits.single_split(rows, split), roles, threshold).select(
        P.UNIT, P.LABEL, SCORE, "prediction", F.lit(split).alias("split")
    )
    scored.write.mode("overwrite").parquet(os.path.join(folder, "scores"))
    scored = spark.read.parquet(os.path.join(folder, "scores"))
    g = ["split"]
    points = metrics.score_points(scored, g, SCORE, P.LABEL)
    metrics.roc_curve(points, g).write.mode("overwrite").parquet(os.path.join(folder, "roc_curve"))
    metrics.pr_curve(points, g).write.mode("overwrite").parquet(os.path.join(folder, "pr_curve"))
    counts = metrics.confusion_counts(scored, g, P.LABEL, "prediction")
    metrics.confusion_matrix(counts, g).write.mode("overwrite").parquet(os.path.join(folder, "confusion_matrix"))
    metrics.calibration_curve(scored, g, SCORE, P.LABEL).write.mode("overwrite").parquet(
        os.path.join(folder, "calibration_curve")
    )
    metrics.threshold_sweep(spark, scored, g, SCORE, P.LABEL).write.mode("overwrite").parquet(
        os.path.join(folder, "threshold_sweep")
    )
    metrics.classification_report(metrics.class_metrics(counts, g), g, evaluation.CLASS_NAMES).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "classification_report"))
    summary = evaluate_scores(spark, scored, g)
    return summary.select(
        "split",
        "n_rows",
        "auc_roc",
        "auc_pr",
        "accuracy",
        F.col("weighted_f1").alias("f1"),
        F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"),
        "best_threshold",
        "best_f1",
    )


def model_evaluation_job(
    spark: SparkSession, data_dir: str, split: str = "test", model_path: str | None = None, version: int = 0
) -> DataFrame:
    """Evaluate a saved model (by default the train-mode model) on a training-set version's validation or test rows."""
    if split not in ("validation", "test"):
        raise ValueError(f"evaluation split must be validation or test, not {split!r}")
    if model_path is None:
        model_path = model_training_job(spark, data_dir, version=version).first()["model_path"]
    model = PipelineModel.load(model_path)
    threshold = training.regression_of(model).getThreshold()
    folder = os.path.join(os.path.dirname(model_path), f"evaluation_v{version}_{split}")
    return evaluate_model(spark, model, jobs.split_rows(spark, data_dir, version), split, threshold, folder)


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train minus validation AUC-PR and AUC-ROC of the train-mode model."""
    split_df = jobs.split_rows(spark, data_dir)
    fitted = jobs.fit_mode(spark, data_dir, "train")
    scored = training.score(
        fitted.model, splits.mode_union(split_df, "train_val"), fitted.roles, fitted.params.threshold
    ).select("split", P.LABEL, SCORE)
    scored = written_scores(spark, scored, os.path.dirname(fitted.path))
    aucs = {r["split"]: r for r in metrics.auc(metrics.score_points(scored, ["split"], SCORE, P.LABEL), ["split"]).collect()}
    rows = []
    for metric in ("auc_pr", "auc_roc"):
        tv, vv = aucs["train"][metric], aucs["validation"][metric]
        rows.append((metric, tv, vv, None if tv is None or vv is None else tv - vv))
    return spark.createDataFrame(rows, "metric string, train_value double, validation_value double, gap double")


def latest_version_training(
    spark: SparkSession, data_dir: str, version: int | None = None, params: LogisticParams = jobs.DEFAULT_PARAMS
) -> DataFrame:
    """Train on a training-set version by arrival, by default the newest, and measure on its test split.

    The threshold is the best one on validation. The model is saved under its version's
    number. Returns one row; an unknown version or an empty split is an error.
    """
    root = datasets.versions_by_arrival(spark, data_dir)
    version = snapshots.resolve_version(spark, root, version)
    bounds = datasets.version_bounds(spark, root, version)
    split_df = splits.assign_splits(snapshots.read_version(spark, root, version), P.INSPECTION_TIME, bounds)
    counts = splits.require_nonempty(split_df)
    fitted = jobs.fit(splits.mode_union(split_df, "train"), params, os.path.join(root, "models", jobs.fit_name("train", params, version)))
    threshold = inference.validation_threshold(spark, fitted.model, split_df)
    scored = training.score(fitted.model, splits.single_split(split_df, "test"), fitted.roles, threshold)
    scored = written_scores(spark, scored.select("split", P.LABEL, SCORE, "prediction"), os.path.join(root, "tests"))
    test = evaluate_scores(spark, scored, ["split"]).first()
    periods = (bounds.train_start, bounds.train_end, bounds.validation_end)
    test_end = snapshots.manifest_row(spark, root, version)["max_date"]
    measured = (threshold, test["auc_pr"], test["auc_roc"], test["weighted_f1"])
    return spark.createDataFrame(
        [(version, *periods, test_end, *(counts[s] for s in splits.SPLITS), *measured)],
        "dataset_version bigint, train_start date, train_end date, validation_end date, test_end date, n_train bigint, "
        "n_validation bigint, n_test bigint, threshold double, test_auc_pr double, test_auc_roc double, test_f1 double",
    )


# ---------------------------------------------------------------- grid search


def grid_search(spark: SparkSession, split_df: DataFrame, folder: str, grid=GRID, parallelism: int = 3) -> DataFrame:
    """Fit every grid point on train, evaluate on train and validation; failed points are kept as 'failed'.

    Each point's regression is saved under ``folder``.
    """
    train = splits.mode_union(split_df, "train")
    roles = jobs.roles_for(train)
    weighted = splits.with_class_weights(train, P.LABEL, jobs.WEIGHT)
    preprocessing = training.fit_preprocessing(weighted, roles)
    # Only what the fits and their scores read is cached, not the whole rows.
    prepared_train = preprocessing.transform(training.prepare(weighted, roles)).select(P.LABEL, jobs.WEIGHT, training.FEATURES)
    prepared_val = preprocessing.transform(training.prepare(splits.single_split(split_df, "validation"), roles)).select(
        P.LABEL, training.FEATURES
    )
    prepared_train, prepared_val = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (prepared_train, prepared_val))
    try:
        def fit_point(i: int, params: LogisticParams):
            try:
                fitted = training.fit_logistic(prepared_train, params, P.LABEL, jobs.WEIGHT)
                fitted.write().overwrite().save(os.path.join(folder, f"point={i}"))
                return i, LogisticRegressionModel.load(os.path.join(folder, f"point={i}"))
            except Exception:  # the search goes on without the point, which is marked as failed
                log.exception("grid point %d (%s) failed", i, params)
                return i, None

        # Points are independent: a few run at once, each fit being a series of small jobs.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted_points = list(pool.map(lambda ip: fit_point(*ip), enumerate(grid)))
        scored_parts, status = [], {}
        for i, model in fitted_points:
            status[i] = "ok" if model is not None else "failed"
            if model is None:
                continue
            params = grid[i]
            for name, frame in (("train", prepared_train), ("validation", prepared_val)):
                out = model.transform(frame)
                scored_parts.append(
                    out.select(
                        F.lit(i).alias("grid_index"),
                        F.lit(name).alias("split"),
                        P.LABEL,
                        training.probability_of_positive(out).alias(SCORE),
                    ).withColumn("prediction", (F.col(SCORE) > F.lit(params.threshold)).cast("bigint"))
                )
        if not scored_parts:
            raise RuntimeError("every grid point failed")
        scored = scored_parts[0]
        for part in scored_parts[1:]:
            scored = scored.unionByName(part)
        scored = written_scores(spark, scored, folder)
        summary = {(r["grid_index"], r["split"]): r for r in evaluate_scores(spark, scored, ["grid_index", "split"]).collect()}
    finally:
        prepared_train.unpersist()
        prepared_val.unpersist()
    rows = []
    for i, params in enumerate(grid):
        t, v = summary.get((i, "train")), summary.get((i, "validation"))
        ok = status.get(i) == "ok" and t is not None and v is not None

        def gap(m: str) -> float | None:
            return t[m] - v[m] if ok and t[m] is not None and v[m] is not None else None

        rows.append(
            (
                i,
                params.reg_param,
                params.elastic_net_param,
                params.max_iter,
                "ok" if ok else "failed",
                t["auc_pr"] if ok else None,
                t["auc_roc"] if ok else None,
                v["auc_pr"] if ok else None,
                v["auc_roc"] if ok else None,
                v["weighted_f1"] if ok else None,
                v["weighted_precision"] if ok else None,
                v["weighted_recall"] if ok else None,
                gap("auc_pr"),
                gap("auc_roc"),
                v["best_threshold"] if ok else None,
            )
        )
    return spark.createDataFrame(rows, GRID_SCHEMA)


def _grid_table(spark: SparkSession, data_dir: str, version: int) -> str:
    """Where results are kept: a published version never changes, so it and the grid are all they depend on."""
    return os.path.join(jobs.model_root(spark, data_dir, f"grid_v{version}_{_digest(GRID)}"), "results")


def _digest(inputs: object) -> str:
    return f"{zlib.crc32(repr(inputs).encode()):08x}"


def hyperparameter_grid_search(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Run the six-point grid on the splits of a training-set version and write its results table."""
    path = _grid_table(spark, data_dir, version)
    results = grid_search(spark, jobs.split_rows(spark, data_dir, version), os.path.join(os.path.dirname(path), "points"))
    results.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def grid_results(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """The written grid results of a training-set version, running the grid search when none are written yet."""
    path = _grid_table(spark, data_dir, version)
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # not searched yet
        return hyperparameter_grid_search(spark, data_dir, version)


def leaderboard(
    results: DataFrame,
    min_val_auc_pr: float | None = None,
    reg_param: float | None = None,
    elastic_net_param: float | None = None,
    min_gap_auc_pr: float | None = None,
) -> DataFrame:
    """Successful grid points ranked by validation AUC-PR, ties by grid order; rank 1 is the candidate."""
    rows = results.where(F.col("status") == "ok")
    if min_val_auc_pr is not None:
        rows = rows.where(F.col("val_auc_pr") > min_val_auc_pr)
    if reg_param is not None:
        rows = rows.where(F.col("reg_param") == reg_param)
    if elastic_net_param is not None:
        rows = rows.where(F.col("elastic_net_param") == elastic_net_param)
    if min_gap_auc_pr is not None:
        rows = rows.where(F.col("gap_auc_pr") > min_gap_auc_pr)
    # At most one row per grid point: a single ordered partition is fine here.
    w = Window.orderBy(F.col("val_auc_pr").desc(), F.col("grid_index").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "rank", "grid_index", "reg_param", "elastic_net_param", "val_auc_pr", "gap_auc_pr", (F.col("rank") == 1).alias("candidate")
    )


def grid_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard(grid_results(spark, data_dir))


def candidate(results: DataFrame) -> tuple[LogisticParams, float]:
    """Parameters of the leaderboard's first row and its validation best threshold."""
    best = leaderboard(results).where("candidate").select("grid_index").first()
    if best is None:
        raise RuntimeError("the grid has no successful point")
    row = results.where(F.col("grid_index") == best[0]).first()
    params = LogisticParams(row["reg_param"], row["elastic_net_param"], row["max_iter"])
    threshold = row["val_best_threshold"] if row["val_best_threshold"] is not None else 0.5
    return replace(params, threshold=float(threshold)), float(threshold)


# ---------------------------------------------------------------- promotion and refits


PROMOTION_SCHEMA = (
    "candidate_grid_index int, candidate_reg_param double, candidate_elastic_net_param double, "
    "candidate_threshold double, champion_version bigint, champion_reg_param double, "
    "champion_elastic_net_param double, champion_threshold double, n_test_rows bigint, "
    "champion_auc_pr double, challenger_auc_pr double, delta double, promote boolean"
)


def promotion(
    spark: SparkSession, split_df: DataFrame, results: DataFrame, versions: DataFrame, folder: str, min_delta: float = 0.0
) -> DataFrame:
    """Refit the candidate and the champion's parameters on train + validation and compare on test.

    The candidate is promoted if it gains more than ``min_delta`` AUC-PR, or if there is no champion.
    """
    params, threshold = candidate(results)
    grid_index = leaderboard(results).where("candidate").first()["grid_index"]
    train_val = splits.mode_union(split_df, "train_val")
    test = splits.single_split(split_df, "test")
    champ_row = versions.where(F.col("alias") == "champion").first()
    champion_params = None
    if champ_row is not None:
        champion_params = LogisticParams(
            champ_row["reg_param"], champ_row["elastic_net_param"], int(champ_row["max_iter"]), champ_row["decision_threshold"]
        )
    preprocessing = training.fit_preprocessing(train_val, jobs.roles_for(train_val))
    # The two refits share only the preprocessing and run at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        challenger_job = pool.submit(jobs.fit, train_val, params, os.path.join(folder, "challenger"), preprocessing.copy())
        champion_job = (
            None
            if champion_params is None
            else pool.submit(jobs.fit, train_val, champion_params, os.path.join(folder, "champion"), preprocessing.copy())
        )
        challenger = challenger_job.result()
        champion = None if champion_job is None else champion_job.result()
    scored = training.score(challenger.model, test, challenger.roles, params.threshold).select(
        F.lit("challenger").alias("who"), P.LABEL, SCORE
    )
    if champion is not None:
        scored = scored.unionByName(
            training.score(champion.model, test, champion.roles, champion_params.threshold).select(
                F.lit("champion").alias("who"), P.LABEL, SCORE
            )
        )
    scored = written_scores(spark, scored, folder)
    aucs = {r["who"]: r for r in metrics.auc(metrics.score_points(scored, ["who"], SCORE, P.LABEL), ["who"]).collect()}
    chall_pr = aucs["challenger"]["auc_pr"]
    champ_pr = aucs["champion"]["auc_pr"] if "champion" in aucs else None
    delta = None if champ_pr is None or chall_pr is None else chall_pr - champ_pr
    promote = champ_row is None or (delta is not None and delta > min_delta)
    return spark.createDataFrame(
        [
            (
                int(grid_index),
                params.reg_param,
                params.elastic_net_param,
                threshold,
                None if champ_row is None else int(champ_row["model_version"]),
                None if champion_params is None else champion_params.reg_param,
                None if champion_params is None else champion_params.elastic_net_param,
                None if champion_params is None else champion_params.threshold,
                int(aucs["challenger"]["n_rows"]),
                champ_pr,
                chall_pr,
                delta,
                promote,
            )
        ],
        PROMOTION_SCHEMA,
    )


def _promotion_table(spark: SparkSession, data_dir: str, version: int) -> str:
    """Where the decision is kept: one folder for each training-set version, grid and registered champion."""
    champion = common.model_versions(spark, data_dir).where(F.col("alias") == "champion").first()
    return os.path.join(jobs.model_root(spark, data_dir, f"promotion_v{version}_{_digest((GRID, champion))}"), "decision")


def champion_challenger_promotion(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Candidate refit on train + validation against the registered champion's parameters on test."""
    path = _promotion_table(spark, data_dir, version)
    decision = promotion(
        spark,
        jobs.split_rows(spark, data_dir, version),
        grid_results(spark, data_dir, version),
        common.model_versions(spark, data_dir),
        os.path.dirname(path),
    )
    decision.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def promotion_decision(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    try:
        return spark.read.parquet(_promotion_table(spark, data_dir, version))
    except AnalysisException:  # not decided yet
        return champion_challenger_promotion(spark, data_dir, version)


def refit_all(spark: SparkSession, split_df: DataFrame, params: LogisticParams, path: str) -> jobs.FittedModel:
    """Refit on train, validation and test together with weights recomputed on that union; saved."""
    return jobs.fit(splits.mode_union(split_df, "train_val_test"), params, path)


def final_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the grid candidate refitted on all three splits."""
    params, _ = candidate(grid_results(spark, data_dir))
    fitted = refit_all(spark, jobs.split_rows(spark, data_dir), params, jobs.model_root(spark, data_dir, "final_refit"))
    return jobs.coefficient_table(spark, fitted)


BASELINE_EXTRA = "prediction bigint, prob_defective double, model_version bigint, inference_timestamp timestamp"


# ``test_auc_pr`` is the challenger's, which had not seen the test rows; the metrics of the published scores follow it.
BASELINE_HISTORY = (
    "model_version bigint, threshold double, in_sample boolean, test_auc_pr double, auc_pr double, auc_roc double, f1 double, "
    "n_rows bigint, published_at timestamp"
)


def baseline_root(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(common.workspace(spark, data_dir, "monitoring"), "baseline")


def baseline_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per promoted model whose baseline was published."""
    try:
        return spark.read.schema(BASELINE_HISTORY).parquet(os.path.join(root, "history"))
    except AnalysisException:  # nothing was published yet
        return spark.createDataFrame([], BASELINE_HISTORY)


def publish_baseline(
    spark: SparkSession,
    fitted: jobs.FittedModel,
    test: DataFrame,
    versions: DataFrame,
    root: str,
    test_auc_pr: float | None,
    in_sample: bool = True,
) -> DataFrame:
    """Overwrite the monitoring baseline with the scored test rows and record the promoted model.

    The model gets the number after the highest one that the registry or an
    earlier promotion used. ``in_sample`` says that the model was fitted on the test rows too.
    """
    used = versions.select("model_version").union(baseline_history(spark, root).select("model_version"))
    model_version = (used.agg(F.max("model_version")).first()[0] or 0) + 1
    path = os.path.join(root, "rows")
    inference.score_for_inference(test, fitted.model, fitted.params.threshold, model_version).write.mode("overwrite").parquet(path)
    baseline = spark.read.parquet(path)
    found = evaluate_scores(spark, baseline, ["model_version"]).first()
    measured = (test_auc_pr, found["auc_pr"], found["auc_roc"], found["weighted_f1"], found["n_rows"])
    published = (model_version, fitted.params.threshold, in_sample, *measured, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([published], BASELINE_HISTORY).coalesce(1).write.mode("append").parquet(os.path.join(root, "history"))
    return baseline


def monitoring_baseline(spark: SparkSession, data_dir: str, decision: Row | None = None) -> DataFrame:
    """On promotion, the test rows scored by the refitted winner; empty without promotion.

    ``decision`` is a row with ``promote`` and ``challenger_auc_pr``; by default the last promotion's.
    """
    decision = decision or promotion_decision(spark, data_dir).first()
    split_df = jobs.split_rows(spark, data_dir)
    if not decision["promote"]:
        schema = StructType(
            split_df.select(*datasets.TRAINING_COLUMNS).schema.fields + StructType.fromDDL(BASELINE_EXTRA).fields
        )
        return spark.createDataFrame([], schema)
    params, threshold = candidate(grid_results(spark, data_dir))
    fitted = refit_all(spark, split_df, params, jobs.model_root(spark, data_dir, "final_refit"))
    return publish_baseline(
        spark,
        fitted,
        splits.single_split(split_df, "test"),
        common.model_versions(spark, data_dir),
        baseline_root(spark, data_dir),
        decision["challenger_auc_pr"],
    )


def retraining_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest training set, search the grid, compare with the champion, refit and publish.

    The latest version that adds rows past its predecessor's max date is used (a
    rebuild without new data has nothing new to retrain on). Version 0 uses the
    fixed split; later versions use rolling windows anchored on the previous
    version's max date. Returns one summary row.
    """
    root = datasets.ensure_first_version(spark, data_dir)
    version = datasets.newest_version_with_new_rows(spark, root)
    split_df = jobs.split_rows(spark, data_dir, version)
    folder = jobs.model_root(spark, data_dir, f"cycle_v{version}")
    results = grid_search(spark, split_df, os.path.join(folder, "grid"))
    decision = promotion(spark, split_df, results, common.model_versions(spark, data_dir), folder).first()
    published = None
    if decision["promote"]:
        params, _ = candidate(results)
        fitted = refit_all(spark, split_df, params, os.path.join(folder, "model"))
        baseline = publish_baseline(
            spark,
            fitted,
            splits.single_split(split_df, "test"),
            common.model_versions(spark, data_dir),
            baseline_root(spark, data_dir),
            decision["challenger_auc_pr"],
        )
        published = baseline.count()
    return spark.createDataFrame(
        [
            (
                version,
                int(results.where("status = 'ok'").count()),
                decision["candidate_grid_index"],
                decision["candidate_reg_param"],
                decision["candidate_elastic_net_param"],
                decision["candidate_threshold"],
                decision["champion_version"],
                decision["champion_auc_pr"],
                decision["challenger_auc_pr"],
                decision["delta"],
                decision["promote"],
                published,
                dt.datetime.now(dt.timezone.utc),
            )
        ],
        "dataset_version bigint, grid_points_ok int, candidate_grid_index int, candidate_reg_param double, "
        "candidate_elastic_net_param double, candidate_threshold double, champion_version bigint, "
        "champion_auc_pr double, challenger_auc_pr double, delta double, promote boolean, "
        "baseline_rows bigint, finished_at timestamp",
    )
