"""Model jobs on the versioned training set: preprocessing, fitting, scoring and reports."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import splits, training
from sieveline.operators.training import ColumnRoles, LogisticParams
from sieveline.plans import common, datasets
from sieveline.session import compile_long_rows

DEFAULT_PARAMS = LogisticParams()
WEIGHT = "class_weight"
ID_COLUMNS = ("unit_id", "timestamp", "split")


def roles_for(rows: DataFrame) -> ColumnRoles:
    return training.column_roles(rows.schema, P.LABEL, P.EXCLUDED_FROM_VECTOR, ignore=("split", WEIGHT))


def model_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(common.workspace(spark, data_dir, "models"), name)


def split_rows(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Splits of a training-set version: fixed for version 0 (published on first use), rolling windows for later ones."""
    compile_long_rows(spark)
    if version == 0:
        return datasets.temporal_split_fixed(spark, data_dir)
    return datasets.rolling_splits(spark, datasets.training_root(spark, data_dir), version)


def fit_name(mode: str, params: LogisticParams, version: int) -> str:
    """Folder name of a fit: everything that it depends on."""
    return f"v{version}_{mode}_{params.reg_param}_{params.elastic_net_param}_{params.max_iter}"


@dataclass
class FittedModel:
    """A fitted preprocessing-and-regression model, saved and reloaded from ``path``.

    The reloaded stages carry no training summary (which would tie the model to
    the session), so they can be shipped to executors for scoring.
    """

    preprocessing: PipelineModel
    regression: object
    roles: ColumnRoles
    params: LogisticParams
    train_rows: DataFrame
    convergence: tuple
    path: str

    @property
    def model(self) -> PipelineModel:
        return training.full_model(self.preprocessing, self.regression)

    def coefficients(self) -> list[tuple[str, float]]:
        return training.coefficient_rows(self.preprocessing, self.regression, self.roles)


def convergence_of(regression, max_iter: int) -> tuple:
    """(iterations, objective history, converged, intercept, loss drop) of a fresh fit."""
    summary = regression.summary
    history = [float(v) for v in summary.objectiveHistory]
    iterations = int(summary.totalIterations)
    return (iterations, history, iterations < max_iter, float(regression.intercept), history[0] - history[-1])


def fit(rows: DataFrame, params: LogisticParams, path: str, preprocessing: PipelineModel | None = None) -> FittedModel:
    """Weight classes on ``rows``, fit preprocessing and the regression on them alone, save to ``path``.

    Fits on the same rows can share one ``preprocessing``: it does not depend on ``params``.
    """
    roles = roles_for(rows)
    weighted = splits.with_class_weights(rows, P.LABEL, WEIGHT)
    preprocessing = preprocessing or training.fit_preprocessing(weighted, roles)
    prepared = preprocessing.transform(training.prepare(weighted, roles))
    regression = training.fit_logistic(prepared, params, P.LABEL, WEIGHT)
    convergence = convergence_of(regression, params.max_iter)
    saved = save_and_reload(training.full_model(preprocessing, regression), path)
    return FittedModel(
        PipelineModel(stages=saved.stages[:-1]), saved.stages[-1], roles, params, weighted, convergence, path
    )


def fit_mode(
    spark: SparkSession, data_dir: str, mode: str = "train", params: LogisticParams = DEFAULT_PARAMS, version: int = 0
) -> FittedModel:
    """Fit on a training mode of a training-set version; the model is saved under the models folder."""
    path = os.path.join(model_root(spark, data_dir, fit_name(mode, params, version)), "model")
    return fit(splits.mode_union(split_rows(spark, data_dir, version), mode), params, path)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def preprocess_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and vector position of every training-set column."""
    rows = datasets.training_dataset_version_read(spark, data_dir, 0)
    return training.roles_table(spark, rows.columns, roles_for(rows))


def _train_preprocessing(
    spark: SparkSession, data_dir: str, n_stages: int | None = None
) -> tuple[DataFrame, ColumnRoles, PipelineModel]:
    train = splits.mode_union(split_rows(spark, data_dir), "train")
    roles = roles_for(train)
    return train, roles, training.fit_preprocessing(train, roles, n_stages=n_stages)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value and value count of each imputed column, fitted on the train split."""
    train, roles, prep = _train_preprocessing(spark, data_dir, n_stages=1)
    surrogate = prep.stages[0].surrogateDF.first().asDict()
    counts = training.prepare(train, roles).agg(
        *[F.count_if(F.col(c).isNotNull() & ~F.isnan(c)).alias(c) for c in roles.imputed]
    ).first().asDict()
    return spark.createDataFrame(
        [(c, float(surrogate[c]), int(counts[c])) for c in roles.imputed],
        "column_name string, fill_value double, n_values bigint",
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes by descending train frequency, ties by text, plus the unknown slot."""
    train, roles, prep = _train_preprocessing(spark, data_dir, n_stages=2)
    indexer = prep.stages[1]
    parts = []
    for column, labels in zip(roles.categorical, indexer.labelsArray):
        index = spark.createDataFrame(
            [(column, v, i) for i, v in enumerate(labels)] + [(column, None, len(labels))],
            "column_name string, category string, category_index int",
        )
        counts = train.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("category")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        parts.append(
            index.join(counts, index["category"].eqNullSafe(counts["category"]), "left").select(
                "column_name", index["category"], "category_index", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors (last slot unknown) of the categorical columns for every split row."""
    _, roles, prep = _train_preprocessing(spark, data_dir, n_stages=3)
    encoded = prep.transform(training.prepare(split_rows(spark, data_dir), roles))
    return encoded.select(*ID_COLUMNS, *[f"{c}_ohe" for c in roles.categorical])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled feature vector of every split row; a remaining null fails the job."""
    _, roles, prep = _train_preprocessing(spark, data_dir, n_stages=4)
    assembled = prep.transform(training.prepare(split_rows(spark, data_dir), roles))
    return assembled.select(*ID_COLUMNS, P.LABEL, F.col(training.ASSEMBLED).alias("features"))


def _slot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train, roles, prep = _train_preprocessing(spark, data_dir)
    names = training.slot_names(prep, roles)
    kept = set(training.kept_slots(prep))
    variances = training.slot_variances(prep, train, roles)
    order = {s: i for i, s in enumerate(sorted(kept))}
    stds = prep.stages[5].std.toArray()
    return spark.createDataFrame(
        [
            (s, names[s], variances[s], s in kept, order.get(s), float(stds[order[s]]) if s in kept else None)
            for s in range(len(names))
        ],
        "slot int, feature_name string, variance double, kept boolean, kept_position int, std double",
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split sample variance of each assembled slot and whether it is kept (> 0.01)."""
    return _slot_table(spark, data_dir).select("slot", "feature_name", "variance", "kept")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split sample deviation of each kept slot (values are divided by it, not centred)."""
    return _slot_table(spark, data_dir).where("kept").select("slot", "feature_name", "std")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every assembled slot, whether the variance filter keeps it and its kept position."""
    return _slot_table(spark, data_dir).select("slot", "feature_name", "kept", "kept_position")


def coefficient_table(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    return spark.createDataFrame(fitted.coefficients(), "feature_name string, coefficient double")


def train_logistic(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Coefficients and intercept of the class-weighted elastic-net fit on the train split."""
    return coefficient_table(spark, fit_mode(spark, data_dir, "train", version=version))


def score_rows(spark: SparkSession, data_dir: str, threshold: float = 0.5, version: int = 0) -> DataFrame:
    """Every split row scored by the train-split model after a save and reload."""
    fitted = fit_mode(spark, data_dir, "train", version=version)
    model = PipelineModel.load(fitted.path)
    scored = training.score(model, split_rows(spark, data_dir, version), fitted.roles, threshold)
    return scored.select(*ID_COLUMNS, P.LABEL, "prob_defective", "prediction")


CONVERGENCE_SCHEMA = (
    "total_iterations int, objective_history array<double>, converged boolean, intercept double, loss_drop double"
)


def convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss history, iteration count, convergence flag, intercept and total loss drop of the fit."""
    return spark.createDataFrame([fit_mode(spark, data_dir, "train").convergence], CONVERGENCE_SCHEMA)


def examples(spark: SparkSession, fitted: FittedModel, rows: DataFrame, path: str, n: int = 5) -> DataFrame:
    """The ``n`` rows smallest by (unit_id, timestamp) with their model outputs, written as a table."""
    sample = rows.orderBy("unit_id", "timestamp").limit(n)
    scored = training.score(fitted.model, sample, fitted.roles, fitted.params.threshold)
    out = scored.select("unit_id", "timestamp", P.LABEL, "prob_defective", "prediction")
    out.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def example_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five validation rows with their model outputs, saved as a readable sample."""
    fitted = fit_mode(spark, data_dir, "train")
    validation = splits.single_split(split_rows(spark, data_dir), "validation")
    return examples(spark, fitted, validation, os.path.join(os.path.dirname(fitted.path), "examples"))


def ranked_coefficients(coefficients: DataFrame) -> DataFrame:
    # One row per kept slot (a few dozen): a single ordered partition is fine here.
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature_name").asc())
    return coefficients.where(F.col("feature_name") != "intercept").select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature_name",
        "coefficient",
        F.abs("coefficient").alias("abs_coefficient"),
    )


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients ranked by absolute size; the full list is written as CSV."""
    ranked = ranked_coefficients(train_logistic(spark, data_dir))
    path = os.path.join(model_root(spark, data_dir, "train_logistic"), "coefficients_csv")
    ranked.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return ranked
