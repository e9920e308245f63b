"""Feature preparation and class-weighted logistic regression on MLlib.

Columns are routed to roles by type and name, then the MLlib stages run in
order: median imputation, category indexing, one-hot encoding, assembly,
variance filtering and scaling, and finally the regression. Every stage is
fitted on the training rows only; fitting is distributed (one aggregate pass
per statistic, one per solver iteration).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.BooleanType)
ASSEMBLED = "features_raw"
SELECTED = "features_selected"
FEATURES = "features"


@dataclass(frozen=True)
class ColumnRoles:
    """Where each column goes: the label, kept-but-excluded columns, and the vector inputs."""

    label: str
    excluded: tuple[str, ...]
    imputed: tuple[str, ...]
    counts: tuple[str, ...]
    categorical: tuple[str, ...]

    def vector_inputs(self) -> list[str]:
        return [*(f"{c}_imp" for c in self.imputed), *self.counts, *(f"{c}_ohe" for c in self.categorical)]


def column_roles(
    schema: T.StructType,
    label: str,
    excluded: Sequence[str],
    count_prefix: str = "count_",
    ignore: Sequence[str] = (),
) -> ColumnRoles:
    """Route columns by type and name; numeric counts skip imputation, strings are categorical."""
    imputed, counts, categorical = [], [], []
    for f in schema.fields:
        if f.name == label or f.name in excluded or f.name in ignore:
            continue
        if isinstance(f.dataType, NUMERIC):
            (counts if f.name.startswith(count_prefix) else imputed).append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
    return ColumnRoles(label, tuple(excluded), tuple(imputed), tuple(counts), tuple(categorical))


def roles_table(spark: SparkSession, columns: Sequence[str], roles: ColumnRoles) -> DataFrame:
    """One row per column: role and position in the vector inputs (null when not an input)."""
    position = {c: i for i, c in enumerate([*roles.imputed, *roles.counts, *roles.categorical])}
    rows = []
    for c in columns:
        if c == roles.label:
            role = "label"
        elif c in roles.excluded:
            role = "excluded"
        elif c in roles.counts:
            role = "count"
        elif c in roles.imputed:
            role = "imputed"
        elif c in roles.categorical:
            role = "categorical"
        else:
            role = "ignored"
        rows.append((c, role, position.get(c)))
    return spark.createDataFrame(rows, "column_name string, role string, position int")


def prepare(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Cast every numeric vector input to double (booleans and integers included)."""
    return df.withColumns({c: F.col(c).cast("double") for c in (*roles.imputed, *roles.counts)})


def preprocessing_stages(roles: ColumnRoles, variance_threshold: float = 0.01) -> list:
    idx = [f"{c}_idx" for c in roles.categorical]
    return [
        Imputer(strategy="median", inputCols=list(roles.imputed), outputCols=[f"{c}_imp" for c in roles.imputed]),
        StringIndexer(
            inputCols=list(roles.categorical),
            outputCols=idx,
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        OneHotEncoder(
            inputCols=idx,
            outputCols=[f"{c}_ohe" for c in roles.categorical],
            handleInvalid="keep",
            dropLast=True,
        ),
        VectorAssembler(inputCols=roles.vector_inputs(), outputCol=ASSEMBLED, handleInvalid="error"),
        VarianceThresholdSelector(
            featuresCol=ASSEMBLED, outputCol=SELECTED, varianceThreshold=variance_threshold
        ),
        StandardScaler(inputCol=SELECTED, outputCol=FEATURES, withMean=False, withStd=True),
    ]


def fit_preprocessing(
    train: DataFrame, roles: ColumnRoles, variance_threshold: float = 0.01, n_stages: int | None = None
) -> PipelineModel:
    """Fit all stages, or only the first ``n_stages``: each further one may read the rows again."""
    return Pipeline(stages=preprocessing_stages(roles, variance_threshold)[:n_stages]).fit(prepare(train, roles))


@dataclass(frozen=True)
class LogisticParams:
    reg_param: float = 0.001
    elastic_net_param: float = 0.5
    max_iter: int = 100
    threshold: float = 0.5


def logistic(params: LogisticParams, label: str, weight_col: str | None) -> LogisticRegression:
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=label,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net_param,
        family="binomial",
        standardization=False,
        threshold=params.threshold,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def fit_logistic(
    prepared: DataFrame, params: LogisticParams, label: str, weight_col: str | None
) -> LogisticRegressionModel:
    """Fit on rows already carrying the scaled ``features`` column."""
    return logistic(params, label, weight_col).fit(prepared.withColumn(label, F.col(label).cast("double")))


def full_model(preprocessing: PipelineModel, regression: LogisticRegressionModel) -> PipelineModel:
    return PipelineModel(stages=[*preprocessing.stages, regression])


def probability_of_positive(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def score(model: PipelineModel, rows: DataFrame, roles: ColumnRoles, threshold: float) -> DataFrame:
    """Rows with ``prob_defective`` and ``prediction`` (1 only when strictly above the threshold)."""
    scored = model.transform(prepare(rows, roles))
    prob = probability_of_positive(scored)
    return scored.withColumn("prob_defective", prob).withColumn(
        "prediction", (F.col("prob_defective") > F.lit(threshold)).cast("bigint")
    )


def regression_of(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def slot_names(preprocessing: PipelineModel, roles: ColumnRoles) -> list[str]:
    """Names of the assembled vector's slots, in order."""
    indexer = preprocessing.stages[1]
    names = [f"{c}_imp" for c in roles.imputed] + list(roles.counts)
    for column, labels in zip(roles.categorical, indexer.labelsArray):
        names += [f"{column}_{v}" for v in labels] + [f"{column}__unknown"]
    return names


def kept_slots(preprocessing: PipelineModel) -> list[int]:
    return sorted(preprocessing.stages[4].selectedFeatures)


def slot_variances(preprocessing: PipelineModel, train: DataFrame, roles: ColumnRoles) -> list[float]:
    """Sample variance of every assembled slot over the training rows (one aggregate pass)."""
    assembler_upto = PipelineModel(stages=preprocessing.stages[:4])
    assembled = assembler_upto.transform(prepare(train, roles))
    row = assembled.select(Summarizer.variance(F.col(ASSEMBLED)).alias("v")).first()
    return [float(x) for x in row["v"]]


def coefficient_rows(preprocessing: PipelineModel, regression: LogisticRegressionModel, roles: ColumnRoles) -> list[tuple[str, float]]:
    names = slot_names(preprocessing, roles)
    kept = kept_slots(preprocessing)
    coefs = regression.coefficients.toArray()
    rows = [(names[s], float(c)) for s, c in zip(kept, coefs)]
    return rows + [("intercept", float(regression.intercept))]
