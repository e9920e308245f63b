"""Alerts that start retraining: drift of data and scores, and lost performance, per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import drift
from sieveline.plans import common, evaluation, features, monitoring

CATEGORIES = {"line_id": P.LINES, "shift": P.SHIFTS, "supplier_id": P.SUPPLIERS}
RATIO_EDGES = (0.5, 0.75, 1.0, 1.25, 1.5)  # the first and last bin are open
DATA_DRIFT, PREDICTION_DRIFT, PERFORMANCE = 0.2, 0.2, 0.05


def data_drift(clean: DataFrame, feature_table: DataFrame) -> DataFrame:
    """PSI per month of the ruled readings, the category columns and the short-to-long vibration ratio."""
    categories = {c: F.array_position(F.array(*map(F.lit, values)), F.col(c)) - 1 for c, values in CATEGORIES.items()}
    counts = monitoring.monthly_bins(clean, monitoring.reading_bins() | categories)
    counts = counts.union(monitoring.monthly_bins(feature_table, {features.RATIO: drift.bin_by_edges(F.col(features.RATIO), RATIO_EDGES)}))
    n_bins = F.lit(monitoring.N_BINS)
    for name, k in {**{c: len(v) for c, v in CATEGORIES.items()}, features.RATIO: len(RATIO_EDGES) + 1}.items():
        n_bins = F.when(F.col("feature") == name, k).otherwise(n_bins)
    return monitoring.drift_of(counts, n_bins)


def performance_loss(monthly: DataFrame) -> DataFrame:
    """Per model version and month, how far AUC-PR fell below that of the version's first month with one."""
    known = F.when(F.col("auc_pr").isNotNull(), F.struct("month", "auc_pr"))
    first = F.min(known).over(Window.partitionBy("model_version"))
    return monthly.select("model_version", "month", (first["auc_pr"] - F.col("auc_pr")).alias("loss"))


def raise_alerts(signals: DataFrame) -> DataFrame:
    """Add ``alert``: the value is above its threshold. A null value raises none."""
    return signals.withColumn("alert", F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))


def retraining_alerts(
    spark: SparkSession,
    data_dir: str,
    data_threshold: float = DATA_DRIFT,
    prediction_threshold: float = PREDICTION_DRIFT,
    performance_threshold: float = PERFORMANCE,
) -> DataFrame:
    """Write and return one row per signal, subject and month with its value, threshold and alert."""

    def signal(name: str, rows: DataFrame, subject: str, value: str, threshold: float) -> DataFrame:
        return rows.select(
            F.lit(name).alias("signal"), F.col(subject).cast("string").alias("subject"), "month", F.col(value).alias("value"), F.lit(float(threshold)).alias("threshold")
        )

    drifted = data_drift(common.clean_inspections(spark, data_dir), features.gold_machine_aggregations(spark, data_dir))
    rows = signal("data_drift", drifted, "feature", "psi", data_threshold)
    rows = rows.union(signal("prediction_drift", monitoring.prediction_drift(spark, data_dir), "model_version", "psi", prediction_threshold))
    lost = performance_loss(evaluation.delayed_performance(spark, data_dir))
    rows = rows.union(signal("performance", lost, "model_version", "loss", performance_threshold))
    path = common.run_folder(spark, data_dir, "monitoring", "alerts")
    raise_alerts(rows).coalesce(1).write.parquet(path)  # a few rows per month
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB) for the tests.
def _signal_sql(name: str, source: str, subject: str, value: str, threshold: float) -> str:
    return f"SELECT '{name}' AS signal, CAST({subject} AS VARCHAR) AS subject, month, {value} AS value, {threshold} AS threshold FROM ({source})"


_CATEGORY_SQL = [
    monitoring.feature_drift_sql(c, f"(list_position([{', '.join(map(repr, values))}], {c}) - 1)", common.CLEAN_INSPECTIONS_SQL, len(values))
    for c, values in CATEGORIES.items()
]
_RATIO_SQL = monitoring.feature_drift_sql(
    features.RATIO, monitoring.bin_sql(features.RATIO, list(RATIO_EDGES), True), features.MACHINE_FEATURES_SQL, len(RATIO_EDGES) + 1
)
_LOSS_SQL = (
    "SELECT model_version, month, first_value(auc_pr IGNORE NULLS) OVER (PARTITION BY model_version ORDER BY month "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) - auc_pr AS loss FROM ({evaluation.DELAYED_PERFORMANCE_SQL})"
)
RETRAINING_ALERTS_SQL = (
    "SELECT *, coalesce(value > threshold, false) AS alert FROM ("
    + " UNION ALL ".join(
        [_signal_sql("data_drift", s, "feature", "psi", DATA_DRIFT) for s in (monitoring.DISTRIBUTION_DRIFT_SQL, *_CATEGORY_SQL, _RATIO_SQL)]
        + [_signal_sql("prediction_drift", monitoring.PREDICTION_DRIFT_SQL, "model_version", "psi", PREDICTION_DRIFT)]
        + [_signal_sql("performance", _LOSS_SQL, "model_version", "loss", PERFORMANCE)]
    )
    + ")"
)
