"""Drift monitoring: sensor distributions and logged scores against their baselines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import drift, metrics
from sieveline.plans import common

N_BINS = 10
BASELINE_START = dt.datetime(2019, 12, 31, tzinfo=dt.timezone.utc)
BASELINE_END = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def reading_edges(lo: float, hi: float, n_bins: int = N_BINS) -> list[float]:
    """Inner bin edges ``lo + b (hi - lo) / n`` computed as exact decimals."""
    a, b = Decimal(str(lo)), Decimal(str(hi))
    return [float(a + (b - a) * k / n_bins) for k in range(1, n_bins)]


def monthly_bins(rows: DataFrame, bins: dict[str, Column]) -> DataFrame:
    """``feature``, ``month`` (null: the training period), ``bin`` and ``n`` of each binned feature; earlier rows are left out."""
    t = F.col(P.INSPECTION_TIME)
    month = F.when(t >= F.lit(BASELINE_END), F.trunc(F.to_date(t), "month"))
    features = [F.struct(F.lit(name).alias("feature"), column.cast("int").alias("bin")) for name, column in bins.items()]
    stacked = rows.where(t >= F.lit(BASELINE_START)).select(month.alias("month"), F.explode(F.array(*features)).alias("r"))
    return stacked.groupBy("r.feature", "month", "r.bin").agg(F.count(F.lit(1)).alias("n"))


def drift_of(counts: DataFrame, n_bins: int | Column) -> DataFrame:
    """PSI of every feature and month of ``monthly_bins`` against the training period."""
    baseline, current = counts.where("month IS NULL").drop("month"), counts.where("month IS NOT NULL")
    return drift.psi(current, ["feature"], "month", baseline, n_bins).select("feature", "month", "n_rows", "psi")


def reading_bins() -> dict[str, Column]:
    return {c: drift.bin_by_edges(F.col(c), reading_edges(lo, hi)) for c, _, lo, hi in P.RULED_READINGS}


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each ruled reading per month from 2023-01 against the training period."""
    return drift_of(monthly_bins(common.clean_inspections(spark, data_dir), reading_bins()), N_BINS)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each version's logged scores per month against its first month in service."""
    scores = common.score_log(spark, data_dir).where(F.col("prob_defective").isNotNull())
    monthly = scores.withColumn("month", F.trunc(F.to_date("inference_timestamp"), "month"))
    binned = monthly.groupBy("model_version", "month", metrics.calibration_bin(F.col("prob_defective")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first_month = binned.groupBy("model_version").agg(F.min("month").alias("__first"))
    baseline = binned.join(first_month, "model_version").where(F.col("month") == F.col("__first")).select(
        "model_version", "bin", "n"
    )
    drifted = drift.psi(binned, ["model_version"], "month", baseline, N_BINS)
    summary = monthly.groupBy("model_version", "month").agg(
        F.avg("prob_defective").alias("mean_prob"),
        F.avg(F.when(F.col("prediction").isNotNull(), (F.col("prediction") == 1).cast("double"))).alias("positive_rate"),
    )
    return drifted.join(summary, ["model_version", "month"]).join(first_month, "model_version").select(
        "model_version",
        "month",
        "n_rows",
        "mean_prob",
        "positive_rate",
        F.when(F.col("month") == F.col("__first"), F.lit(0.0)).otherwise(F.col("psi")).alias("psi"),
    )


# Expected-result SQL (DuckDB) for the tests: the same statistics stated directly.
def bin_sql(column: str, edges: list[float], left_closed: bool) -> str:
    op = ">=" if left_closed else ">"
    return "(" + " + ".join(f"CASE WHEN {column} {op} {e!r} THEN 1 ELSE 0 END" for e in edges) + ")"


def _psi_sql(counts: str, keys: str, base: str, n_bins: int = N_BINS) -> str:
    """PSI from a counts relation (keys, period, bin, n) and a baseline relation (keys, bin, n)."""
    return (
        f"WITH cnt AS ({counts}), bas AS ({base}), bins AS (SELECT range AS bin FROM range({n_bins})), "
        f"cur AS (SELECT k.*, b.bin, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT {keys}, period FROM cnt) k CROSS JOIN bins b "
        f"LEFT JOIN cnt c USING ({keys}, period, bin)), "
        f"ref AS (SELECT k.*, b.bin, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT {keys} FROM bas) k CROSS JOIN bins b "
        f"LEFT JOIN bas c USING ({keys}, bin)), "
        f"cs AS (SELECT *, (n + 0.5) / (sum(n) OVER (PARTITION BY {keys}, period) + {n_bins * 0.5}) AS share, "
        f"sum(n) OVER (PARTITION BY {keys}, period) AS n_rows FROM cur), "
        f"rs AS (SELECT *, (n + 0.5) / (sum(n) OVER (PARTITION BY {keys}) + {n_bins * 0.5}) AS share FROM ref) "
        f"SELECT {', '.join('cs.' + k.strip() for k in keys.split(','))}, cs.period, any_value(cs.n_rows) AS n_rows, "
        "sum((cs.share - rs.share) * ln(cs.share / rs.share)) AS psi "
        f"FROM cs JOIN rs USING ({keys}, bin) GROUP BY ALL"
    )


def feature_drift_sql(feature: str, bin_of: str, source: str, n_bins: int) -> str:
    """PSI per month of one feature of a relation with event times, against the training period."""
    rows = (
        f"SELECT '{feature}' AS feature, CASE WHEN timestamp >= TIMESTAMP '2023-01-01' "
        f"THEN CAST(date_trunc('month', timestamp) AS DATE) END AS period, {bin_of} AS bin FROM ({source}) "
        "WHERE timestamp >= TIMESTAMP '2019-12-31'"
    )
    counts = f"SELECT feature, period, bin, count(*) AS n FROM ({rows}) WHERE period IS NOT NULL GROUP BY ALL"
    base = f"SELECT feature, bin, count(*) AS n FROM ({rows}) WHERE period IS NULL GROUP BY ALL"
    return f"SELECT feature, period AS month, n_rows, psi FROM ({_psi_sql(counts, 'feature', base, n_bins)})"


DISTRIBUTION_DRIFT_SQL = " UNION ALL ".join(
    feature_drift_sql(c, bin_sql(c, reading_edges(lo, hi), True), common.CLEAN_INSPECTIONS_SQL, N_BINS) for c, _, lo, hi in P.RULED_READINGS
)

_SCORE_BINS_SQL = (
    "SELECT model_version, CAST(date_trunc('month', inference_timestamp) AS DATE) AS period, "
    f"{bin_sql('prob_defective', [k / 10 for k in range(1, 10)], False)} AS bin, prob_defective, prediction "
    "FROM score_log WHERE prob_defective IS NOT NULL"
)
PREDICTION_DRIFT_SQL = (
    f"WITH s AS ({_SCORE_BINS_SQL}), first AS (SELECT model_version, min(period) AS first_month FROM s GROUP BY ALL), "
    "p AS (" + _psi_sql(
        "SELECT model_version, period, bin, count(*) AS n FROM s GROUP BY ALL",
        "model_version",
        "SELECT s.model_version, bin, count(*) AS n FROM s JOIN first f ON s.model_version = f.model_version "
        "AND s.period = f.first_month GROUP BY ALL",
    ) + ") "
    "SELECT p.model_version, p.period AS month, p.n_rows, a.mean_prob, a.positive_rate, "
    "CASE WHEN p.period = f.first_month THEN 0.0 ELSE p.psi END AS psi FROM p "
    "JOIN first f ON p.model_version = f.model_version JOIN (SELECT model_version, period, avg(prob_defective) AS mean_prob, "
    "avg(CASE WHEN prediction IS NULL THEN NULL WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM s GROUP BY ALL) a "
    "ON a.model_version = p.model_version AND a.period = p.period"
)
