"""Statistical process control: hours in which a machine's readings left their limits or drifted to one side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.plans import common

# Tool wear rises between tool changes, so it has no fixed centre.
CHARTED = tuple(c for c, _, _, _ in P.RULED_READINGS if c != "tool_wear_pct")
LIMITS_FROM = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)  # earlier subgroups set the limits, later ones are judged
LEAST_SIGMA = 1e-9
RUN = 8
CHART_COLUMNS = ("machine_id", "reading", "hour", "n_units", "mean_value", "center", "sigma", "z", "beyond_limits", "run_of_eight")


def subgroups(rows: DataFrame) -> DataFrame:
    """Per machine, hour and reading: number of units, mean, and squared deviations from that mean.

    A unit landed in several files counts once; an hour with a single unit is no subgroup.
    The result is bounded by machines and hours, however many units an hour holds.
    """
    units = rows.drop("source_file", "arrived_at").distinct()
    spread = [F.struct(F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("squares")).alias(c) for c in CHARTED]
    hours = units.groupBy(P.MACHINE, F.date_trunc("hour", P.INSPECTION_TIME).alias("hour")).agg(F.count(F.lit(1)).alias("n_units"), *spread)
    readings = F.array(*[F.struct(F.lit(c).alias("reading"), F.col(f"{c}.mean").alias("mean_value"), F.col(f"{c}.squares").alias("squares")) for c in CHARTED])
    return hours.where("n_units >= 2").select(P.MACHINE, "hour", "n_units", F.explode(readings).alias("r")).select(P.MACHINE, "hour", "n_units", "r.*")


def control_limits(groups: DataFrame) -> DataFrame:
    """Centre and pooled within-hour deviation per machine and reading; none where the reading never varied."""
    n = F.col("n_units")
    limits = groups.groupBy(P.MACHINE, "reading").agg(
        (F.sum(n * F.col("mean_value")) / F.sum(n)).alias("center"), F.sqrt(F.sum("squares") / F.sum(n - 1)).alias("sigma")
    )
    return limits.where(F.col("sigma") >= LEAST_SIGMA)


def judge_subgroups(groups: DataFrame, limits: DataFrame) -> DataFrame:
    """Subgroups more than three standard errors from the centre, or the eighth in a row on one side of it."""
    z = (F.col("mean_value") - F.col("center")) * F.sqrt("n_units") / F.col("sigma")
    last = Window.partitionBy(P.MACHINE, "reading").orderBy("hour").rowsBetween(1 - RUN, 0)
    one_side = (F.min("z").over(last) > 0) | (F.max("z").over(last) < 0)
    judged = groups.join(limits, [P.MACHINE, "reading"]).withColumn("z", z)
    judged = judged.withColumns({"beyond_limits": F.abs("z") > 3, "run_of_eight": (F.count("z").over(last) == RUN) & one_side})
    return judged.where("beyond_limits or run_of_eight").select(*CHART_COLUMNS)


def spc_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of every machine's control charts since 2023, against limits from the years before."""
    path = common.run_folder(spark, data_dir, "monitoring", "subgroups")
    subgroups(common.clean_inspections(spark, data_dir)).write.parquet(path)
    groups = spark.read.parquet(path)
    return judge_subgroups(groups.where(F.col("hour") >= F.lit(LIMITS_FROM)), control_limits(groups.where(F.col("hour") < F.lit(LIMITS_FROM))))


# Expected-result SQL (DuckDB) for the tests: deviations are taken row by row.
_UNITS_SQL = f"SELECT DISTINCT * EXCLUDE (source_file, arrived_at) FROM ({common.CLEAN_INSPECTIONS_SQL})"
_VALUES_SQL = " UNION ALL ".join(
    f"SELECT machine_id, date_trunc('hour', timestamp) AS hour, '{c}' AS reading, {c} AS x FROM units" for c in CHARTED
)
SPC_CONTROL_CHART_SQL = (
    f"WITH units AS ({_UNITS_SQL}), v AS (SELECT *, count(*) OVER g AS n_units, avg(x) OVER g AS mean_value FROM ({_VALUES_SQL}) "
    "WINDOW g AS (PARTITION BY machine_id, reading, hour)), "
    "lim AS (SELECT machine_id, reading, avg(x) AS center, sqrt(sum((x - mean_value) * (x - mean_value)) / sum((n_units - 1) / n_units)) AS sigma "
    "FROM v WHERE n_units > 1 AND hour < TIMESTAMP '2023-01-01' GROUP BY ALL), "
    "late AS (SELECT DISTINCT machine_id, reading, hour, n_units, mean_value, center, sigma, (mean_value - center) * sqrt(n_units) / sigma AS z "
    f"FROM v JOIN lim USING (machine_id, reading) WHERE n_units > 1 AND hour >= TIMESTAMP '2023-01-01' AND sigma >= {LEAST_SIGMA}), "
    "judged AS (SELECT *, abs(z) > 3 AS beyond_limits, abs(sum(sign(z)) OVER (PARTITION BY machine_id, reading ORDER BY hour "
    f"ROWS {RUN - 1} PRECEDING)) = {RUN} AS run_of_eight FROM late) SELECT * FROM judged WHERE beyond_limits OR run_of_eight"
)
