"""Per-machine rolling features, their key audit and the latest-row table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieveline import presets as P
from sieveline.operators.rolling import HOUR_MS, RollingAggregate, ratio_or_default, rolling_aggregates, trailing_outcomes
from sieveline.operators import snapshots
from sieveline.plans import common, events

# The machine features: trailing 1 h, 8 h and 24 h frames, current instant excluded.
MACHINE_AGGREGATES = (
    RollingAggregate("count_units_1h", "count", "unit_id", HOUR_MS),
    RollingAggregate("avg_vibration_1h", "avg", "vibration_mm_s", HOUR_MS),
    RollingAggregate("max_tool_wear_1h", "max", "tool_wear_pct", HOUR_MS),
    RollingAggregate("count_units_8h", "count", "unit_id", 8 * HOUR_MS),
    RollingAggregate("avg_vibration_8h", "avg", "vibration_mm_s", 8 * HOUR_MS),
    RollingAggregate("max_vibration_8h", "max", "vibration_mm_s", 8 * HOUR_MS),
    RollingAggregate("avg_temperature_8h", "avg", "temperature_celsius", 8 * HOUR_MS),
    RollingAggregate("stddev_cycle_time_8h", "stddev_samp", "cycle_time_s", 8 * HOUR_MS),
    RollingAggregate("count_units_24h", "count", "unit_id", 24 * HOUR_MS),
    RollingAggregate("avg_vibration_24h", "avg", "vibration_mm_s", 24 * HOUR_MS),
)
RATIO = "vibration_1h_vs_8h_ratio"
RATIO_EPS = 1e-6

FEATURE_COLUMNS = tuple(a.name for a in MACHINE_AGGREGATES) + (RATIO,)
FEATURE_KEY = (P.MACHINE, P.INSPECTION_TIME)

# Declared schema of the feature table; keys are checked non-null before writing.
FEATURE_SCHEMA = T.StructType(
    [T.StructField(P.MACHINE, T.StringType()), T.StructField(P.INSPECTION_TIME, T.TimestampType())]
    + [
        T.StructField(name, T.LongType() if name.startswith("count_") else T.DoubleType())
        for name in FEATURE_COLUMNS
    ]
)


def machine_features(events_df: DataFrame, collapse: bool) -> DataFrame:
    """Rolling machine features for each row of the written joined events (or each distinct key)."""
    rolled = rolling_aggregates(
        events_df,
        key=P.MACHINE,
        time=P.INSPECTION_TIME,
        aggregates=MACHINE_AGGREGATES,
        collapse=collapse,
        partitions=common.tasks_for(events_df),
    )
    return rolled.withColumn(RATIO, ratio_or_default("avg_vibration_1h", "avg_vibration_8h", RATIO_EPS, 1.0))


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    """A new folder for one full refresh of the feature table."""
    return common.run_folder(spark, data_dir, "gold", "machine_features")


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(os.path.join(path, "data"))


def write_feature_table(spark: SparkSession, events_df: DataFrame, path: str) -> DataFrame:
    """Write the keyed feature table (full refresh) and record key counts beside it.

    ``events_df`` should be a written table: the counts are plain aggregates
    over it and over the written feature table, so they stay exact even when a
    stage is re-run after a lost executor.
    """
    # Repeated keys are dropped inside the (machine, day) partitioning: no extra shuffle.
    keyed = (
        machine_features(events_df, collapse=True)
        .where(F.col(P.MACHINE).isNotNull() & F.col(P.INSPECTION_TIME).isNotNull())
        .to(FEATURE_SCHEMA)
    )
    keyed.write.mode("overwrite").parquet(os.path.join(path, "data"))
    written = read_feature_table(spark, path)
    inputs = events_df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(P.MACHINE).isNull() | F.col(P.INSPECTION_TIME).isNull()).alias("null_keys"),
    )
    audit = inputs.crossJoin(written.agg(F.count(F.lit(1)).alias("keys"))).select(
        "rows", "keys", "null_keys", (F.col("rows") - F.col("keys") - F.col("null_keys")).alias("collapsed_rows")
    )
    audit.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "key_counts"))
    return written


def gold_machine_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine feature table: one row per distinct (machine_id, timestamp)."""
    return write_feature_table(spark, events.silver_events_join(spark, data_dir), feature_table_path(spark, data_dir))


def feature_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null-key, repeated-key and conflicting-key counts before keys are collapsed."""
    joined = events.silver_events_join(spark, data_dir)
    rows = machine_features(joined, collapse=False).repartition(common.tasks_for(joined), *FEATURE_KEY)
    feats = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    per_key = rows.groupBy(*FEATURE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(feats).alias("lo"),
        F.max(feats).alias("hi"),
    )
    null_key = F.col(P.MACHINE).isNull() | F.col(P.INSPECTION_TIME).isNull()
    return per_key.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("n_repeated_keys"),
        F.count_if(~F.col("lo").eqNullSafe(F.col("hi"))).cast("bigint").alias("n_conflicting_keys"),
    )


FEEDBACK_DAYS = 30
FEEDBACK_COLUMNS = ("labels_known_30d", "known_defect_rate_30d")


def write_line_feedback(spark: SparkSession, data_dir: str, events_df: DataFrame) -> DataFrame:
    """Write, per line and time at which a label became known, the labels known in the last 30 days and their defect rate."""
    known = trailing_outcomes(events_df.where(F.col(P.LABEL).isNotNull()), P.LINE, P.LABEL_TIME, F.col(P.LABEL) == 1, FEEDBACK_DAYS)
    count, rate = FEEDBACK_COLUMNS
    path = common.run_folder(spark, data_dir, "gold", "line_feedback")
    known.select(P.LINE, P.LABEL_TIME, F.col("n_rows").alias(count), (F.col("n_positive") / F.col("n_rows")).alias(rate)).write.parquet(path)
    return spark.read.parquet(path)


def latest_rows(features: DataFrame) -> DataFrame:
    """Each machine's feature row with the greatest timestamp."""
    return snapshots.merge_latest(None, features, P.MACHINE, P.INSPECTION_TIME)


def online_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the freshly computed feature rows into the latest-row table by machine."""
    features = gold_machine_aggregations(spark, data_dir)
    folder = os.path.join(common.workspace(spark, data_dir, "online"), "latest_machine_features")
    return snapshots.upsert_latest(spark, folder, features, P.MACHINE, P.INSPECTION_TIME)


def _window_sql(func: str, column: str, frame_ms: int) -> str:
    frame = f"OVER (PARTITION BY machine_id ORDER BY epoch_us(timestamp) // 1000 RANGE BETWEEN {frame_ms} PRECEDING AND 1 PRECEDING)"
    if func == "count":
        return f"count({column}) {frame}"
    if func == "stddev_samp":
        return f"stddev_samp({column}) {frame}"
    return f"{func}({column}) {frame}"


# Expected-result SQL: the same features by brute-force range windows over the joined events.
MACHINE_FEATURES_SQL = (
    "SELECT DISTINCT machine_id, timestamp, "
    + ", ".join(f"{a.name}" for a in MACHINE_AGGREGATES)
    + ", CASE WHEN avg_vibration_1h IS NULL OR avg_vibration_8h IS NULL THEN 1.0 "
    "ELSE avg_vibration_1h / (avg_vibration_8h + 0.000001) END AS vibration_1h_vs_8h_ratio FROM (SELECT machine_id, timestamp, "
    + ", ".join(f"{_window_sql(a.func, a.column, a.frame_ms)} AS {a.name}" for a in MACHINE_AGGREGATES)
    + f" FROM ({common.JOINED_EVENTS_SQL}))"
)

FEATURE_ROWS_SQL = (
    "SELECT machine_id, timestamp, "
    + ", ".join(f"{_window_sql(a.func, a.column, a.frame_ms)} AS {a.name}" for a in MACHINE_AGGREGATES)
    + f" FROM ({common.JOINED_EVENTS_SQL})"
)
FEATURE_KEY_AUDIT_SQL = (
    "SELECT sum(n) AS n_rows, count(*) AS n_keys, coalesce(sum(n) FILTER (WHERE machine_id IS NULL OR timestamp IS NULL), 0) "
    "AS n_null_keys, count_if(n > 1) AS n_repeated_keys, count_if(d > 1) AS n_conflicting_keys FROM ("
    "SELECT machine_id, timestamp, count(*) AS n, count(DISTINCT ("
    + ", ".join(a.name for a in MACHINE_AGGREGATES)
    + f")) AS d FROM ({FEATURE_ROWS_SQL}) GROUP BY machine_id, timestamp)"
)
ONLINE_FEATURE_REFRESH_SQL = (
    f"SELECT * FROM ({MACHINE_FEATURES_SQL}) QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC) = 1"
)
