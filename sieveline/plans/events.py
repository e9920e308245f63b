"""Delayed-label join of validated inspections, and the spine built on it."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.functions.timeparse import truncate_to_millis
from sieveline.operators import joins
from sieveline.plans import common

DAY_US = 86_400 * 1_000_000


def join_events(clean_insp: DataFrame, clean_lbl: DataFrame) -> DataFrame:
    """Left interval join: labels in ``(t, t + 35 days]`` of the same exact unit_id."""
    return joins.interval_left_join(
        clean_insp,
        clean_lbl,
        key=P.UNIT,
        left_time=P.INSPECTION_TIME,
        right_time=P.LABEL_TIME,
        right_columns=P.LABEL_COLUMNS,
        horizon_days=P.JOIN_HORIZON_DAYS,
    )


def joined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching (inspection, label) pair plus unmatched inspections with null labels."""
    return join_events(common.clean_inspections(spark, data_dir), common.clean_labels(spark, data_dir))


def spine_of(events: DataFrame) -> DataFrame:
    """The 26-column spine: keys, label and inspection-time features.

    The label time is truncated to milliseconds through a fresh projection, so
    an event-time watermark on it does not travel downstream.
    """
    return events.select(
        *[
            truncate_to_millis(F.col(c)).alias(c) if c == P.LABEL_TIME else F.col(c)
            for c in P.SPINE_COLUMNS
        ]
    )


def silver_events_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined events table, written and read back."""
    return write_joined_events(spark, data_dir, common.run_folder(spark, data_dir, "silver", "events"))


def write_joined_events(spark: SparkSession, data_dir: str, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Write the joined events of the feeds, or some of their ``columns``, to ``path`` and read them back."""
    events = joined_events(spark, data_dir)
    events = events if columns is None else events.select(*columns)
    events.write.parquet(path)
    return spark.read.schema(events.schema).parquet(path)


def delayed_label_join_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean inspection with only its earliest matching label.

    Earliest is the smallest label time; ties go to the larger label value.
    """
    return joins.interval_left_join_first(
        common.clean_inspections(spark, data_dir),
        common.clean_labels(spark, data_dir),
        key=P.UNIT,
        left_time=P.INSPECTION_TIME,
        right_time=P.LABEL_TIME,
        right_columns=P.LABEL_COLUMNS,
        horizon_days=P.JOIN_HORIZON_DAYS,
        order=[F.col(P.LABEL_TIME).asc_nulls_last(), F.col(P.LABEL).desc_nulls_last()],
    )


def label_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of same-unit inspection and label rows by whole days of delay.

    Both sides are first collapsed to (unit, time) with a multiplicity, so
    repeated rows are counted by multiplication instead of by fan-out.
    """
    insp = (
        common.clean_inspections(spark, data_dir)
        .groupBy(P.UNIT, P.INSPECTION_TIME)
        .agg(F.count(F.lit(1)).alias("ni"))
    )
    lbl = (
        common.clean_labels(spark, data_dir)
        .groupBy(F.col(P.UNIT).alias("__u"), F.col(P.LABEL_TIME).alias("__l"))
        .agg(F.count(F.lit(1)).alias("nl"))
    )
    pairs = insp.join(lbl, F.col(P.UNIT) == F.col("__u"), "left_outer")
    delay_us = F.unix_micros(F.col("__l")) - F.unix_micros(F.col(P.INSPECTION_TIME))
    weight = F.col("ni") * F.coalesce(F.col("nl"), F.lit(1))
    matched = (delay_us > 0) & (delay_us <= F.lit(P.JOIN_HORIZON_DAYS * DAY_US))
    by_day = pairs.groupBy(F.floor(delay_us / F.lit(DAY_US)).cast("bigint").alias("delay_days")).agg(
        F.sum(weight).alias("n_pairs"),
        F.sum(F.when(matched, weight).otherwise(F.lit(0))).alias("n_matched"),
    )
    no_label = spark.createDataFrame([(None, 0, 0)], "delay_days bigint, n_pairs bigint, n_matched bigint")
    return (
        by_day.unionByName(no_label)
        .groupBy("delay_days")
        .agg(F.sum("n_pairs").cast("bigint").alias("n_pairs"), F.sum("n_matched").cast("bigint").alias("n_matched"))
    )


def _known_bounds(spark: SparkSession, root: str) -> list[int]:
    """Arrival times, in microseconds, up to which the spine table has been extended."""
    try:
        return sorted(r[0] for r in spark.read.parquet(os.path.join(root, "extended")).select("known").collect())
    except AnalysisException:  # no table yet
        return []


def extend_spine(spark: SparkSession, inspections: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """Add what newly arrived clean rows bring to the spine table below ``root`` and return the table.

    Rows with a label never change, so they are appended: new inspections with any label, and
    earlier ones with new labels. Inspections still without a label are kept apart and replaced.
    An extension counts once its record is written, so a stopped run is simply repeated.
    """
    bounds = _known_bounds(spark, root)
    before, newest = (bounds or [-1])[-1], max(f.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0 for f in (inspections, labels))

    def folder(table: str, known: int) -> str:
        return os.path.join(root, table, f"known={known}")

    if newest > before:
        arrived = F.unix_micros("arrived_at")
        new_inspections, new_labels = (f.where((arrived > before) & (arrived <= newest)) for f in (inspections, labels))
        joined = join_events(new_inspections, labels.where(arrived <= newest))
        if bounds:
            waiting = spark.read.parquet(folder("unlabelled", before))
            first = new_labels.agg(F.min(P.LABEL_TIME)).first()[0]
            # Only inspections that a new label can reach are read again.
            in_reach = inspections.where((arrived <= before) & (F.col(P.INSPECTION_TIME) >= F.lit(first) - F.make_dt_interval(F.lit(P.JOIN_HORIZON_DAYS))))
            joined = joined.union(join_events(in_reach, new_labels).where(F.col(P.LABEL_TIME).isNotNull()))
            joined = joined.union(join_events(waiting, new_labels).where(F.col(P.LABEL_TIME).isNull()))
        labelled = F.col(P.LABEL_TIME).isNotNull()
        spine_of(joined.where(labelled)).write.mode("overwrite").parquet(folder("labelled", newest))
        joined.where(~labelled).drop(*P.LABEL_COLUMNS).write.mode("overwrite").parquet(folder("unlabelled", newest))
        spark.range(1).write.mode("overwrite").parquet(folder("extended", newest))
        bounds.append(newest)
    waiting = spark.read.parquet(folder("unlabelled", bounds[-1]))
    labelled = spark.read.parquet(*[folder("labelled", known) for known in bounds])
    return labelled.unionByName(waiting.select(*[c for c in P.SPINE_COLUMNS if c not in P.LABEL_COLUMNS]), allowMissingColumns=True)


def gold_defect_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spine table, extended by the rows that arrived since the last run."""
    root = common.workspace(spark, data_dir, "gold", "spine")
    return extend_spine(spark, common.clean_inspections(spark, data_dir), common.clean_labels(spark, data_dir), root)


# Expected-result SQL (DuckDB) for the tests: the same results stated directly.
SILVER_EVENTS_JOIN_SQL = common.JOINED_EVENTS_SQL

_INSPECTION_LIST = ", ".join(P.INSPECTION_COLUMNS)
DELAYED_LABEL_JOIN_FIRST_SQL = (
    f"SELECT {_INSPECTION_LIST}, is_defective, label_available_date FROM ("
    f"SELECT i.*, l.is_defective, l.label_available_date, row_number() OVER (PARTITION BY i.__rid "
    "ORDER BY l.label_available_date NULLS LAST, l.is_defective DESC NULLS LAST) AS __rn "
    f"FROM (SELECT row_number() OVER () AS __rid, * FROM ({common.CLEAN_INSPECTIONS_SQL})) i "
    f"LEFT JOIN ({common.CLEAN_LABELS_SQL}) l ON i.unit_id = l.unit_id "
    "AND l.label_available_date > i.timestamp "
    f"AND l.label_available_date <= i.timestamp + INTERVAL {P.JOIN_HORIZON_DAYS} DAY) WHERE __rn = 1"
)

LABEL_DELAY_PROFILE_SQL = (
    "SELECT delay_days, count(*) AS n_pairs, "
    f"count(*) FILTER (WHERE delay_us > 0 AND delay_us <= {P.JOIN_HORIZON_DAYS} * {DAY_US}) AS n_matched FROM ("
    f"SELECT epoch_us(l.label_available_date) - epoch_us(i.timestamp) AS delay_us, "
    f"CAST(floor((epoch_us(l.label_available_date) - epoch_us(i.timestamp)) / {DAY_US}) AS BIGINT) AS delay_days "
    f"FROM ({common.CLEAN_INSPECTIONS_SQL}) i LEFT JOIN ({common.CLEAN_LABELS_SQL}) l ON i.unit_id = l.unit_id) "
    "GROUP BY delay_days"
)

GOLD_DEFECT_SPINE_SQL = (
    "SELECT "
    + ", ".join(
        "date_trunc('millisecond', label_available_date) AS label_available_date" if c == P.LABEL_TIME else c
        for c in P.SPINE_COLUMNS
    )
    + f" FROM ({common.JOINED_EVENTS_SQL})"
)
