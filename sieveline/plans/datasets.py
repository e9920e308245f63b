"""Versioned training sets: point-in-time join, profiles, publication and splits."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import joins, profiles, quality, snapshots, splits
from sieveline.plans import common, events, features

FEATURES = features.FEATURE_COLUMNS
TRAINING_COLUMNS = tuple(c for c in P.SPINE_COLUMNS if c not in P.LEAKING_COLUMNS) + FEATURES
# Arrival time that separates the first training-set version from later ones.
FIRST_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
FIXED_BOUNDS = splits.SplitBounds.fixed(train_end=dt.date(2022, 12, 31), validation_end=dt.date(2023, 12, 31))


def training_root(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(common.workspace(spark, data_dir, "datasets"), "training_set")


def point_in_time_rows(spine: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Each row of a spine read from a written table, with the machine's latest feature row at or before its time."""
    return joins.asof_join(
        spine,
        feature_table,
        key=P.MACHINE,
        spine_time=P.INSPECTION_TIME,
        feature_time=P.INSPECTION_TIME,
        feature_columns=FEATURES,
        partitions=common.tasks_for(spine),
    )


def labelled_rows(joined: DataFrame) -> DataFrame:
    """Drop columns unknown at inference time and rows without a label."""
    return joined.drop(*P.LEAKING_COLUMNS).where(F.col(P.LABEL).isNotNull()).select(*TRAINING_COLUMNS)


def spine_and_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """The spine, the machine feature table, and the names of the tables both are read from.

    Validating and joining the feeds happens once; spine and features read the
    written table, which also cuts the lineage before the as-of join.
    """
    events_path = common.run_folder(spark, data_dir, "silver", "events")
    feature_path = features.feature_table_path(spark, data_dir)
    joined = events.write_joined_events(spark, data_dir, events_path, P.SPINE_COLUMNS)
    feature_table = features.write_feature_table(spark, joined, feature_path)
    return events.spine_of(joined), feature_table, {"spine_table": events_path, "feature_table": feature_path, "label_column": P.LABEL}


def publish_training_set(
    spark: SparkSession, spine: DataFrame, feature_table: DataFrame, root: str, info: dict[str, str]
) -> int:
    """Point-in-time join ``spine`` with ``feature_table`` and publish the labelled rows as the next version.

    Null counts, row counts and label balance of the joined rows are observed
    while the snapshot is written, so the checks cost no extra pass; they are
    saved beside the version. Returns the version.
    """
    joined_obs = Observation("joined_profile")
    joined = point_in_time_rows(spine, feature_table).observe(
        joined_obs,
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col(P.LABEL).isNull()).alias("__label_null"),
        F.count_if(F.col(P.LABEL) == 0).alias("__label_0"),
        F.count_if(F.col(P.LABEL) == 1).alias("__label_1"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in (*P.SPINE_COLUMNS, *FEATURES)],
    )
    rows = labelled_rows(joined).sortWithinPartitions(P.INSPECTION_TIME)
    version = snapshots.publish(
        spark, root, rows, time_column=P.INSPECTION_TIME, feature_count=len(TRAINING_COLUMNS) - 4, info=info
    )
    stats = joined_obs.get
    n = int(stats["__rows"])
    # The joined profile is observed in the writing (result) stage; the spine is counted directly.
    spine_rows = spine.count()
    report = os.path.join(root, "reports", f"version={version}")
    spark.createDataFrame(
        [(c, int(stats[c])) for c in (*P.SPINE_COLUMNS, *FEATURES)], "column_name string, null_count bigint"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(report, "null_profile"))
    spark.createDataFrame(
        [(spine_rows, n, spine_rows == n)],
        "spine_rows bigint, joined_rows bigint, ok boolean",
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(report, "row_count_reconciliation"))
    balance = [(v, int(stats[k])) for v, k in ((None, "__label_null"), (0, "__label_0"), (1, "__label_1"))]
    spark.createDataFrame(
        [(v, c, float((Decimal(100 * c) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) if n else None) for v, c in balance if c],
        "is_defective bigint, n_rows bigint, pct double",
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(report, "class_balance"))
    return version


def training_set_from_feeds(
    spark: SparkSession, inspections: DataFrame, labels: DataFrame, root: str, work_dir: str, info: dict[str, str] | None = None
) -> int:
    """Validate and join raw feed rows, build their features and publish the next training-set version.

    The joined events and the feature table are written below ``work_dir``. ``info`` goes into the manifest.
    """
    joined = events.join_events(
        quality.clean_rows(common.flag_inspections(inspections)), quality.clean_rows(common.flag_labels(labels))
    ).select(*P.SPINE_COLUMNS)
    events_path = os.path.join(work_dir, "events")
    joined.write.mode("overwrite").parquet(events_path)
    joined = spark.read.schema(joined.schema).parquet(events_path)
    feature_path = os.path.join(work_dir, "machine_features")
    feature_table = features.write_feature_table(spark, joined, feature_path)
    info = {"spine_table": events_path, "feature_table": feature_path, "label_column": P.LABEL, **(info or {})}
    return publish_training_set(spark, events.spine_of(joined), feature_table, root, info)


def versions_by_arrival(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FIRST_CUTOFF) -> str:
    """The root of training-set versions built from the rows that had arrived at given times.

    Version 0 knows what arrived before ``cutoff``, the newest version everything that has
    arrived by now. A version is built once: further calls reuse it and add another
    one only when newer rows have arrived.
    """
    feeds = [common.inspections(spark, data_dir), common.labels(spark, data_dir)]
    newest = max(f.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0 for f in feeds)
    first = int(cutoff.timestamp()) * 1_000_000
    root = os.path.join(common.workspace(spark, data_dir, "datasets"), f"by_arrival_{first}")
    published = snapshots.manifest(spark, root)
    built = set() if published is None else {r[0] for r in published.select("arrived_before").collect()}
    for before in (first, newest + 1):
        if str(before) not in built:
            known = [f.where(F.col("arrived_at") < F.timestamp_micros(F.lit(before))) for f in feeds]
            work_dir = common.run_folder(spark, data_dir, "datasets", "known")
            training_set_from_feeds(spark, *known, root, work_dir, {"arrived_before": str(before)})
    return root


def build_training_set(spark: SparkSession, data_dir: str, root: str) -> int:
    """Publish the next training-set version built from the feeds in ``data_dir``."""
    spine, feature_table, info = spine_and_features(spark, data_dir)
    return publish_training_set(spark, spine, feature_table, root, info)


def training_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new training-set version and return its rows."""
    root = training_root(spark, data_dir)
    version = build_training_set(spark, data_dir, root)
    return snapshots.read_version(spark, root, version)


def ensure_first_version(spark: SparkSession, data_dir: str) -> str:
    """The training-set root, publishing version 0 when nothing is published yet."""
    root = training_root(spark, data_dir)
    if snapshots.latest_version(spark, root) is None:
        build_training_set(spark, data_dir, root)
    return root


def newest_version_with_new_rows(spark: SparkSession, root: str) -> int:
    """The newest published version whose max date passes its predecessor's (version 0 at least)."""
    rows = snapshots.manifest(spark, root).select("version", "max_date", "previous_max_date").collect()
    extending = [
        int(r["version"])
        for r in rows
        if r["previous_max_date"] is None or (r["max_date"] is not None and r["max_date"] > r["previous_max_date"])
    ]
    return max(extending)


def training_dataset_version_read(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The rows of a pinned version, or of the latest one, exactly as published."""
    root = ensure_first_version(spark, data_dir)
    return snapshots.read_version(spark, root, snapshots.resolve_version(spark, root, version))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manifest row per published training-set version."""
    root = ensure_first_version(spark, data_dir)
    return snapshots.manifest(spark, root).select(
        F.col("version").cast("bigint").alias("version"),
        "row_count",
        "feature_count",
        "max_date",
        "previous_max_date",
        "spine_table",
        "feature_table",
        "label_column",
        "created_at",
    )


def joined_training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(spine, spine joined with the machine features), from the tables behind the latest training set."""
    root = ensure_first_version(spark, data_dir)
    source = snapshots.manifest_row(spark, root, snapshots.latest_version(spark, root))
    spine = events.spine_of(spark.read.parquet(source["spine_table"]))
    return spine, point_in_time_rows(spine, features.read_feature_table(spark, source["feature_table"]))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the point-in-time joined rows, before filtering."""
    _, joined = joined_training_rows(spark, data_dir)
    return profiles.null_profile(joined)


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine rows beside point-in-time joined rows; ok when equal."""
    spine, joined = joined_training_rows(spark, data_dir)
    return profiles.row_count_check(spine, joined, "spine_rows", "joined_rows")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per label value, null included, ordered with null first."""
    _, joined = joined_training_rows(spark, data_dir)
    return profiles.label_balance(joined, P.LABEL).orderBy(F.col(P.LABEL).asc_nulls_first())


def fixed_splits_of(rows: DataFrame) -> DataFrame:
    split_df = splits.assign_splits(rows, P.INSPECTION_TIME, FIXED_BOUNDS)
    splits.require_nonempty(split_df)
    return split_df


def temporal_split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of training-set version 0 tagged train, validation or test by fixed date ranges."""
    root = ensure_first_version(spark, data_dir)
    return fixed_splits_of(snapshots.read_version(spark, root, 0))


def version_bounds(spark: SparkSession, root: str, version: int) -> splits.SplitBounds:
    """Fixed bounds for version 0; later versions are anchored at the previous version's max date."""
    if version == 0:
        return FIXED_BOUNDS
    previous = snapshots.manifest_row(spark, root, version - 1)
    if previous is None or previous["max_date"] is None:
        raise ValueError(f"version {version - 1} has no max date")
    return splits.SplitBounds.rolling(previous["max_date"])


def rolling_splits(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Rows of a later version split on windows anchored at the previous version's max date."""
    if version < 1:
        raise ValueError("rolling splits need a version after 0")
    split_df = splits.assign_splits(snapshots.read_version(spark, root, version), P.INSPECTION_TIME, version_bounds(spark, root, version))
    splits.require_nonempty(split_df)
    return split_df


def temporal_split_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest version by arrival, tagged train, validation or test by its rolling windows."""
    root = versions_by_arrival(spark, data_dir)
    return rolling_splits(spark, root, snapshots.resolve_version(spark, root))


# Averages and what is made from them: their last digits depend on the order of summation.
INEXACT_FEATURES = tuple(a.name for a in features.MACHINE_AGGREGATES if a.func in ("avg", "stddev_samp")) + (features.RATIO,)


def training_version_diff(spark: SparkSession, data_dir: str, old: int | None = None, new: int | None = None) -> DataFrame:
    """Rows per month of event time that a training-set version kept, removed and added.

    Compares the newest version by arrival with the one before it, unless others are named.
    Rows are compared on every column but ``INEXACT_FEATURES``, by their fingerprints.
    """
    root = versions_by_arrival(spark, data_dir)
    new = snapshots.resolve_version(spark, root, new)
    before, after = (snapshots.read_version(spark, root, v) for v in (new - 1 if old is None else old, new))
    compared = [c for c in TRAINING_COLUMNS if c not in INEXACT_FEATURES]
    month = F.trunc(F.to_date(P.INSPECTION_TIME), "month").alias("month")
    before, after = (v.select(month, snapshots.row_fingerprint(compared).alias("row")) for v in (before, after))
    changes = snapshots.bag_difference(before, after, ["month", "row"])
    return changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("n_kept", "n_removed", "n_added")])


def training_set_multi_lookup(spark: SparkSession, data_dir: str, more_lookups: Sequence[joins.FeatureLookup] = ()) -> DataFrame:
    """Labelled training rows with machine features and the defect rate of their line that was known at inspection time.

    ``more_lookups`` adds columns of further feature tables, each by its own key.
    """
    spine, machines, source = spine_and_features(spark, data_dir)
    feedback = features.write_line_feedback(spark, data_dir, spark.read.parquet(source["spine_table"]))
    lookups = [
        joins.FeatureLookup(machines, P.MACHINE, P.INSPECTION_TIME, FEATURES),
        joins.FeatureLookup(feedback, P.LINE, P.LABEL_TIME, features.FEEDBACK_COLUMNS),
        *more_lookups,
    ]
    rows = joins.lookup_features(spine.where(F.col(P.LABEL).isNotNull()), lookups, P.INSPECTION_TIME, common.tasks_for(spine))
    return rows.select(*TRAINING_COLUMNS, *[c for lookup in lookups[1:] for c in lookup.columns])


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and row count of each fixed split, with the overall max event date."""
    split_df = temporal_split_fixed(spark, data_dir)
    stats = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    max_date = split_df.agg(F.max(F.to_date(P.INSPECTION_TIME)).alias("max_date"))
    test_end = max_date.first()["max_date"]
    periods = splits.period_table(spark, FIXED_BOUNDS, test_end)
    return (
        periods.join(stats, "split", "left")
        .crossJoin(max_date)
        .select("split", "period_start", "period_end", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "max_date")
    )


def training_mode_union(spark: SparkSession, data_dir: str, mode: str = "train") -> DataFrame:
    """Bag union of the fixed splits of a training mode."""
    return splits.mode_union(temporal_split_fixed(spark, data_dir), mode)


def class_weights(spark: SparkSession, data_dir: str, mode: str = "train") -> DataFrame:
    """Rows of a training mode with inverse-frequency class weights."""
    return splits.with_class_weights(training_mode_union(spark, data_dir, mode), P.LABEL)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and percentages within each fixed split."""
    return profiles.label_balance(temporal_split_fixed(spark, data_dir), P.LABEL, by=("split",))


# Expected-result SQL (DuckDB) for the tests: the same results stated directly, with
# DuckDB's own as-of join over the brute-force feature table.
_FEATURE_LIST = ", ".join(f"f.{c}" for c in FEATURES)
POINT_IN_TIME_SQL = (
    f"SELECT s.*, {_FEATURE_LIST} FROM ({events.GOLD_DEFECT_SPINE_SQL}) s "
    f"ASOF LEFT JOIN ({features.MACHINE_FEATURES_SQL}) f "
    "ON s.machine_id = f.machine_id AND s.timestamp >= f.timestamp"
)
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM ({POINT_IN_TIME_SQL})"
    for c in (*P.SPINE_COLUMNS, *FEATURES)
)
ROW_COUNT_RECONCILIATION_SQL = (
    f"SELECT a.n AS spine_rows, b.n AS joined_rows, a.n = b.n AS ok FROM "
    f"(SELECT count(*) AS n FROM ({events.GOLD_DEFECT_SPINE_SQL})) a, (SELECT count(*) AS n FROM ({POINT_IN_TIME_SQL})) b"
)
CLASS_BALANCE_SQL = (
    "SELECT is_defective, count(*) AS n_rows, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct "
    f"FROM ({POINT_IN_TIME_SQL}) GROUP BY is_defective ORDER BY is_defective NULLS FIRST"
)
TRAINING_DATASET_BUILD_SQL = (
    f"SELECT {', '.join(TRAINING_COLUMNS)} FROM ({POINT_IN_TIME_SQL}) WHERE is_defective IS NOT NULL"
)
TEMPORAL_SPLIT_FIXED_SQL = (
    "SELECT *, CASE WHEN timestamp < TIMESTAMP '2023-01-01' THEN 'train' "
    "WHEN timestamp < TIMESTAMP '2024-01-01' THEN 'validation' ELSE 'test' END AS split "
    f"FROM ({TRAINING_DATASET_BUILD_SQL}) WHERE timestamp >= TIMESTAMP '2019-12-31'"
)
SPLIT_SUMMARY_SQL = (
    "SELECT p.split, p.period_start, CASE WHEN p.split = 'test' THEN m.max_date ELSE p.period_end END AS period_end, "
    "coalesce(c.n, 0) AS n_rows, m.max_date FROM (VALUES ('train', DATE '2019-12-31', DATE '2022-12-31'), "
    "('validation', DATE '2023-01-01', DATE '2023-12-31'), ('test', DATE '2024-01-01', NULL)) p(split, period_start, period_end) "
    f"LEFT JOIN (SELECT split, count(*) AS n FROM ({TEMPORAL_SPLIT_FIXED_SQL}) GROUP BY split) c ON p.split = c.split "
    f"CROSS JOIN (SELECT CAST(max(timestamp) AS DATE) AS max_date FROM ({TEMPORAL_SPLIT_FIXED_SQL})) m"
)
TRAINING_MODE_UNION_SQL = f"SELECT * FROM ({TEMPORAL_SPLIT_FIXED_SQL}) WHERE split = 'train'"
CLASS_WEIGHTS_SQL = (
    "SELECT t.*, CASE WHEN t.is_defective = 1 THEN (CASE WHEN w.pos > 0 THEN w.n / (2.0 * w.pos) ELSE 1.0 END) "
    "ELSE (CASE WHEN w.n - w.pos > 0 THEN w.n / (2.0 * (w.n - w.pos)) ELSE 1.0 END) END AS class_weight "
    f"FROM ({TRAINING_MODE_UNION_SQL}) t, (SELECT count(*) AS n, count_if(is_defective = 1) AS pos "
    f"FROM ({TRAINING_MODE_UNION_SQL})) w"
)
SPLIT_CLASS_BALANCE_SQL = (
    "SELECT split, is_defective, count(*) AS n_rows, "
    "round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY split), 2) AS pct "
    f"FROM ({TEMPORAL_SPLIT_FIXED_SQL}) GROUP BY split, is_defective"
)


def known_before_sql(sql: str, moment: str) -> str:
    """The same query over the feed rows that had arrived before a moment."""
    for table in ("inspections", "defect_labels"):
        sql = sql.replace(f"FROM {table})", f"FROM (SELECT * FROM {table} WHERE arrived_at < TIMESTAMPTZ '{moment}'))")
    return sql


_COMPARED = ", ".join(c for c in TRAINING_COLUMNS if c not in INEXACT_FEATURES)
TRAINING_VERSION_DIFF_SQL = (
    "SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, sum(least(a, b)) AS n_kept, "
    "sum(greatest(a - b, 0)) AS n_removed, sum(greatest(b - a, 0)) AS n_added FROM ("
    f"SELECT {_COMPARED}, sum(1 - side) AS a, sum(side) AS b FROM ("
    f"SELECT *, 0 AS side FROM ({known_before_sql(TRAINING_DATASET_BUILD_SQL, FIRST_CUTOFF.isoformat())}) "
    f"UNION ALL SELECT *, 1 AS side FROM ({TRAINING_DATASET_BUILD_SQL})) GROUP BY {_COMPARED}) GROUP BY 1"
)
_KNOWN_LABELS_SQL = f"SELECT line_id, label_available_date AS known_at, is_defective FROM ({common.JOINED_EVENTS_SQL}) WHERE is_defective IS NOT NULL"
TRAINING_SET_MULTI_LOOKUP_SQL = (
    f"SELECT t.*, f.labels_known_30d, f.known_defect_rate_30d FROM ({TRAINING_DATASET_BUILD_SQL}) t ASOF LEFT JOIN ("
    "SELECT DISTINCT line_id, known_at, count(*) OVER recent AS labels_known_30d, avg(is_defective) OVER recent AS known_defect_rate_30d "
    f"FROM ({_KNOWN_LABELS_SQL}) WINDOW recent AS (PARTITION BY line_id ORDER BY known_at "
    "RANGE BETWEEN INTERVAL '29 days 23:59:59.999999' PRECEDING AND CURRENT ROW)) f ON t.line_id = f.line_id AND t.timestamp >= f.known_at"
)
