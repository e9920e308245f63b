"""Time-aware joins: delayed-label interval join and point-in-time (as-of) join.

Both always carry an equi-key so Spark plans a hash-partitioned join (sort-merge
or shuffled hash, with adaptive skew splitting) instead of a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RKEY = "__right_key"
_RTIME = "__right_time"


def _horizon(days: int) -> Column:
    return F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(0))


def interval_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_columns: Sequence[str],
    horizon_days: int,
) -> DataFrame:
    """Left outer join on ``key`` where ``t < r <= t + horizon``.

    Every matching pair gives one row (repeated right rows multiply), a left row
    without a match gives one row with null right columns, and unmatched right
    rows vanish. Output: the left columns, then ``right_columns``.
    """
    r = right.select(
        F.col(key).alias(_RKEY),
        *[F.col(c) for c in right_columns],
    ).withColumn(_RTIME, F.col(right_time))
    cond = (
        (F.col(key) == F.col(_RKEY))
        & (F.col(_RTIME) > F.col(left_time))
        & (F.col(_RTIME) <= F.col(left_time) + _horizon(horizon_days))
    )
    joined = left.join(r, cond, "left_outer")
    return joined.select(*[left[c] for c in left.columns], *[F.col(c) for c in right_columns])


def interval_left_join_first(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_columns: Sequence[str],
    horizon_days: int,
    order: Sequence[Column],
) -> DataFrame:
    """As :func:`interval_left_join`, keeping only the first match per left row.

    ``order`` ranks the matches of one left row (first wins). Each left row is
    tagged with an id before the join; the ranking window is partitioned by
    (key, id), which the join's hash partitioning on ``key`` already satisfies,
    so no extra shuffle is added. The row count equals the left's.
    """
    row_id = "__left_row"
    tagged = left.withColumn(row_id, F.monotonically_increasing_id())
    joined = interval_left_join(tagged, right, key, left_time, right_time, right_columns, horizon_days)
    w = Window.partitionBy(key, row_id).orderBy(*order)
    return (
        joined.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .select(*left.columns, *right_columns)
    )


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    key: str,
    spine_time: str,
    feature_time: str,
    feature_columns: Sequence[str],
    bucket_seconds: int = 3_600,
    partitions: int | None = None,
) -> DataFrame:
    """Backward point-in-time join.

    Each spine row takes, as a whole, the feature row of its ``key`` with the
    greatest ``feature_time <= spine_time`` (null columns stay null, never filled
    from an older row); without one the features are null. Row count is kept.

    Plan: spine and feature rows are unioned and partitioned by (key, time
    bucket), an hour by default, so a hot key is spread over many tasks. The last feature row of
    each earlier bucket is carried into the bucket as a context row; that
    carry table holds one row per (key, bucket), so it grows with the time span,
    not with the data volume. Inside a bucket one ordered pass with a growing
    frame picks the latest feature row: O(n) with no pairwise comparison.
    Feature rows must be unique per (key, feature_time); equal keys are resolved
    deterministically by the largest feature struct. ``partitions`` is the number
    of tasks that share the rows, by default the session's.
    """
    b = "__bucket"
    t = "__t"
    side = "__side"
    frow = "__f"
    srow = "__s"

    feats = features.select(
        F.col(key).alias(key),
        F.col(feature_time).alias(t),
        F.struct(*[F.col(c) for c in feature_columns]).alias(frow),
    ).withColumn(b, _bucket(F.col(t), bucket_seconds))

    spine_rows = spine.select(
        F.col(key).alias(key),
        F.col(spine_time).alias(t),
        F.struct(*[F.col(c) for c in spine.columns]).alias(srow),
    ).withColumn(b, _bucket(F.col(t), bucket_seconds))

    # Last feature row in each (key, bucket); ties on time resolved by struct order.
    last_in_bucket = feats.groupBy(key, b).agg(F.max(F.struct(F.col(t), F.col(frow))).alias("__last"))
    # Buckets holding spine rows need the latest feature row of any earlier bucket.
    spine_buckets = spine_rows.select(key, b).distinct()
    carry_input = spine_buckets.select(
        key, b, F.lit(0).alias(side), F.lit(None).cast(last_in_bucket.schema["__last"].dataType).alias("__last")
    ).unionByName(last_in_bucket.select(key, b, F.lit(1).alias(side), "__last"))
    # Partitioned by key only: one row per (key, bucket), bounded by keys x buckets.
    w_carry = Window.partitionBy(key).orderBy(b, side).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        carry_input.withColumn("__carry", F.last("__last", ignorenulls=True).over(w_carry))
        .where((F.col(side) == 0) & F.col("__carry").isNotNull())
        .select(key, b, F.lit(None).cast("timestamp").alias(t), F.col("__carry").getField(frow).alias(frow))
    )

    null_spine = F.lit(None).cast(spine_rows.schema[srow].dataType)
    null_feat = F.lit(None).cast(feats.schema[frow].dataType)
    unioned = (
        spine_rows.select(key, b, t, F.lit(1).alias(side), srow, null_feat.alias(frow))
        .unionByName(feats.select(key, b, t, F.lit(0).alias(side), null_spine.alias(srow), frow))
        .unionByName(carry.select(key, b, t, F.lit(0).alias(side), null_spine.alias(srow), frow))
    )
    unioned = unioned.repartition(key, b) if partitions is None else unioned.repartition(partitions, key, b)
    w = (
        Window.partitionBy(key, b)
        .orderBy(F.col(t).asc_nulls_first(), side)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    picked = unioned.withColumn("__pick", F.last(frow, ignorenulls=True).over(w)).where(F.col(side) == 1)
    return picked.select(
        *[F.col(f"{srow}.{c}").alias(c) for c in spine.columns],
        *[F.col(f"__pick.{c}").alias(c) for c in feature_columns],
    )


@dataclass(frozen=True)
class FeatureLookup:
    """Columns to take from a feature table that is keyed by ``key`` and ``time``."""

    table: DataFrame
    key: str
    time: str
    columns: tuple[str, ...]


def lookup_features(
    spine: DataFrame, lookups: Sequence[FeatureLookup], spine_time: str, partitions: int | None = None
) -> DataFrame:
    """Add the columns of every lookup to the spine, each as of ``spine_time`` by its own key.

    Lookups don't affect each other, and the row count is kept. A column that the
    spine or an earlier lookup already has is an error.
    """
    for lookup in lookups:
        taken = sorted(set(lookup.columns) & set(spine.columns))
        if taken:
            raise ValueError(f"looked-up columns exist already: {', '.join(taken)}")
        spine = asof_join(spine, lookup.table, lookup.key, spine_time, lookup.time, lookup.columns, partitions=partitions)
    return spine
