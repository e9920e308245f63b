"""Immutable versioned datasets on plain Parquet, and latest-row tables.

Layout of a versioned dataset under ``root``::

    root/data/version=N/      the rows of version N (never rewritten once published)
    root/manifest/version=N/  one manifest row, written only after the data

A version exists only once its manifest row exists, so a failed write is never
visible and a retry may overwrite the unpublished data folder. A single writer
per dataset is assumed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST_BASE = (
    "version bigint, row_count bigint, feature_count int, max_date date, previous_max_date date"
)


def _data(root: str, version: int | None = None) -> str:
    path = os.path.join(root, "data")
    return path if version is None else os.path.join(path, f"version={version}")


def _manifest(root: str, version: int | None = None) -> str:
    path = os.path.join(root, "manifest")
    return path if version is None else os.path.join(path, f"version={version}")


def manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """All published manifest rows, or None when nothing is published."""
    try:
        return spark.read.parquet(_manifest(root))
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    m = manifest(spark, root)
    if m is None:
        return None
    top = m.agg(F.max("version")).first()[0]
    return None if top is None else int(top)


def manifest_row(spark: SparkSession, root: str, version: int) -> dict | None:
    m = manifest(spark, root)
    if m is None:
        return None
    rows = m.where(F.col("version") == version).limit(1).collect()
    return rows[0].asDict() if rows else None


def publish(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    time_column: str,
    feature_count: int,
    info: dict[str, str | None],
    partition_by: tuple[str, ...] = (),
) -> int:
    """Write ``df`` as the next version and then append its manifest row.

    Row count and the UTC date of the greatest ``time_column`` are gathered
    during the write itself (no second scan). Returns the new version.
    """
    previous = latest_version(spark, root)
    version = 0 if previous is None else previous + 1
    obs = Observation(f"publish_{version}")
    observed = df.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.max(F.to_date(F.col(time_column))).alias("max_date")
    )
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_data(root, version))
    prev_row = None if previous is None else manifest_row(spark, root, previous)
    stats = obs.get
    row = {
        "version": version,
        "row_count": int(stats["rows"]),
        "feature_count": int(feature_count),
        "max_date": stats["max_date"],
        "previous_max_date": None if prev_row is None else prev_row["max_date"],
        **info,
        "created_at": dt.datetime.now(dt.timezone.utc),
    }
    schema = (
        MANIFEST_BASE
        + "".join(f", {k} string" for k in info)
        + ", created_at timestamp"
    )
    record = spark.createDataFrame([tuple(row.values())], schema).drop("version")
    record.coalesce(1).write.mode("overwrite").parquet(_manifest(root, version))
    return version


def resolve_version(spark: SparkSession, root: str, version: int | None = None) -> int:
    """The pinned version if it is published, else the latest; an error if none exists."""
    if version is None:
        latest = latest_version(spark, root)
        if latest is None:
            raise ValueError(f"no published version under {root}")
        return latest
    if manifest_row(spark, root, version) is None:
        raise ValueError(f"version {version} is not published under {root}")
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows of one published version, exactly as written."""
    return spark.read.parquet(_data(root, resolve_version(spark, root, version)))


def merge_latest(previous: DataFrame | None, new: DataFrame, key: str, time: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``time``.

    A previous row is replaced only by a strictly later new row, so merging the
    same batch twice changes nothing. Partial aggregation keeps one row per key
    on each map task before the shuffle.
    """
    cols = new.columns
    cand = new.select(F.col(key).alias("__k"), F.struct(F.col(time), F.lit(0).alias("__prio"), F.struct(*cols).alias("__row")).alias("__c"))
    if previous is not None:
        cand = cand.unionByName(
            previous.select(
                F.col(key).alias("__k"),
                F.struct(F.col(time), F.lit(1).alias("__prio"), F.struct(*cols).alias("__row")).alias("__c"),
            )
        )
    return cand.groupBy("__k").agg(F.max("__c").alias("__c")).select("__c.__row.*")


def upsert_latest(spark: SparkSession, root: str, new: DataFrame, key: str, time: str) -> DataFrame:
    """Merge ``new`` into the latest-row table under ``root`` and publish the result."""
    current = latest_version(spark, root)
    previous = None if current is None else read_version(spark, root, current)
    merged = merge_latest(previous, new, key, time)
    version = publish(spark, root, merged, time, len(new.columns) - 2, {})
    return read_version(spark, root, version)


def row_fingerprint(columns: list[str]) -> Column:
    """128 bits that stand for a row's values: far narrower to shuffle than a wide row.

    Null equals null, NaN equals NaN and 0.0 equals -0.0, as in grouping. Two different rows among
    a billion share a fingerprint with a probability below 1 in 10^20.
    """
    # A hash skips nulls, so their places are hashed as well.
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return F.struct(*[F.xxhash64(F.lit(half), *values).alias(f"half{half}") for half in (0, 1)])


def bag_difference(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """How often each distinct row of ``columns`` is in both tables, only in ``old`` and only in ``new``.

    Null equals null and NaN equals NaN. Returns ``columns`` with ``n_kept``, ``n_removed`` and ``n_added``.
    """
    sides = old.select(*columns, F.lit(1).alias("__old"), F.lit(0).alias("__new"))
    sides = sides.union(new.select(*columns, F.lit(0), F.lit(1)))
    counts = sides.groupBy(*columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    a, b = F.col("__old"), F.col("__new")
    return counts.select(*columns, F.least(a, b).alias("n_kept"), F.greatest(a - b, F.lit(0)).alias("n_removed"), F.greatest(b - a, F.lit(0)).alias("n_added"))
