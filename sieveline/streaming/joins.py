"""The delayed-label join as a stateful stream-stream left outer join.

Both sides carry an event-time watermark and the join condition bounds the
label time by the inspection time, so Spark can evict state: an inspection
waits for labels until its horizon has passed the combined watermark, then it
is emitted once with a null label and never revised. Matches are emitted as
soon as both rows have arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep join state in RocksDB (off-heap, spills to local disk) unless a provider was chosen.

    The join holds about two horizons of inspections per key; on the JVM heap
    that state would grow with the data. The provider is recorded in the
    checkpoint on the first run.
    """
    if spark.conf.get(PROVIDER, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(PROVIDER, ROCKSDB_PROVIDER)


def delayed_label_join_stream(
    inspections: DataFrame,
    labels: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    horizon_days: int,
    left_lateness: str,
    right_lateness: str,
) -> DataFrame:
    left = inspections.withWatermark(left_time, left_lateness)
    right = labels.select(F.col(key).alias("__right_key"), *right_columns).withWatermark(right_time, right_lateness)
    cond = (
        (F.col(key) == F.col("__right_key"))
        & (F.col(right_time) > F.col(left_time))
        & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {int(horizon_days)} DAYS"))
    )
    return left.join(right, cond, "leftOuter").select(*left_columns, *right_columns)
