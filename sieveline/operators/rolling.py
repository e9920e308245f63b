"""Per-entity rolling aggregates over trailing time frames.

For a row at millisecond ``m`` the frame of length ``N`` holds the same key's
rows with milliseconds in ``[m - N, m - 1]``: rows in the same millisecond
exclude each other and a row exactly ``N`` earlier counts.

Why not a plain ``rangeBetween`` window partitioned by the key: Spark
re-aggregates a sliding range frame for every row (cost grows with rows per
frame), and partitioning by a few dozen machines caps parallelism at that many
tasks while one hot machine holds a large share of the rows.

Plan used instead (exact, and a group holds a few days of one key's rows):

* Rows are shuffled once by (key, span of days). Those that a frame of the next span
  can reach are also sent there.
* Each task sorts its groups and takes many of them at a time as Arrow columns.
* Time is cut into blocks as long as the frame, so a frame is the end of one block
  and the start of the next. Running aggregates from both ends of every block
  give each frame in one step. Nothing is subtracted, so one huge value does not
  spoil later frames, and a frame's result depends on its own rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
FUNCTIONS = ("count", "avg", "max", "stddev_samp")
# Rows that a task aggregates at once; a larger group is taken whole.
ROWS_AT_ONCE = 65_536


@dataclass(frozen=True)
class RollingAggregate:
    """One output column: ``func`` of ``column`` over the trailing ``frame_ms``.

    ``count`` counts non-null values (0 on an empty frame); ``avg`` and ``max``
    ignore nulls and are null without values; ``stddev_samp`` is the sample
    deviation, null below two values. A NaN value makes avg, max and stddev NaN.
    """

    name: str
    func: str
    column: str
    frame_ms: int

    def __post_init__(self) -> None:
        if self.func not in FUNCTIONS:
            raise ValueError(f"unsupported rolling function {self.func!r}")
        if self.frame_ms <= 0:
            raise ValueError("frame_ms must be positive")


def rolling_aggregates(
    df: DataFrame,
    key: str,
    time: str,
    aggregates: Sequence[RollingAggregate],
    bucket_ms: int = 4 * DAY_MS,
    keep: Sequence[str] = (),
    collapse: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per input row: ``key``, ``time``, ``keep`` columns and every aggregate.

    With ``collapse`` only one row per distinct (key, time) is returned; rows
    sharing a key always have identical aggregates. A row without a time has an
    empty frame. The duplicates are dropped
    inside the (key, bucket) groups, so collapsing adds no shuffle.
    ``partitions`` is the number of tasks that share the rows, by default the session's.
    """
    if collapse and keep:
        raise ValueError("collapse returns only the key, the time and the aggregates")
    for a in aggregates:
        if bucket_ms % a.frame_ms:
            raise ValueError(f"bucket_ms {bucket_ms} must be a multiple of frame {a.frame_ms}")
    measured = {a.column for a in aggregates if a.func != "count"}
    columns = sorted({a.column for a in aggregates})
    # A column that is only counted need not be a number.
    values = [F.col(c).cast("double") if c in measured else F.when(F.col(c).isNotNull(), F.lit(0.0)) for c in columns]
    ms = F.unix_millis(F.col(time))
    reached = F.pmod(ms, F.lit(bucket_ms)) >= F.lit(bucket_ms - max(a.frame_ms for a in aggregates))
    rows = df.select(
        F.col(key).alias("__key"),
        F.unix_micros(F.col(time)).alias("__us"),
        *[v.alias(f"__v{i}") for i, v in enumerate(values)],
        F.struct(F.col(time).alias("time"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)]).alias("__out"),
        F.floor(ms / F.lit(bucket_ms)).alias("__bucket"),
        F.explode(F.when(reached, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("__later"),
    )
    own = F.col("__later") == 0
    rows = rows.withColumns({"__bucket": F.col("__bucket") + F.col("__later"), "__out": F.when(own, F.col("__out"))})
    by_group = ("__key", "__bucket")
    rows = rows.repartition(*by_group) if partitions is None else rows.repartition(partitions, *by_group)
    rows = rows.withColumn("__group", F.xxhash64(*by_group)).sortWithinPartitions("__group")

    fields = {c: df.schema[c].dataType for c in (key, time, *keep)}
    fields |= {a.name: T.LongType() if a.func == "count" else T.DoubleType() for a in aggregates}
    sources = {a.name: columns.index(a.column) for a in aggregates}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            yield from _rolled(table, aggregates, sources, bucket_ms, collapse, list(fields)).to_batches()

    out = rows.mapInArrow(run, T.StructType([T.StructField(c, t) for c, t in fields.items()]))
    return out.withColumns({a.name: F.col(a.name).cast(df.schema[a.column].dataType) for a in aggregates if a.func == "max"})


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by ``__group`` to larger tables that never cut a group."""
    waiting, enough = [], ROWS_AT_ONCE
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < enough:
            continue
        table = pa.Table.from_batches(waiting)
        group = table["__group"].to_numpy()
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield table.slice(0, last)
        waiting = table.slice(last).to_batches()
        enough = max(ROWS_AT_ONCE, 2 * (len(group) - last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _rolled(
    table: pa.Table, aggregates: Sequence[RollingAggregate], sources: dict[str, int], bucket_ms: int, collapse: bool, names: list[str]
) -> pa.Table:
    """The aggregates of every own row of whole groups."""
    keys = table["__key"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    timed = table["__us"].is_valid().to_numpy()
    us, bucket = (table[c].fill_null(0).to_numpy() for c in ("__us", "__bucket"))
    values = {i: table[f"__v{i}"] for i in set(sources.values())}
    present = {i: v.is_valid().to_numpy() for i, v in values.items()}
    values = {i: v.fill_null(0.0).to_numpy() for i, v in values.items()}
    # Values and gaps order rows of one instant, so that sums do not depend on how rows arrived.
    order = np.lexsort((*values.values(), *present.values(), us, bucket, timed, keys))
    keys, timed, us, bucket = (x[order] for x in (keys, timed, us, bucket))
    changed = (np.diff(keys) != 0) | (np.diff(bucket) != 0) | (np.diff(timed) != 0)
    group = np.concatenate(([0], np.cumsum(changed)))
    # One axis for all groups: each has room for its bucket and the one before.
    at = group * (2 * bucket_ms) + np.where(timed, us // 1000 - (bucket - 1) * bucket_ms, bucket_ms)
    own = table["__later"].to_numpy()[order] == 0
    if collapse:
        own[1:] &= (np.diff(group) != 0) | (np.diff(us) != 0)
    own = np.flatnonzero(own)
    until = np.searchsorted(at, at[own])
    rows = table.take(pa.array(order[own]))
    out = rows["__out"].combine_chunks().flatten()
    columns = [rows["__key"], *out]
    for a in aggregates:
        i = sources[a.name]
        since = np.searchsorted(at, at[own] - a.frame_ms)
        counts = np.concatenate(([0], np.cumsum(present[i][order])))
        n = counts[until] - counts[since]
        if a.func == "count":
            columns.append(pa.array(n))
            continue
        x, there = values[i][order], present[i][order]
        with np.errstate(all="ignore"):
            if a.func == "avg":
                result = _over_frames(x[None], np.add, 0.0, at, own, since, until, a.frame_ms)[0] / n
            elif a.func == "max":
                result = _over_frames(np.where(there, x, -np.inf)[None], np.maximum, -np.inf, at, own, since, until, a.frame_ms)[0]
            else:
                moments = np.stack((there.astype(float), x, np.zeros(len(x))))
                squares = _over_frames(moments, _joined_moments, 0.0, at, own, since, until, a.frame_ms)[2]
                result = np.sqrt(squares / (n - 1))
        columns.append(pa.array(result, mask=n < (2 if a.func == "stddev_samp" else 1)))
    return pa.table(columns, names=names)


def _over_frames(
    x: np.ndarray, combine: Callable, empty: float, at: np.ndarray, own: np.ndarray, since: np.ndarray, until: np.ndarray, frame_ms: int
) -> np.ndarray:
    """``combine`` over the rows ``since`` to ``until`` of each own row; the columns of ``x`` are sorted by ``at``."""
    block = at // frame_ms
    rows = np.arange(len(at))
    from_start = _running(x, rows - np.searchsorted(block, block), combine)
    from_end = _running(x[:, ::-1], (np.searchsorted(block, block, "right") - 1 - rows)[::-1], combine)[:, ::-1]
    edge = np.clip(np.searchsorted(at, (at[own] - 1) // frame_ms * frame_ms), since, until)
    earlier = np.where(since < edge, from_end[:, np.minimum(since, len(at) - 1)], empty)
    later = np.where(edge < until, from_start[:, np.maximum(until - 1, 0)], empty)
    return combine(earlier, later)


def _running(x: np.ndarray, position: np.ndarray, combine: Callable) -> np.ndarray:
    """``combine`` over each row and those before it in its block, doubling the reach; ``position`` counts from the block's start."""
    x, reach = x.copy(), 1
    rows = np.flatnonzero(position >= reach)
    while len(rows):
        x[:, rows] = combine(x[:, rows - reach], x[:, rows])
        reach *= 2
        rows = rows[position[rows] >= reach]
    return x


def _joined_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count, mean and squared deviations of two disjoint sets together."""
    n, apart = a[0] + b[0], b[1] - a[1]
    some = np.maximum(n, 1)
    return np.stack((n, a[1] + apart * b[0] / some, a[2] + b[2] + apart * apart * a[0] * b[0] / some))


def ratio_or_default(num: str, den: str, eps: float, default: float) -> Column:
    """``num / (den + eps)``, or ``default`` when either side is null."""
    return F.when(F.col(num).isNull() | F.col(den).isNull(), F.lit(default)).otherwise(
        F.try_divide(F.col(num), F.col(den) + F.lit(eps))
    )


def trailing_outcomes(rows: DataFrame, key: str, time: str, positive: Column, days: int) -> DataFrame:
    """Rows of the last ``days`` days per distinct (key, time), the own instant included, and how many are ``positive``.

    A row counts from its time until ``days`` later, exclusive. So the count is a running total of
    rows that enter and leave: totals of earlier days, bounded by keys and time span, plus
    a running total inside the day. Rows without a time are left out. Returns
    ``key``, ``time``, ``n_rows`` and ``n_positive``.
    """
    points = rows.where(F.col(time).isNotNull()).groupBy(key, time).agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("p"))
    leaving = points.select(key, (F.col(time) + F.make_dt_interval(F.lit(days))).alias(time), -F.col("n"), -F.col("p"), F.lit(False))
    changes = points.withColumn("own", F.lit(True)).union(leaving).groupBy(key, time).agg(F.sum("n").alias("n"), F.sum("p").alias("p"), F.max("own").alias("own"))
    changes = changes.withColumn("day", F.floor(F.unix_micros(time) / F.lit(DAY_MS * 1000)))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days_before = changes.groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    days_before = days_before.select(key, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "p")])
    in_day = Window.partitionBy(key, "day").orderBy(time)
    running = changes.select(key, time, "day", "own", *[F.sum(c).over(in_day).alias(c) for c in ("n", "p")]).where("own")
    totals = [(F.col(c) + F.col(f"{c}_before")).alias(name) for c, name in (("n", "n_rows"), ("p", "n_positive"))]
    return running.join(days_before, [key, "day"]).select(key, time, *totals)
