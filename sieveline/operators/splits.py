"""Temporal train/validation/test splits, training-mode unions and class weights."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
MODES = {
    "train": ("train",),
    "train_val": ("train", "validation"),
    "train_val_test": ("train", "validation", "test"),
}


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic; a day missing in the target month becomes its last day."""
    idx = day.year * 12 + (day.month - 1) + months
    year, month = divmod(idx, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


@dataclass(frozen=True)
class SplitBounds:
    """Inclusive first and last dates of each split; whole UTC days."""

    train_start: dt.date
    train_end: dt.date
    validation_end: dt.date

    @staticmethod
    def fixed(train_end: dt.date, validation_end: dt.date, train_months: int = 36) -> "SplitBounds":
        return SplitBounds(add_months(train_end, -train_months), train_end, validation_end)

    @staticmethod
    def rolling(previous_max_date: dt.date, gap_months: int = 12, train_months: int = 36) -> "SplitBounds":
        """Validation ends at the previous version's max date, train ends ``gap_months`` before."""
        train_end = add_months(previous_max_date, -gap_months)
        return SplitBounds(add_months(train_end, -train_months), train_end, previous_max_date)

    def periods(self, test_end: dt.date) -> list[tuple[str, dt.date, dt.date]]:
        one = dt.timedelta(days=1)
        return [
            ("train", self.train_start, self.train_end),
            ("validation", self.train_end + one, self.validation_end),
            ("test", self.validation_end + one, test_end),
        ]


def _midnight(day: dt.date) -> F.Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def assign_splits(df: DataFrame, time_col: str, bounds: SplitBounds, split_col: str = "split") -> DataFrame:
    """Tag rows with their split by half-open day ranges; rows before train start are left out.

    Comparisons are on the raw timestamp against literals, so they reach the
    Parquet scan as pushed filters. Test runs to the latest row.
    """
    one = dt.timedelta(days=1)
    t = F.col(time_col)
    start = _midnight(bounds.train_start)
    val_start = _midnight(bounds.train_end + one)
    test_start = _midnight(bounds.validation_end + one)
    split = (
        F.when(t < start, F.lit(None))
        .when(t < val_start, F.lit("train"))
        .when(t < test_start, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return df.where(t >= start).withColumn(split_col, split)


def require_nonempty(split_df: DataFrame, split_col: str = "split") -> dict[str, int]:
    """Row count per split; an empty split is an error."""
    counts = {r[0]: int(r[1]) for r in split_df.groupBy(split_col).count().collect()}
    empty = [s for s in SPLITS if counts.get(s, 0) == 0]
    if empty:
        raise ValueError(f"empty split(s): {', '.join(empty)}")
    return counts


def mode_union(split_df: DataFrame, mode: str, split_col: str = "split") -> DataFrame:
    """Bag union of the splits of a training mode; an unknown mode is an error."""
    if mode not in MODES:
        raise ValueError(f"unknown training mode {mode!r}; expected one of {sorted(MODES)}")
    return split_df.where(F.col(split_col).isin(*MODES[mode]))


def single_split(split_df: DataFrame, split: str, split_col: str = "split") -> DataFrame:
    """One evaluation split (validation or test); anything else is an error."""
    if split not in ("validation", "test"):
        raise ValueError(f"evaluation split must be validation or test, not {split!r}")
    return split_df.where(F.col(split_col) == split)


def with_class_weights(df: DataFrame, label: str, weight_col: str = "class_weight") -> DataFrame:
    """Inverse-frequency weights ``n / (2 n_class)``; any label but 1 is negative.

    A class without rows gets 1.0. The totals are a one-row aggregate joined
    back by broadcast (its size is fixed at one row).
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col(label) == 1).alias("__pos"),
    ).withColumn("__neg", F.col("__n") - F.col("__pos"))
    pos = F.col(label) == 1
    weight = F.when(
        F.coalesce(pos, F.lit(False)),
        F.when(F.col("__pos") > 0, F.col("__n") / (F.lit(2.0) * F.col("__pos"))).otherwise(F.lit(1.0)),
    ).otherwise(F.when(F.col("__neg") > 0, F.col("__n") / (F.lit(2.0) * F.col("__neg"))).otherwise(F.lit(1.0)))
    return df.crossJoin(F.broadcast(totals)).withColumn(weight_col, weight).drop("__n", "__pos", "__neg")


def period_table(spark, bounds: SplitBounds, test_end: dt.date) -> DataFrame:
    return spark.createDataFrame(bounds.periods(test_end), "split string, period_start date, period_end date")


def split_columns(columns: Sequence[str], split_col: str = "split") -> list[str]:
    return [*columns, split_col]
