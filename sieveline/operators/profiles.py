"""Profiles of a dataset: null counts, label balance and row-count checks.

Each profile is one aggregate pass (partial aggregation on every map task) over
the data; results are tiny tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per column (NaN is a value, not a null); zero counts included."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return counts.select(
        _stack([(c, F.col(f"n{i}")) for i, c in enumerate(columns)], "column_name", "null_count").alias("p")
    ).select(F.col("p.column_name"), F.col("p.null_count").cast("bigint").alias("null_count"))


def label_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per label value (null is a value) and their percentage, rounded half up to 2 decimals.

    The percentage window runs over the grouped counts, a table of a few rows.
    """
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*by)) if by else F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("pct", F.round(F.col("n_rows") * F.lit(100.0) / total, 2))


def row_count_check(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Row counts of two datasets side by side with ``ok`` when equal (reported, not enforced)."""
    a = left.agg(F.count(F.lit(1)).alias(left_name))
    b = right.agg(F.count(F.lit(1)).alias(right_name))
    return a.crossJoin(b).withColumn("ok", F.col(left_name) == F.col(right_name))
