"""Population stability index (PSI) of binned values against a baseline period.

Rows are first reduced to counts per (group, period, bin) with partial
aggregation, so the data that moves is at most groups x periods x bins rows.
Shares are smoothed as ``(count + 0.5) / (n + bins / 2)``, so empty bins are
finite, and ``psi = sum((current - baseline) * ln(current / baseline))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_by_edges(value: Column, edges: Sequence[float], left_closed: bool = True) -> Column:
    """Index of the bin of ``value`` given inner edges (ascending).

    With ``left_closed`` a value equal to an edge opens the next bin
    (``[e_b, e_b+1)``); otherwise it closes the previous one (``(e_b, e_b+1]``).
    """
    b = F.lit(0)
    for e in edges:
        passed = value >= F.lit(e) if left_closed else value > F.lit(e)
        b = b + F.when(passed, 1).otherwise(0)
    return b.cast("int")


def psi(counts: DataFrame, group: Sequence[str], period: str, baseline: DataFrame, n_bins: int | Column) -> DataFrame:
    """PSI per (group, period) of ``counts`` (group, period, bin, n) against ``baseline`` (group, bin, n).

    ``n_bins`` is a number or, where groups differ, an expression over the group
    columns. Missing bins count as zero; a group without a baseline has no rows.
    Returns group, period, n_rows and psi.
    """
    group = list(group)
    n_bins = n_bins if isinstance(n_bins, Column) else F.lit(n_bins)

    def shares(rows: DataFrame, keys: list[str], share: str) -> DataFrame:
        totals = rows.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n_rows"))
        every_bin = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), (n_bins - 1).cast("int"))))
        smoothed = (F.coalesce("n", F.lit(0)) + F.lit(0.5)) / (F.col("n_rows") + n_bins * F.lit(0.5))
        return every_bin.join(rows, [*keys, "bin"], "left").select(*keys, "bin", "n_rows", smoothed.alias(share))

    current, base = shares(counts, [*group, period], "__c"), shares(baseline, group, "__b").drop("n_rows")
    term = (F.col("__c") - F.col("__b")) * F.log(F.col("__c") / F.col("__b"))
    return current.join(base, [*group, "bin"]).groupBy(*group, period).agg(F.first("n_rows").alias("n_rows"), F.sum(term).alias("psi"))
