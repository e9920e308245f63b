"""Quality reports on the joined feeds: defect rates by material lot and daily machine health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.plans import common, events

Z95 = 1.959963984540054


def wilson_bounds(successes: Column, trials: Column, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval of a proportion; null without trials."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = F.lit(z * z)
    centre = (p + z2 / (F.lit(2.0) * n)) / (F.lit(1.0) + z2 / n)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / (F.lit(1.0) + z2 / n)
    low = F.greatest(centre - half, F.lit(0.0))
    high = F.least(centre + half, F.lit(1.0))
    # At p = 0 or 1 the bound is exactly 0 or 1; clamping removes rounding residue.
    low = F.when(p == 0, F.lit(0.0)).otherwise(low)
    high = F.when(p == 1, F.lit(1.0)).otherwise(high)
    return F.when(n > 0, low), F.when(n > 0, high)


def defect_rate_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled defect rate per supplier and material lot, with a 95% Wilson interval.

    Each clean inspection counts once with its earliest label, so repeated or
    corrected labels do not inflate a lot. One grouped aggregate, combined
    map-side before the shuffle.
    """
    rows = events.delayed_label_join_first(spark, data_dir)
    lots = rows.groupBy("supplier_id", "material_batch_id").agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.count(P.LABEL).alias("n_labelled"),
        F.count_if(F.col(P.LABEL) == 1).alias("n_defective"),
        F.min(P.INSPECTION_TIME).alias("first_inspection"),
        F.max(P.INSPECTION_TIME).alias("last_inspection"),
    )
    low, high = wilson_bounds(F.col("n_defective"), F.col("n_labelled"))
    return lots.select(
        "supplier_id",
        "material_batch_id",
        "n_inspections",
        "n_labelled",
        "n_defective",
        F.when(F.col("n_labelled") > 0, F.col("n_defective") / F.col("n_labelled")).alias("defect_rate"),
        low.alias("defect_rate_low"),
        high.alias("defect_rate_high"),
        "first_inspection",
        "last_inspection",
    )


def machine_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine (text as landed) and UTC day: volume, quarantine share, defect rate and vibration.

    Rows with an unparsable time form the null day. Both sides are reduced to
    one row per (machine, day) before they are joined.
    """
    day = F.to_date(F.col(P.INSPECTION_TIME))
    flagged = common.validated_inspections(spark, data_dir)
    volume = flagged.groupBy(P.MACHINE, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.count_if(F.col("quarantined")).alias("n_quarantined"),
        F.avg(F.when(~F.col("quarantined"), F.col("vibration_mm_s"))).alias("avg_vibration"),
    )
    labelled = events.delayed_label_join_first(spark, data_dir).groupBy(P.MACHINE, day.alias("day")).agg(
        F.count(P.LABEL).alias("n_labelled"),
        F.count_if(F.col(P.LABEL) == 1).alias("n_defective"),
    )
    joined = volume.join(labelled, [volume[P.MACHINE].eqNullSafe(labelled[P.MACHINE]), volume["day"].eqNullSafe(labelled["day"])], "left")
    return joined.select(
        volume[P.MACHINE],
        volume["day"],
        "n_inspections",
        (F.col("n_quarantined") / F.col("n_inspections")).alias("quarantine_share"),
        F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"),
        F.when(F.col("n_labelled") > 0, F.col("n_defective") / F.col("n_labelled")).alias("defect_rate"),
        "avg_vibration",
    )


# Expected-result SQL (DuckDB) for the tests: the same counts stated directly.
DEFECT_RATE_BY_LOT_SQL = (
    "SELECT supplier_id, material_batch_id, count(*) AS n_inspections, count(is_defective) AS n_labelled, "
    "count(*) FILTER (WHERE is_defective = 1) AS n_defective, CASE WHEN count(is_defective) > 0 THEN "
    "count(*) FILTER (WHERE is_defective = 1) / count(is_defective) END AS defect_rate, min(timestamp) AS first_inspection, "
    f"max(timestamp) AS last_inspection FROM ({events.DELAYED_LABEL_JOIN_FIRST_SQL}) GROUP BY ALL"
)
MACHINE_HEALTH_DAILY_SQL = (
    "SELECT v.machine_id, v.day, v.n_inspections, v.n_quarantined / v.n_inspections AS quarantine_share, "
    "coalesce(l.n_labelled, 0) AS n_labelled, CASE WHEN l.n_labelled > 0 THEN l.n_defective / l.n_labelled END AS defect_rate, "
    "v.avg_vibration FROM (SELECT machine_id, CAST(timestamp AS DATE) AS day, count(*) AS n_inspections, "
    "count_if(quarantined) AS n_quarantined, avg(CASE WHEN NOT quarantined THEN vibration_mm_s END) AS avg_vibration "
    f"FROM ({common.VALIDATED_INSPECTIONS_SQL}) GROUP BY ALL) v LEFT JOIN (SELECT machine_id, CAST(timestamp AS DATE) AS day, "
    "count(is_defective) AS n_labelled, count(*) FILTER (WHERE is_defective = 1) AS n_defective "
    f"FROM ({events.DELAYED_LABEL_JOIN_FIRST_SQL}) GROUP BY ALL) l "
    "ON v.machine_id IS NOT DISTINCT FROM l.machine_id AND v.day IS NOT DISTINCT FROM l.day"
)
