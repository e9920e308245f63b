"""Audits that trace bad data, scoring gaps and promotion decisions to their source.

Each report reduces the feeds to counts per group before it combines them, so the
joined tables are as small as the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import joins, metrics, quality
from sieveline.plans import common, etl, evaluation, events

LANDING_COLUMNS = ("source_file", "arrived_at")
PAIR = ("incumbent_version", "contender_version")
MIN_GAIN = 0.0001


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def _merged(tables: Sequence[DataFrame], keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Tables of counts per group as one; a count that a table lacks is zero, null keys are equal."""
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.unionByName(table, allowMissingColumns=True)
    return stacked.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def shift_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine share and labelled defect rate per UTC week (its Monday), line and shift, text as landed."""
    keys = ("week", "line_id", "shift")
    week = F.trunc(F.to_date(P.INSPECTION_TIME), "week").alias("week")
    landed = common.validated_inspections(spark, data_dir).groupBy(week, "line_id", "shift").agg(
        F.count("*").alias("n_rows"), F.count_if(quality.QUARANTINED).alias("n_quarantined")
    )
    labelled = events.delayed_label_join_first(spark, data_dir).groupBy(week, "line_id", "shift").agg(
        F.count(P.LABEL).alias("n_labelled"), F.count_if(F.col(P.LABEL) == 1).alias("n_defective")
    )
    merged = _merged([landed, labelled], keys, ("n_rows", "n_quarantined", "n_labelled", "n_defective"))
    return merged.select(
        *keys,
        "n_rows",
        "n_quarantined",
        _share("n_quarantined", "n_rows").alias("quarantine_share"),
        "n_labelled",
        "n_defective",
        _share("n_defective", "n_labelled").alias("defect_rate"),
    )


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units inspected while a model version was deployed, and how many of them have its score and a label.

    Versions are matched by the months of their deployment, then by its exact times.
    """
    inspected = common.validated_inspections(spark, data_dir).where(F.col(P.UNIT).isNotNull() & F.col(P.INSPECTION_TIME).isNotNull())
    known = joins.interval_left_join(
        inspected.select(P.UNIT, P.INSPECTION_TIME),
        common.clean_labels(spark, data_dir),
        key=P.UNIT,
        left_time=P.INSPECTION_TIME,
        right_time=P.LABEL_TIME,
        right_columns=P.LABEL_COLUMNS,
        horizon_days=P.JOIN_HORIZON_DAYS,
    ).withColumn("month", F.to_date(F.trunc(P.INSPECTION_TIME, "month")))
    months = F.sequence(F.to_date(F.trunc("deployed_from", "month")), F.to_date(F.trunc("deployed_until", "month")), F.expr("interval 1 month"))
    deployed = common.model_versions(spark, data_dir).where("deployed_from < deployed_until")
    deployed = deployed.select("model_version", "deployed_from", "deployed_until", F.explode(months).alias("month"))
    in_service = (F.col(P.INSPECTION_TIME) >= F.col("deployed_from")) & (F.col(P.INSPECTION_TIME) < F.col("deployed_until"))
    units = known.join(deployed, "month").where(in_service).groupBy("model_version", "month", P.UNIT).agg(
        F.max(F.col(P.LABEL_TIME).isNotNull()).alias("labelled")
    )
    scored = common.score_log(spark, data_dir).where("prob_defective is not null").select("model_version", P.UNIT).distinct()
    flagged = units.join(scored.withColumn("scored", F.lit(True)), ["model_version", P.UNIT], "left")
    counts = flagged.groupBy("model_version", "month").agg(
        F.count("*").alias("n_units"),
        F.count_if("scored").alias("n_scored"),
        F.count_if("labelled").alias("n_labelled"),
        F.count_if(F.col("scored") & F.col("labelled")).alias("n_covered"),
    )
    return counts.withColumn("coverage", _share("n_covered", "n_units"))


def audit_files(landed: DataFrame, parsed: DataFrame, feed: str, time: str, lateness: str) -> DataFrame:
    """Per landed file: rows, quarantined rows, repeats of records delivered before, and late rows.

    ``landed`` holds the rows as they came, ``parsed`` the same rows validated. The
    copy of a record that arrived first is its original, all others are repeats. A row
    is late when it arrives more than ``lateness`` after its time, so a stream may drop it.
    """
    late = F.col("arrived_at") > F.col(time) + F.expr(f"interval {lateness}")
    rows = parsed.groupBy("source_file").agg(
        F.count("*").alias("n_rows"), F.count_if(quality.QUARANTINED).alias("n_quarantined"), F.count_if(late).alias("n_late")
    )
    record = [c for c in landed.columns if c not in LANDING_COLUMNS]
    first = landed.groupBy(*record).agg(F.min(F.struct("arrived_at", "source_file")).alias("first"))
    originals = first.groupBy(F.col("first.source_file").alias("source_file")).agg(F.count("*").alias("n_originals"))
    merged = _merged([rows, originals], ["source_file"], ("n_rows", "n_quarantined", "n_late", "n_originals"))
    repeats = (F.col("n_rows") - F.col("n_originals")).alias("n_repeats")
    return merged.select(F.lit(feed).alias("feed"), "source_file", "n_rows", "n_quarantined", repeats, "n_late")


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received, quarantined, delivered before and late, for every landed file of both feeds."""
    inspections, labels = common.inspections(spark, data_dir), common.labels(spark, data_dir)
    return audit_files(
        inspections, common.flag_inspections(inspections), "inspections", P.INSPECTION_TIME, etl.INSPECTION_LATENESS
    ).unionByName(audit_files(labels, common.flag_labels(labels), "labels", P.LABEL_TIME, etl.LABEL_LATENESS))


def quarantine_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rule fails for which machine or supplier, how often alone, and how much more often than overall.

    Rows are first counted per machine, supplier and combination of rule results,
    so only these counts are unfolded into one row per rule.
    """
    rules = common.INSPECTION_RULES
    parsed = quality.parse_times(common.inspections(spark, data_dir), (P.INSPECTION_TIME,))
    results = quality.with_rule_results(parsed, rules).groupBy("machine_id", "supplier_id", quality.RULE_RESULTS).agg(F.count("*").alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in ("machine_id", "supplier_id")])
    outcomes = F.array(*[F.struct(F.lit(r.name).alias("rule"), (~F.col(quality.RULE_RESULTS)[i]).alias("failed")) for i, r in enumerate(rules)])
    alone = F.size(F.filter(quality.RULE_RESULTS, lambda passed: ~passed)) == 1
    unfolded = results.select("n", alone.alias("alone"), F.explode(values).alias("v"), outcomes.alias("outcomes"))
    unfolded = unfolded.select("n", "alone", "v.*", F.explode("outcomes").alias("o")).select("n", "alone", "dimension", "value", "o.*")
    counts = unfolded.groupBy("dimension", "value", "rule").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") & F.col("alone"), F.col("n")).otherwise(0)).alias("n_only"),
    )
    overall = counts.groupBy("dimension", "rule").agg((F.sum("n_failed") / F.sum("n_rows")).alias("overall"))
    # One row per dimension and rule.
    compared = counts.where("n_failed > 0").join(F.broadcast(overall), ["dimension", "rule"])
    share = F.col("n_failed") / F.col("n_rows")
    return compared.select(
        "dimension", "value", "rule", "n_rows", "n_failed", "n_only", share.alias("failure_share"), (share / F.col("overall")).alias("lift")
    )


def audit_promotions(outcomes: DataFrame, versions: DataFrame, min_gain: float = 0.0) -> DataFrame:
    """Compare every two model versions on the units that both scored.

    ``outcomes`` holds labelled scores. The later version would have been promoted
    if its AUC-PR is higher by more than ``min_gain``. A unit's rows are repeated
    once for each other version that scored it, never for other rows.
    """
    version, other = F.col("model_version"), F.col("other")
    by_unit = outcomes.groupBy(P.UNIT).agg(F.collect_set("model_version").alias("versions")).where(F.size("versions") > 1)
    pair = [F.least(version, other).alias(PAIR[0]), F.greatest(version, other).alias(PAIR[1])]
    rows = outcomes.join(by_unit, P.UNIT).withColumn("other", F.explode("versions")).where(version != other)
    rows = rows.select(*pair, "model_version", evaluation.SCORE, P.LABEL)
    groups = (*PAIR, "model_version")
    scores = metrics.auc(metrics.score_points(rows, groups, evaluation.SCORE, P.LABEL), groups)
    units = by_unit.select(F.explode("versions").alias("model_version"), "versions").withColumn("other", F.explode("versions"))
    units = units.where(version < other).groupBy(*pair).agg(F.count("*").alias("n_units"))
    sides = scores.groupBy(*PAIR).agg(
        F.max(F.when(version == F.col(PAIR[0]), F.col("auc_pr"))).alias("incumbent_auc_pr"),
        F.max(F.when(version == F.col(PAIR[1]), F.col("auc_pr"))).alias("contender_auc_pr"),
    )
    gain = F.col("contender_auc_pr") - F.col("incumbent_auc_pr")
    status = versions.select(F.col("model_version").alias(PAIR[1]), F.col("status").alias("contender_status"))
    return units.join(sides, list(PAIR), "left").join(status, PAIR[1], "left").select(
        *PAIR,
        "n_units",
        "incumbent_auc_pr",
        "contender_auc_pr",
        gain.alias("gain"),
        F.coalesce(gain > min_gain, F.lit(False)).alias("promote"),
        "contender_status",
    )


def promotion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would each later model version have replaced each earlier one, on the units both scored?"""
    return audit_promotions(evaluation.scored_outcomes(spark, data_dir), common.model_versions(spark, data_dir), MIN_GAIN)


# Expected-result SQL (DuckDB) for the tests: the same results stated directly.
_WEEKLY = "CAST(date_trunc('week', timestamp) AS DATE) AS week, line_id, shift"
SHIFT_DEFECT_REPORT_SQL = (
    "SELECT v.*, n_quarantined / n_rows AS quarantine_share, coalesce(l.n_labelled, 0) AS n_labelled, coalesce(l.n_defective, 0) AS n_defective, "
    "CASE WHEN l.n_labelled > 0 THEN l.n_defective / l.n_labelled END AS defect_rate FROM "
    f"(SELECT {_WEEKLY}, count(*) AS n_rows, count_if(quarantined) AS n_quarantined FROM ({common.VALIDATED_INSPECTIONS_SQL}) GROUP BY ALL) v "
    f"LEFT JOIN (SELECT {_WEEKLY}, count(is_defective) AS n_labelled, count_if(is_defective = 1) AS n_defective "
    f"FROM ({events.DELAYED_LABEL_JOIN_FIRST_SQL}) GROUP BY ALL) l ON v.week IS NOT DISTINCT FROM l.week "
    "AND v.line_id IS NOT DISTINCT FROM l.line_id AND v.shift IS NOT DISTINCT FROM l.shift"
)
SCORE_COVERAGE_SQL = (
    "WITH units AS (SELECT m.model_version, CAST(date_trunc('month', i.timestamp) AS DATE) AS month, i.unit_id, "
    f"bool_or(l.unit_id IS NOT NULL) AS labelled FROM ({common.VALIDATED_INSPECTIONS_SQL}) i "
    "JOIN model_versions m ON i.timestamp >= m.deployed_from AND i.timestamp < m.deployed_until "
    f"LEFT JOIN ({common.CLEAN_LABELS_SQL}) l ON l.unit_id = i.unit_id AND l.label_available_date > i.timestamp "
    f"AND l.label_available_date <= i.timestamp + INTERVAL {P.JOIN_HORIZON_DAYS} DAY WHERE i.unit_id IS NOT NULL GROUP BY ALL), "
    "scored AS (SELECT DISTINCT model_version, unit_id, true AS scored FROM score_log WHERE prob_defective IS NOT NULL) "
    "SELECT model_version, month, count(*) AS n_units, count(scored) AS n_scored, count_if(labelled) AS n_labelled, "
    "count_if(labelled AND scored) AS n_covered, count_if(labelled AND scored) / count(*) AS coverage "
    "FROM units LEFT JOIN scored USING (model_version, unit_id) GROUP BY ALL"
)


def _file_audit_sql(feed: str, table: str, validated: str, record: Sequence[str], time: str, lateness: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, v.*, r.n_repeats FROM (SELECT source_file, count(*) AS n_rows, count_if(quarantined) AS n_quarantined, "
        f"count_if(coalesce(arrived_at > {time} + INTERVAL '{lateness}', false)) AS n_late FROM ({validated}) GROUP BY ALL) v JOIN "
        "(SELECT source_file, count_if(copy > 1) AS n_repeats FROM (SELECT source_file, row_number() OVER "
        f"(PARTITION BY {', '.join(record)} ORDER BY arrived_at, source_file) AS copy FROM {table}) GROUP BY ALL) r USING (source_file)"
    )


LANDED_FILE_AUDIT_SQL = " UNION ALL ".join(
    [
        _file_audit_sql("inspections", "inspections", common.VALIDATED_INSPECTIONS_SQL, P.INSPECTION_COLUMNS[:-2], "timestamp", etl.INSPECTION_LATENESS),
        _file_audit_sql("labels", "defect_labels", common.VALIDATED_LABELS_SQL, ("unit_id", *P.LABEL_COLUMNS), "label_available_date", etl.LABEL_LATENESS),
    ]
)
_CHECKS = common.inspection_rules_sql()
QUARANTINE_ROOT_CAUSE_SQL = (
    f"WITH c AS (SELECT machine_id, supplier_id, {', '.join(f'NOT ({check}) AS {name}' for name, check in _CHECKS.items())} "
    f"FROM ({common.VALIDATED_INSPECTIONS_SQL})), f AS (SELECT *, {' + '.join(f'{name}::int' for name in _CHECKS)} AS failures FROM c) "
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, '{name}' AS rule, count(*) AS n_rows, count_if({name}) AS n_failed, "
        f"count_if({name} AND failures = 1) AS n_only, n_failed / n_rows AS failure_share, "
        f"failure_share / (SELECT count_if({name}) / count(*) FROM f) AS lift FROM f GROUP BY {d} HAVING count_if({name}) > 0"
        for d in ("machine_id", "supplier_id")
        for name in _CHECKS
    )
)
