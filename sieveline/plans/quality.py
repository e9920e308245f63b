"""Silver validation jobs and data-quality reports over the landed feeds.

The validation jobs append the rows landed since their last run to one table,
partitioned by the quarantine flag: the ``quarantined=false`` folder is the clean
table and the ``quarantined=true`` folder the quarantine table, so both outputs
come from a single scan. Per-rule counts of the added rows are saved beside the table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieveline import presets as P
from sieveline.functions.rules import Rule
from sieveline.operators import quality
from sieveline.plans import common
from sieveline.session import use_utc
from sieveline.sources.tables import table_path
from sieveline.streaming import ingest, validate


def feed_folder(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Where a feed's validated table, rule counts and checkpoints lie."""
    return common.workspace(spark, data_dir, "silver", feed)


def _validate_landed(
    spark: SparkSession, data_dir: str, table: str, feed: str, raw: T.StructType, rules: Sequence[Rule], time_column: str
) -> DataFrame:
    """Validate the files of ``table`` not seen yet; return every row validated so far with its flag."""
    use_utc(spark)
    folder = feed_folder(spark, data_dir, feed)
    sink = os.path.join(folder, "validated")
    source = ingest.file_or_folder(table_path(data_dir, table))
    validate.validate_stream(spark, source, raw, rules, (time_column,), sink, os.path.join(folder, "checkpoint"))
    parsed = [T.StructField(f.name, T.TimestampType()) if f.name == time_column else f for f in raw]
    schema = validate.silver_schema(T.StructType(parsed))
    validate.count_rules(spark, sink, schema, rules, feed, os.path.join(folder, "rule_counts"), os.path.join(folder, "rule_counts_checkpoint"))
    return spark.read.schema(schema).parquet(sink)


def silver_inspections_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inspection row with its parsed time and quarantine flag; newly landed files are added on each run."""
    return _validate_landed(
        spark, data_dir, "inspections", "inspections", P.RAW_INSPECTION_SCHEMA, common.INSPECTION_RULES, P.INSPECTION_TIME
    )


def silver_labels_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row with its parsed time and quarantine flag; newly landed files are added on each run."""
    return _validate_landed(spark, data_dir, "defect_labels", "labels", P.RAW_LABEL_SCHEMA, common.LABEL_RULES, P.LABEL_TIME)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed counts for each of the 23 rules, per feed; rows are only counted."""
    insp = quality.parse_times(common.inspections(spark, data_dir), (P.INSPECTION_TIME,))
    lbl = quality.parse_times(common.labels(spark, data_dir), (P.LABEL_TIME,))
    return quality.rule_counts(insp, common.INSPECTION_RULES, "inspections").unionByName(
        quality.rule_counts(lbl, common.LABEL_RULES, "labels")
    )


def quarantine_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine share of inspections per UTC day and production line, text kept as given."""
    flagged = common.validated_inspections(spark, data_dir)
    return quality.rate_by_group(
        flagged,
        {"day": F.to_date(F.col(P.INSPECTION_TIME)), "line_id": F.col("line_id")},
    )


# Expected-result SQL (DuckDB) for the tests: the same results stated directly.
SILVER_INSPECTIONS_VALIDATE_SQL = common.VALIDATED_INSPECTIONS_SQL
SILVER_LABELS_VALIDATE_SQL = common.VALIDATED_LABELS_SQL


def _rule_counts_sql(feed: str, rules: dict[str, str], source: str) -> str:
    checks = ", ".join(f"({expr}) AS {name}" for name, expr in rules.items())
    parts = [
        f"SELECT '{feed}' AS feed, '{name}' AS rule, count_if({name}) AS passed, count_if(NOT {name}) AS failed FROM c"
        for name in rules
    ]
    return f"(WITH c AS (SELECT {checks} FROM ({source})) " + " UNION ALL ".join(parts) + ")"


EXPECTATION_METRICS_SQL = (
    "SELECT * FROM "
    + _rule_counts_sql(
        "inspections", common.inspection_rules_sql(), common.VALIDATED_INSPECTIONS_SQL
    )
    + " UNION ALL SELECT * FROM "
    + _rule_counts_sql("labels", common.label_rules_sql(), common.VALIDATED_LABELS_SQL)
)

QUARANTINE_RATE_DAILY_SQL = (
    "SELECT CAST(timestamp AS DATE) AS day, line_id, count(*) AS n_rows, count_if(quarantined) AS n_quarantined, "
    f"count_if(quarantined) / count(*) AS quarantine_share FROM ({common.VALIDATED_INSPECTIONS_SQL}) GROUP BY ALL"
)
