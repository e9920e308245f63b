"""Shared inputs of the jobs: validated feeds, joined events and workspace folders."""

from __future__ import annotations

import hashlib
import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from sieveline import presets as P
from sieveline.functions.rules import rules_by_tag
from sieveline.operators import quality
from sieveline.session import compile_long_rows, job_folder, use_utc
from sieveline.sources.tables import read_table

INSPECTION_RULES = rules_by_tag(P.RULES, P.INSPECTION_TAG)
LABEL_RULES = rules_by_tag(P.RULES, P.LABEL_TAG)


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for one job run over one input folder.

    Outputs of different input folders never share a path.
    """
    tag = os.path.basename(os.path.normpath(data_dir)) + "-" + hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return job_folder(spark, tag, *parts)


def run_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """An unused folder for one run's table, so a later run never replaces rows that a result still reads."""
    return workspace(spark, data_dir, *parts, f"run={uuid.uuid4().hex}")


# Rows of the feeds that one task sorts at once: a few hundred MB with the columns and copies that the time-aware operators add.
ROWS_PER_TASK = 150_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks share the rows of a written table, so that none needs more memory when the table grows."""
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_PER_TASK))


def inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    compile_long_rows(spark)
    return read_table(spark, data_dir, "inspections").select(*P.INSPECTION_COLUMNS)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    compile_long_rows(spark)
    return read_table(spark, data_dir, "defect_labels").select(*[f.name for f in P.RAW_LABEL_SCHEMA.fields])


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "score_log").select(*[f.name for f in P.SCORE_LOG_SCHEMA.fields])


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "model_versions")


def flag_inspections(df: DataFrame) -> DataFrame:
    return quality.validate(df, INSPECTION_RULES, time_columns=(P.INSPECTION_TIME,))


def flag_labels(df: DataFrame) -> DataFrame:
    return quality.validate(df, LABEL_RULES, time_columns=(P.LABEL_TIME,))


def validated_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inspection row, time parsed, with the quarantine flag."""
    return flag_inspections(inspections(spark, data_dir))


def validated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row, time parsed, with the quarantine flag."""
    return flag_labels(labels(spark, data_dir))


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_rows(validated_inspections(spark, data_dir))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_rows(validated_labels(spark, data_dir))


# Expected-result SQL (DuckDB dialect) stating the same results over the raw tables,
# used by the tests as an independent check of the Spark plans.
TIME_PATTERN_SQL = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?(Z|([+-])(\d{2}):(\d{2}))?$"


def parsed_time_sql(column: str) -> str:
    """DuckDB expression parsing ``column`` with the strict event-time rules."""

    def part(pattern: str, i: int) -> str:
        return f"regexp_extract({column}, '{pattern}', {i})"

    def num(pattern: str, i: int) -> str:
        return f"coalesce(try_cast(nullif({part(pattern, i)}, '') AS int), 0)"

    date = r"^(\d{4})-(\d{2})-(\d{2})"
    clock = r"^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2}):(\d{2})"
    frac = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,6})"
    zone = r"([+-])(\d{2}):(\d{2})$"
    return (
        f"CASE WHEN regexp_matches({column}, '{TIME_PATTERN_SQL}') "
        f"AND {num(clock, 1)} <= 23 AND {num(clock, 2)} <= 59 AND {num(clock, 3)} <= 59 "
        f"AND {num(zone, 2)} <= 23 AND {num(zone, 3)} <= 59 THEN "
        f"try_strptime({part(date, 1)} || '-' || {part(date, 2)} || '-' || {part(date, 3)} || ' ' || "
        f"lpad({num(clock, 1)}::varchar, 2, '0') || ':' || lpad({num(clock, 2)}::varchar, 2, '0') || ':' || "
        f"lpad({num(clock, 3)}::varchar, 2, '0') || '.' || rpad(coalesce(nullif({part(frac, 1)}, ''), '0'), 6, '0'), "
        f"'%Y-%m-%d %H:%M:%S.%f') - to_minutes("
        f"(CASE WHEN {part(zone, 1)} = '-' THEN -1 ELSE 1 END) * ({num(zone, 2)} * 60 + {num(zone, 3)})) END"
    )


def _range_rule_sql(column: str, lo: float, hi: float) -> str:
    return f"({column} IS NOT NULL AND NOT isnan({column}) AND {column} BETWEEN {lo} AND {hi})"


def _quoted(values: tuple) -> str:
    return ", ".join(f"'{v}'" for v in values)


def inspection_rules_sql() -> dict[str, str]:
    rules = {
        "valid_unit_id": "unit_id IS NOT NULL",
        "valid_timestamp": "timestamp IS NOT NULL",
        "valid_machine_id": "machine_id IS NOT NULL",
        "valid_material_batch_id": "material_batch_id IS NOT NULL",
    }
    for column, name, lo, hi in P.RULED_READINGS:
        rules[name] = _range_rule_sql(column, lo, hi)
    rules["valid_shift"] = f"coalesce(shift IN ({_quoted(P.SHIFTS)}), false)"
    rules["valid_supplier_id"] = f"coalesce(supplier_id IN ({_quoted(P.SUPPLIERS)}), false)"
    rules["valid_line_id"] = f"coalesce(line_id IN ({_quoted(P.LINES)}), false)"
    rules["valid_machine_format"] = f"coalesce(machine_id LIKE '{P.MACHINE_PATTERN}', false)"
    return rules


def label_rules_sql() -> dict[str, str]:
    return {
        "valid_lbl_unit_id": "unit_id IS NOT NULL",
        "valid_defect_flag": "coalesce(is_defective IN (0, 1), false)",
        "valid_lbl_date": "label_available_date IS NOT NULL",
    }


_INSP_COLS = ", ".join(
    parsed_time_sql("timestamp") + " AS timestamp" if c == "timestamp" else c for c in P.INSPECTION_COLUMNS
)
_LBL_COLS = (
    "unit_id, is_defective, " + parsed_time_sql("label_available_date") + " AS label_available_date, source_file, arrived_at"
)

VALIDATED_INSPECTIONS_SQL = (
    f"SELECT *, NOT ({' AND '.join(inspection_rules_sql().values())}) AS quarantined "
    f"FROM (SELECT {_INSP_COLS} FROM inspections)"
)
VALIDATED_LABELS_SQL = (
    f"SELECT *, NOT ({' AND '.join(label_rules_sql().values())}) AS quarantined "
    f"FROM (SELECT {_LBL_COLS} FROM defect_labels)"
)
CLEAN_INSPECTIONS_SQL = f"SELECT * EXCLUDE (quarantined) FROM ({VALIDATED_INSPECTIONS_SQL}) WHERE NOT quarantined"
CLEAN_LABELS_SQL = f"SELECT * EXCLUDE (quarantined) FROM ({VALIDATED_LABELS_SQL}) WHERE NOT quarantined"
JOINED_EVENTS_SQL = (
    f"SELECT i.*, l.is_defective, l.label_available_date FROM ({CLEAN_INSPECTIONS_SQL}) i "
    f"LEFT JOIN ({CLEAN_LABELS_SQL}) l ON i.unit_id = l.unit_id "
    f"AND l.label_available_date > i.timestamp "
    f"AND l.label_available_date <= i.timestamp + INTERVAL {P.JOIN_HORIZON_DAYS} DAY"
)
