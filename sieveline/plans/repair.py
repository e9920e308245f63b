"""Repair of quarantined inspections: misspelt names are corrected and the rows judged again.

A checkpointed stream reads each quarantined row once. Its repaired form goes to a
table partitioned by ``recovered``, beside the names as they landed. The validated
table itself is never rewritten: rows that recovered reach later stages through
``clean_flow``, which reads both tables.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieveline import presets as P
from sieveline.functions.rules import all_pass
from sieveline.operators import quality as checks
from sieveline.plans import common, quality
from sieveline.streaming import ingest, validate

UPPER_CASE = ("machine_id", "line_id", "supplier_id")
LOWER_CASE = ("shift",)
LANDED = "landed"  # the names before repair
RECOVERED = "recovered"

PARSED = T.StructType([T.StructField(f.name, T.TimestampType()) if f.name == P.INSPECTION_TIME else f for f in P.RAW_INSPECTION_SCHEMA])
REPLAYED = T.StructType(
    [*PARSED.fields, T.StructField(LANDED, T.StructType([PARSED[c] for c in (*UPPER_CASE, *LOWER_CASE)])), T.StructField(RECOVERED, T.BooleanType())]
)


def repaired_name(name: str, upper: bool) -> Column:
    """The name without outer spaces, with ``_`` for ``-`` and its ASCII letters in one case."""
    letters = (ascii_lowercase, ascii_uppercase) if upper else (ascii_uppercase, ascii_lowercase)
    return F.translate(F.translate(F.trim(F.col(name)), "-", "_"), *letters)


def repair_names(rows: DataFrame) -> DataFrame:
    """Correct the spelling of machine, line, supplier and shift; the names as landed are kept in ``landed``."""
    kept = F.struct(*UPPER_CASE, *LOWER_CASE).alias(LANDED)
    names = {c: repaired_name(c, upper=True) for c in UPPER_CASE} | {c: repaired_name(c, upper=False) for c in LOWER_CASE}
    return rows.select("*", kept).withColumns(names)


def _stream(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFileAge", ingest.MAX_FILE_AGE).parquet(path)


def replay_quarantine(spark: SparkSession, validated: str, replayed: str, checkpoint: str) -> DataFrame:
    """Repair and judge the rows quarantined in ``validated`` since the last call; returns every row replayed so far."""
    held = checks.quarantine_rows(_stream(spark, validate.silver_schema(PARSED), validated))
    judged = repair_names(held).withColumn(RECOVERED, all_pass(common.INSPECTION_RULES))
    ingest.append_to_table(judged.select(*REPLAYED.names), replayed, checkpoint, partition_by=(RECOVERED,))
    return spark.read.schema(REPLAYED).parquet(replayed)


def still_quarantined(replayed: DataFrame) -> DataFrame:
    """Replayed rows that a rule still rejects, with their names as they landed."""
    return replayed.where(~F.col(RECOVERED)).withColumns({c: F.col(f"{LANDED}.{c}") for c in (*UPPER_CASE, *LOWER_CASE)}).drop(LANDED, RECOVERED)


def clean_flow(spark: SparkSession, validated: str, replayed: str) -> DataFrame:
    """A stream of clean rows for later stages: those that passed at once, and those that recovered, each once."""
    passed = checks.clean_rows(_stream(spark, validate.silver_schema(PARSED), validated))
    recovered = _stream(spark, REPLAYED, replayed).where(RECOVERED)
    return passed.union(recovered.select(*passed.columns))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined inspection after repair, and whether it recovered; only newly quarantined rows are processed."""
    quality.silver_inspections_validate(spark, data_dir)
    folder = quality.feed_folder(spark, data_dir, "inspections")
    replayed = replay_quarantine(spark, *[os.path.join(folder, name) for name in ("validated", "replayed", "replay_checkpoint")])
    return replayed.select(*P.INSPECTION_COLUMNS, RECOVERED)


# Expected-result SQL (DuckDB) for the tests.
def _repaired_sql(column: str, letters: str, instead: str) -> str:
    return f"translate(replace(trim({column}, ' '), '-', '_'), '{letters}', '{instead}') AS {column}"


_NAMES_SQL = [_repaired_sql(c, ascii_lowercase, ascii_uppercase) for c in UPPER_CASE] + [_repaired_sql(c, ascii_uppercase, ascii_lowercase) for c in LOWER_CASE]
QUARANTINE_REPLAY_SQL = (
    f"SELECT *, ({' AND '.join(common.inspection_rules_sql().values())}) AS recovered FROM ("
    f"SELECT * EXCLUDE (quarantined) REPLACE ({', '.join(_NAMES_SQL)}) FROM ({common.VALIDATED_INSPECTIONS_SQL}) WHERE quarantined)"
)
