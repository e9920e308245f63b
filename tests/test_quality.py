import math
import os

from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.functions.rules import Rule
from sieveline.operators import quality
from sieveline.plans import common
from sieveline.plans import quality as quality_jobs

from sqlcheck import assert_same_rows


def test_range_rule_bounds_nan_and_null(spark):
    rule = Rule("valid_voltage", "v", "range", low=3.0, high=3.6)
    values = [3.0, 3.6, 2.9999, 3.6001, float("nan"), None, 3.3]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(rule.predicate()).collect()]
    assert got == [True, True, False, False, False, False, True]


def test_domain_like_and_null_rules(spark):
    df = spark.createDataFrame(
        [("morning", "MCH_001"), ("Morning", "MCHX1"), ("night ", "mch_001"), (None, None), ("", "MCH-001")],
        "shift string, machine_id string",
    )
    shift = Rule("valid_shift", "shift", "domain", values=P.SHIFTS)
    machine = Rule("valid_machine_format", "machine_id", "like", pattern=P.MACHINE_PATTERN)
    got = [(r[0], r[1]) for r in df.select(shift.predicate(), machine.predicate()).collect()]
    # "_" in the LIKE pattern matches any character, so MCHX1 and MCH-001 pass.
    assert got == [(True, True), (False, True), (False, False), (False, False), (False, True)]


def test_null_user_rule_counts_as_failure(spark):
    rule = Rule("custom", "x", "sql", expr="x > 1")
    df = spark.createDataFrame([(2,), (None,), (0,)], "x int")
    flagged = quality.flag_quarantine(df, [rule])
    assert [r[0] for r in flagged.select("quarantined").collect()] == [False, True, True]


def test_clean_and_quarantine_partition_the_input(spark, sf_small):
    flagged = common.validated_inspections(spark, sf_small)
    total = flagged.count()
    clean = quality.clean_rows(flagged).count()
    bad = quality.quarantine_rows(flagged).count()
    assert clean + bad == total
    assert flagged.where(F.col("quarantined").isNull()).count() == 0


def test_validation_matches_expected_sql(spark, sf_small, duck):
    assert_same_rows(
        common.validated_inspections(spark, sf_small).drop("arrived_at"),
        duck,
        common.VALIDATED_INSPECTIONS_SQL,
    )
    assert_same_rows(common.validated_labels(spark, sf_small).drop("arrived_at"), duck, common.VALIDATED_LABELS_SQL)


def test_expectation_metrics(spark, sf_small, duck):
    df = quality_jobs.expectation_metrics(spark, sf_small)
    assert df.count() == 23
    assert_same_rows(df, duck, quality_jobs.EXPECTATION_METRICS_SQL)


def test_silver_validation_writes_both_tables(spark, sf_small):
    out = quality_jobs.silver_inspections_validate(spark, sf_small)
    raw = common.inspections(spark, sf_small).count()
    assert out.count() == raw
    assert out.columns[-1] == "quarantined"


def test_quarantine_rate_daily(spark, sf_small, duck):
    assert_same_rows(quality_jobs.quarantine_rate_daily(spark, sf_small), duck, quality_jobs.QUARANTINE_RATE_DAILY_SQL)
    shares = [r[0] for r in quality_jobs.quarantine_rate_daily(spark, sf_small).select("quarantine_share").collect()]
    assert all(0.0 <= s <= 1.0 and not math.isnan(s) for s in shares)


def test_validation_adds_newly_landed_files_once(spark, sf_small, tmp_path):
    feed = spark.read.parquet(os.path.join(sf_small, "defect_labels.parquet")).limit(200).collect()
    landed = str(tmp_path / "defect_labels.parquet")
    schema = spark.read.parquet(os.path.join(sf_small, "defect_labels.parquet")).schema
    for rows, total in ((feed[:120], 120), ([], 120), (feed[120:], 200)):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)
        validated = quality_jobs.silver_labels_validate(spark, str(tmp_path))
        assert validated.count() == total
    expected = quality.validate(spark.read.parquet(landed), common.LABEL_RULES, (P.LABEL_TIME,)).select(*validated.columns)
    assert validated.exceptAll(expected).isEmpty() and expected.exceptAll(validated).isEmpty()


def test_reading_a_feed_keeps_its_rules_compiled_unless_a_limit_is_named(spark, sf_small):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    common.inspections(spark, sf_small)
    assert spark.conf.get(limit) == "8000"
    spark.conf.set(limit, "9000")
    common.labels(spark, sf_small)
    assert spark.conf.get(limit) == "9000"
    spark.conf.unset(limit)
