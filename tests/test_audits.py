import datetime as dt

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows

from sieveline.plans import audits, evaluation


@pytest.mark.parametrize(
    "job, sql",
    [
        (audits.shift_defect_report, audits.SHIFT_DEFECT_REPORT_SQL),
        (audits.score_coverage, audits.SCORE_COVERAGE_SQL),
        (audits.landed_file_audit, audits.LANDED_FILE_AUDIT_SQL),
        (audits.quarantine_root_cause, audits.QUARANTINE_ROOT_CAUSE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_audit_equals_its_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark, sf_small), duck, sql)


def test_the_first_delivery_of_a_record_is_no_repeat(spark):
    at = dt.datetime(2024, 1, 1)
    # Deliveries made up for the test: file b repeats a's record, and holds one of its own twice.
    rows = [("u", float("nan"), "b", at + dt.timedelta(days=3)), ("u", float("nan"), "a", at), (None, 1.0, "b", at), (None, 1.0, "b", at)]
    landed = spark.createDataFrame(rows, "unit_id string, x double, source_file string, arrived_at timestamp")
    parsed = landed.withColumn("time", F.lit(at)).withColumn("quarantined", F.col("unit_id").isNull())
    found = {r["source_file"]: tuple(r)[2:] for r in audits.audit_files(landed, parsed, "feed", "time", "1 day").collect()}
    assert found == {"a": (1, 0, 0, 0), "b": (3, 2, 2, 1)}


def test_promotions_compare_shared_units_only(spark):
    # Unit, version, score and label.
    first = [("a", 1, 0.2, 1), ("b", 1, 0.9, 0), ("only1", 1, 0.99, 0)]
    scores = [*first, ("a", 2, 0.9, 1), ("b", 2, 0.1, 0), ("a", 3, 0.5, 1)]
    outcomes = spark.createDataFrame(scores, "unit_id string, model_version long, prob_defective double, is_defective long")
    versions = spark.createDataFrame([(2, "champion")], "model_version long, status string")
    found = {tuple(r)[:2]: r for r in audits.audit_promotions(outcomes, versions).collect()}
    assert set(found) == {(1, 2), (1, 3), (2, 3)}
    won = found[1, 2]
    # The only positive ranks second of two for version 1: precision 0 at recall 0, then 1/2 at recall 1.
    assert (won["n_units"], won["incumbent_auc_pr"], won["contender_auc_pr"]) == (2, 0.25, 1.0)
    assert won["promote"] and won["contender_status"] == "champion"
    tie = found[1, 3]
    assert tie["n_units"] == 1 and tie["gain"] == 0 and not tie["promote"] and tie["contender_status"] is None
    assert not any(r["promote"] for r in audits.audit_promotions(outcomes, versions, 0.75).collect())
    decided = evaluation.compare_versions(outcomes, 1, 2).first()
    assert (decided["promote"], decided["delta"], decided["n_units"]) == (True, won["gain"], 2)
