"""Values of monitoring and training reports, against SQL or a recomputation from the rows behind them."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import splits
from sieveline.plans import evaluation, monitoring
from sieveline.plans import training as jobs
from sqlcheck import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
        (evaluation.delayed_performance, evaluation.DELAYED_PERFORMANCE_SQL),
        (monitoring.distribution_drift, monitoring.DISTRIBUTION_DRIFT_SQL),
        (monitoring.prediction_drift, monitoring.PREDICTION_DRIFT_SQL),
    ],
)
def test_monitoring_reports_match_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark, sf_small), duck, sql)


def test_assembled_and_scaled_slots_come_from_the_rows(spark, sf_small):
    train = splits.mode_union(jobs.split_rows(spark, sf_small), "train").toPandas().sort_values(["unit_id", "timestamp"])
    fill = {r["column_name"]: r["fill_value"] for r in jobs.impute_median(spark, sf_small).collect()}
    names = {r["feature_name"]: r["slot"] for r in jobs.feature_names(spark, sf_small).collect()}
    vectors = jobs.assemble_features(spark, sf_small).where("split = 'train'").orderBy("unit_id", "timestamp")
    matrix = np.array([r[0] for r in vectors.select(vector_to_array("features")).collect()])
    std = {r["feature_name"]: r["std"] for r in jobs.standard_scale(spark, sf_small).collect()}
    for column in ("vibration_mm_s", "cycle_time_s", "avg_vibration_1h"):
        expected = train[column].fillna(fill[column]).to_numpy()
        assert np.sort(matrix[:, names[f"{column}_imp"]]) == pytest.approx(np.sort(expected))
        assert std[f"{column}_imp"] == pytest.approx(expected.std(ddof=1))
    shifts = [matrix[:, slot].sum() for name, slot in names.items() if name.startswith("shift_")]
    assert sorted(shifts) == sorted([0, *train["shift"].value_counts()])


def test_examples_are_the_first_validation_rows_with_the_models_scores(spark, sf_small):
    found = jobs.example_rows(spark, sf_small).collect()
    scored = jobs.score_rows(spark, sf_small).where("split = 'validation'").orderBy("unit_id", "timestamp").limit(5)
    columns = ("unit_id", "timestamp", P.LABEL, "prediction")
    expected = scored.collect()
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(tuple(r[c] for c in columns) for r in expected)
    assert sorted(r["prob_defective"] for r in found) == pytest.approx(sorted(r["prob_defective"] for r in expected), abs=1e-9)
    assert scored.where(F.col("prob_defective").isNull()).count() == 0
