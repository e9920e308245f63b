import math

import pytest
from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.operators import metrics, snapshots, training
from sieveline.operators.training import LogisticParams
from sieveline.plans import datasets, selection
from sieveline.plans import training as jobs
from sqlcheck import assert_same_rows


def test_bag_difference_counts_copies_and_matches_null_and_nan(spark):
    schema = "k string, x double"
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, math.nan), ("b", None), ("A", 1.0)], schema)
    new = spark.createDataFrame([("a", 1.0), (None, math.nan), (None, math.nan), ("b", None), ("c", 0.0)], schema)
    rows = {(r["k"], repr(r["x"])): tuple(r)[2:] for r in snapshots.bag_difference(old, new, ["k", "x"]).collect()}
    assert rows == {("a", "1.0"): (1, 1, 0), (None, "nan"): (1, 0, 1), ("b", "None"): (1, 0, 0), ("A", "1.0"): (0, 1, 0), ("c", "0.0"): (0, 0, 1)}


def test_a_fingerprint_tells_rows_apart_as_grouping_does(spark):
    same = [[(0.0, "a", None), (-0.0, "a", None)], [(math.nan, None, "a"), (float("nan"), None, "a")]]
    apart = [(0.0, None, "a"), (None, "a", None), (None, None, "a"), (0.0, "a", "a"), (0.0, "aa", None), (None, None, None)]
    rows = [(str(i), *r) for i, r in enumerate([*same[0], *same[1], *apart])]
    df = spark.createDataFrame(rows, "i string, x double, k string, l string")
    found = {int(r["i"]): tuple(r["f"]) for r in df.select("i", snapshots.row_fingerprint(["x", "k", "l"]).alias("f")).collect()}
    assert found[0] == found[1] and found[2] == found[3]
    assert len(set(found.values())) == len(rows) - 2


def test_only_fingerprints_of_two_versions_are_shuffled(spark, sf_small):
    plan = datasets.training_version_diff(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and P.UNIT in line.split("functions=")[0]]


def test_versions_by_arrival_are_built_once_and_compared(spark, sf_small, duck):
    diff = datasets.training_version_diff(spark, sf_small)
    assert_same_rows(diff, duck, datasets.TRAINING_VERSION_DIFF_SQL)
    root = datasets.versions_by_arrival(spark, sf_small)
    created = snapshots.manifest(spark, root).select("version", "created_at").collect()
    sizes = [snapshots.read_version(spark, root, v).count() for v in (0, 1)]
    kept, removed, added = diff.agg(F.sum("n_kept"), F.sum("n_removed"), F.sum("n_added")).first()
    assert [kept + removed, kept + added] == sizes
    same = datasets.training_version_diff(spark, sf_small, old=1, new=1).agg(F.sum("n_kept"), F.sum("n_removed") + F.sum("n_added")).first()
    assert tuple(same) == (sizes[1], 0)
    assert snapshots.manifest(spark, root).select("version", "created_at").collect() == created and len(created) == 2


def test_the_newest_version_is_trained_and_measured_on_its_own_windows(spark, sf_small):
    params = LogisticParams(0.1, 0.0, 5)
    row = selection.latest_version_training(spark, sf_small, params=params).first()
    root = datasets.versions_by_arrival(spark, sf_small)
    split_df = datasets.rolling_splits(spark, root, 1)
    counts = {r["split"]: r["count"] for r in split_df.groupBy("split").count().collect()}
    assert (row["dataset_version"], row["validation_end"]) == (1, snapshots.manifest_row(spark, root, 0)["max_date"])
    assert (row["n_train"], row["n_validation"], row["n_test"]) == (counts["train"], counts["validation"], counts["test"])
    # The saved model gives the reported figures again.
    model = training.PipelineModel.load(f"{root}/models/{jobs.fit_name('train', params, 1)}")
    scored = training.score(model, split_df.where("split = 'test'"), jobs.roles_for(split_df), row["threshold"])
    auc = metrics.auc(metrics.score_points(scored, ["split"], "prob_defective", P.LABEL), ["split"]).first()
    assert (row["test_auc_pr"], row["test_auc_roc"]) == pytest.approx((auc["auc_pr"], auc["auc_roc"]))
    with pytest.raises(ValueError):
        selection.latest_version_training(spark, sf_small, version=9)
