import datetime as dt

import pytest

from sieveline.operators import snapshots, splits
from sieveline.plans import datasets

from sqlcheck import assert_same_rows


def test_add_months_clamps_to_month_end():
    assert splits.add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert splits.add_months(dt.date(2024, 6, 30), -12) == dt.date(2023, 6, 30)
    assert splits.SplitBounds.rolling(dt.date(2024, 6, 30)).train_start == dt.date(2020, 6, 30)


def test_split_days_are_whole_and_disjoint(spark):
    t = [dt.datetime(2022, 12, 31, 10), dt.datetime(2023, 1, 1), dt.datetime(2019, 12, 30, 23), dt.datetime(2024, 1, 1)]
    df = spark.createDataFrame([(x,) for x in t], "timestamp timestamp")
    got = {r[0]: r[1] for r in splits.assign_splits(df, "timestamp", datasets.FIXED_BOUNDS).collect()}
    assert got == {t[0]: "train", t[1]: "validation", t[3]: "test"}


def test_class_weights_example_and_modes(spark):
    df = spark.createDataFrame([(1 if i == 0 else 0, "train") for i in range(10)], "is_defective long, split string")
    weights = sorted({r[0] for r in splits.with_class_weights(df, "is_defective").select("class_weight").collect()})
    assert weights == pytest.approx([5 / 9, 5.0])
    # Without positives the negatives still get n / (2 n_neg); only the empty class would get 1.0.
    only_neg = splits.with_class_weights(df.where("is_defective = 0"), "is_defective")
    assert {r[0] for r in only_neg.select("class_weight").collect()} == {0.5}
    with pytest.raises(ValueError):
        splits.mode_union(df, "everything")
    with pytest.raises(ValueError):
        splits.require_nonempty(df)


def test_snapshots_are_versioned_and_immutable(spark, tmp_path):
    root = str(tmp_path / "ds")
    a = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 5))], "x long, timestamp timestamp")
    b = spark.createDataFrame([(2, dt.datetime(2024, 2, 1)), (3, dt.datetime(2024, 3, 1))], "x long, timestamp timestamp")
    assert snapshots.publish(spark, root, a, "timestamp", 1, {"label_column": "x"}) == 0
    assert snapshots.publish(spark, root, b, "timestamp", 1, {"label_column": "x"}) == 1
    assert [r.x for r in snapshots.read_version(spark, root, 0).collect()] == [1]
    assert snapshots.read_version(spark, root).count() == 2
    second = snapshots.manifest_row(spark, root, 1)
    assert second["previous_max_date"] == dt.date(2024, 1, 1) and second["row_count"] == 2
    with pytest.raises(ValueError):
        snapshots.read_version(spark, root, 7)


def test_merge_latest_laws(spark):
    cols = "machine_id string, timestamp timestamp, v double"
    t = dt.datetime(2024, 1, 1)
    early = spark.createDataFrame([("A", t, 1.0), ("B", t, 2.0)], cols)
    late = spark.createDataFrame([("A", t + dt.timedelta(hours=1), 3.0), ("B", t, 9.0), ("C", t, 4.0)], cols)
    merged = snapshots.merge_latest(snapshots.merge_latest(None, early, "machine_id", "timestamp"), late, "machine_id", "timestamp")
    full = snapshots.merge_latest(None, early.unionByName(late), "machine_id", "timestamp")
    assert {r.machine_id: r.v for r in merged.collect()} == {"A": 3.0, "B": 2.0, "C": 4.0}
    twice = snapshots.merge_latest(merged, late, "machine_id", "timestamp")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    assert {r.machine_id for r in full.collect()} == {"A", "B", "C"}


@pytest.mark.parametrize(
    "name",
    [
        "null_profile",
        "row_count_reconciliation",
        "class_balance",
        "training_dataset_build",
        "temporal_split_fixed",
        "split_summary",
        "class_weights",
        "split_class_balance",
    ],
)
def test_dataset_queries_match_expected_sql(spark, sf_small, duck, name):
    df = getattr(datasets, name)(spark, sf_small)
    assert_same_rows(df, duck, getattr(datasets, f"{name.upper()}_SQL"))


def test_manifest_and_pinned_read(spark, sf_small):
    manifest = datasets.snapshot_manifest(spark, sf_small).orderBy("version").collect()
    assert manifest[0]["version"] == 0 and manifest[0]["previous_max_date"] is None
    assert manifest[0]["feature_count"] == 32
    first = datasets.training_dataset_version_read(spark, sf_small, 0)
    assert first.count() == manifest[0]["row_count"]
    assert len(first.columns) == 36


def test_retraining_uses_newest_version_with_new_rows(spark, tmp_path):
    root = str(tmp_path / "ds")
    first = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "x long, timestamp timestamp")
    newer = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 5, 1))], "x long, timestamp timestamp")
    snapshots.publish(spark, root, first, "timestamp", 1, {})
    snapshots.publish(spark, root, first, "timestamp", 1, {})
    assert datasets.newest_version_with_new_rows(spark, root) == 0
    snapshots.publish(spark, root, newer, "timestamp", 1, {})
    snapshots.publish(spark, root, newer, "timestamp", 1, {})
    assert datasets.newest_version_with_new_rows(spark, root) == 2
