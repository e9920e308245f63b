import datetime as dt

import pytest
from pyspark.sql import functions as F

from sieveline.operators import joins
from sieveline.operators.rolling import trailing_outcomes
from sieveline.plans import alerts, datasets
from sqlcheck import assert_same_rows

T0 = dt.datetime(2024, 1, 31, 23, 59, 59, 999999)


def test_trailing_outcomes_match_brute_force_at_the_frame_edges(spark):
    day, instant = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    times = [T0, T0, T0 + instant, T0 + 2 * day, T0 + 3 * day - instant, T0 + 3 * day, T0 + 3 * day + instant, T0 + 9 * day, None]
    rows = [(k, t, i % 2) for i, t in enumerate(times) for k in "ab"[: 1 + i % 2]]
    found = trailing_outcomes(spark.createDataFrame(rows, "k string, t timestamp, y int"), "k", "t", F.col("y") == 1, 3)
    expected = set()
    for k, t, _ in rows:
        if t is not None:
            own = [y for j, u, y in rows if j == k and u is not None and t - 3 * day < u <= t]
            expected.add((k, t, len(own), sum(own)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_lookups_with_different_keys_do_not_affect_each_other(spark):
    spine = spark.createDataFrame([("m1", "a", T0), ("m2", "b", T0), ("m2", "b", T0)], "m string, l string, t timestamp")
    before, after = T0 - dt.timedelta(days=40), T0 + dt.timedelta(seconds=1)
    by_m = spark.createDataFrame([("m1", before, 1), ("m1", T0, None), ("m2", after, 3)], "m string, t timestamp, x int")
    by_l = spark.createDataFrame([("b", before, 5)], "l string, u timestamp, y int")
    lookups = [joins.FeatureLookup(by_m, "m", "t", ("x",)), joins.FeatureLookup(by_l, "l", "u", ("y",))]
    rows = joins.lookup_features(spine, lookups, "t").select("m", "x", "y").collect()
    assert sorted(map(tuple, rows)) == [("m1", None, None), ("m2", None, 5), ("m2", None, 5)]
    assert joins.lookup_features(spine, [], "t").columns == spine.columns
    with pytest.raises(ValueError):
        joins.lookup_features(spine, [lookups[0], lookups[0]], "t")


def test_training_set_with_line_feedback(spark, sf_small, duck):
    shifts = spark.createDataFrame([("night", dt.datetime(2000, 1, 1), 12)], "shift string, since timestamp, hours int")
    more = [joins.FeatureLookup(shifts, "shift", "since", ("hours",))]
    rows = datasets.training_set_multi_lookup(spark, sf_small, more)
    assert rows.where("(shift = 'night') != (hours is not null)").count() == 0
    assert_same_rows(rows.drop("hours"), duck, datasets.TRAINING_SET_MULTI_LOOKUP_SQL)


def test_alerts_match_sql_and_higher_thresholds_never_add_one(spark, sf_small, duck):
    found = alerts.retraining_alerts(spark, sf_small)
    assert_same_rows(found, duck, alerts.RETRAINING_ALERTS_SQL)
    higher = alerts.raise_alerts(found.drop("alert").withColumn("threshold", F.col("threshold") + 0.1))
    more = higher.where("alert").select("signal", "subject", "month").exceptAll(found.where("alert").select("signal", "subject", "month"))
    assert more.count() == 0 and found.where("alert").count() > higher.where("alert").count() > 0


def test_lost_performance_is_measured_from_the_first_month_with_positives(spark):
    rows = [(1, dt.date(2024, m, 1), v) for m, v in ((1, None), (2, 0.75), (3, 0.5), (4, None))]
    lost = alerts.performance_loss(spark.createDataFrame(rows, "model_version long, month date, auc_pr double"))
    assert [r["loss"] for r in lost.orderBy("month").collect()] == [None, 0.0, 0.25, None]
    signals = spark.createDataFrame([(None, 0.1), (0.1, 0.1), (0.2, 0.1)], "value double, threshold double")
    assert [r["alert"] for r in alerts.raise_alerts(signals).collect()] == [False, False, True]
