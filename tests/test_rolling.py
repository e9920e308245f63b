import datetime as dt
import math
import random

import pyarrow as pa
import pytest

from sieveline.operators import rolling
from sieveline.operators.rolling import HOUR_MS, RollingAggregate, rolling_aggregates
from sieveline.plans import common, events, features

from sqlcheck import assert_same_rows

BASE = dt.datetime(2024, 1, 1, 23, 30)


def _at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


AGGS = (
    RollingAggregate("n", "count", "v", HOUR_MS),
    RollingAggregate("avg", "avg", "v", HOUR_MS),
    RollingAggregate("mx", "max", "v", HOUR_MS),
    RollingAggregate("sd", "stddev_samp", "v", HOUR_MS),
)


def test_golden_one_hour_frame(spark):
    # Offsets and values of the documented boundary case; the base time sits
    # just before midnight so frames also cross a day bucket.
    rows = [(0, 2.0), (1_800_000, 4.0), (1_800_000, 6.0), (3_600_000, 8.0), (3_600_001, 10.0), (36_000_000, 12.0)]
    df = spark.createDataFrame([("M", _at(o), v) for o, v in rows], "k string, t timestamp, v double")
    out = rolling_aggregates(df, "k", "t", AGGS, keep=("v",)).orderBy("t", "v").collect()
    got = [(r["n"], r["avg"], r["sd"]) for r in out]
    assert got == [
        (0, None, None),
        (1, 2.0, None),
        (1, 2.0, None),
        (3, 4.0, 2.0),
        (3, 6.0, 2.0),
        (0, None, None),
    ]


def _brute(rows, frame_ms):
    out = []
    for key, ms, _ in rows:
        vals = [v for k2, m2, v in rows if k2 == key and ms - frame_ms <= m2 <= ms - 1]
        present = [v for v in vals if v is not None]
        n = len(present)
        avg = sum(present) / n if n else None
        mx = max(present) if n else None
        if n >= 2:
            mean = sum(present) / n
            sd = math.sqrt(sum((v - mean) ** 2 for v in present) / (n - 1))
        else:
            sd = None
        out.append((key, ms, n, avg, mx, sd))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_with_ties_nulls_and_day_edges(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(300):
        key = rnd.choice(["A", "B", "C"])
        ms = rnd.randrange(0, 3 * 24 * HOUR_MS, 7_777)
        if rnd.random() < 0.1 and rows:
            ms = rows[-1][1]
        value = None if rnd.random() < 0.1 else round(rnd.uniform(0, 10), 3)
        rows.append((key, ms, value))
    df = spark.createDataFrame([(k, _at(m), m, v) for k, m, v in rows], "k string, t timestamp, ms long, v double")
    aggs = (
        RollingAggregate("n", "count", "v", 8 * HOUR_MS),
        RollingAggregate("avg", "avg", "v", 8 * HOUR_MS),
        RollingAggregate("mx", "max", "v", 8 * HOUR_MS),
        RollingAggregate("sd", "stddev_samp", "v", 8 * HOUR_MS),
    )
    got = sorted(
        (r["k"], r["ms"], r["n"], r["avg"], r["mx"], r["sd"])
        for r in rolling_aggregates(df, "k", "t", aggs, keep=("ms",)).collect()
    )
    want = sorted(_brute(rows, 8 * HOUR_MS))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        for a, b in zip(g[3:], w[3:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_nan_propagates_to_avg_max_and_stddev(spark):
    df = spark.createDataFrame(
        [("M", _at(0), 1.0), ("M", _at(1000), float("nan")), ("M", _at(2000), 3.0), ("M", _at(5000), 4.0)],
        "k string, t timestamp, v double",
    )
    last = rolling_aggregates(df, "k", "t", AGGS).orderBy("t").collect()[-1]
    assert last["n"] == 3
    assert math.isnan(last["avg"]) and math.isnan(last["mx"]) and math.isnan(last["sd"])


def test_collapse_keeps_one_row_per_key(spark):
    df = spark.createDataFrame(
        [("M", _at(0), 1.0), ("M", _at(0), 1.0), ("M", _at(10), 2.0)], "k string, t timestamp, v double"
    )
    assert rolling_aggregates(df, "k", "t", AGGS, collapse=True).count() == 2


def test_frame_must_divide_the_bucket(spark):
    df = spark.createDataFrame([("M", _at(0), 1.0)], "k string, t timestamp, v double")
    with pytest.raises(ValueError):
        rolling_aggregates(df, "k", "t", (RollingAggregate("n", "count", "v", 7 * HOUR_MS),))


def test_feature_tasks_follow_the_rows(spark, monkeypatch):
    schema = "machine_id string, timestamp timestamp, unit_id string, vibration_mm_s double, tool_wear_pct double, temperature_celsius double, cycle_time_s double"
    rows = spark.createDataFrame([("M", _at(o * 60_000), "U", 1.0, 1.0, 1.0, 1.0) for o in range(300)], schema)
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    tasks = common.tasks_for(rows)
    assert tasks >= 30
    for collapse in (False, True):
        assert features.machine_features(rows, collapse).rdd.getNumPartitions() == tasks


def test_rows_without_a_time_are_kept_once(spark):
    df = spark.createDataFrame([("M", None, 1.0), ("M", _at(0), 1.0), (None, _at(0), 2.0), (None, _at(10), 3.0)], "k string, t timestamp, v double")
    out = rolling_aggregates(df, "k", "t", AGGS, keep=("v",), partitions=3).orderBy("v").collect()
    assert [(r["k"], r["t"] is None, r["v"]) for r in out if r["v"] > 1] == [(None, False, 2.0), (None, False, 3.0)]
    assert len(out) == 4 and out[-1]["avg"] == 2.0


def test_results_do_not_depend_on_the_order_of_arrival(spark):
    instant = [("M", _at(0), v) for v in (0.1, 0.2, 0.3)]
    found = set()
    for rows in (instant, instant[::-1], instant[1:] + instant[:1]):
        df = spark.createDataFrame([*rows, ("M", _at(1000), 9.0)], "k string, t timestamp, v double").coalesce(1)
        found.add(tuple(rolling_aggregates(df, "k", "t", AGGS, keep=("v",)).where("v = 9").first()))
    assert len(found) == 1


def test_groups_larger_than_a_batch_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(rolling, "ROWS_AT_ONCE", 10)
    rows = [pa.record_batch({"__group": pa.array(g, pa.int64())}) for g in ([1] * 8, [1] * 8, [1] * 8 + [2], [3] * 12, [4])]
    assert [sorted(set(t["__group"].to_pylist())) for t in rolling._whole_groups(iter(rows))] == [[1, 2], [3, 4]]


def test_machine_features_match_brute_force_sql(spark, sf_small, duck):
    assert_same_rows(features.gold_machine_aggregations(spark, sf_small), duck, features.MACHINE_FEATURES_SQL)


def test_feature_key_audit(spark, sf_small, duck):
    audit = features.feature_key_audit(spark, sf_small)
    assert_same_rows(audit, duck, features.FEATURE_KEY_AUDIT_SQL)
    row = audit.first()
    assert row["n_null_keys"] == 0 and row["n_conflicting_keys"] == 0
    assert row["n_rows"] == events.joined_events(spark, sf_small).count()


def test_online_refresh_is_latest_row_and_idempotent(spark, sf_small, duck):
    first = features.online_feature_refresh(spark, sf_small)
    assert_same_rows(first, duck, features.ONLINE_FEATURE_REFRESH_SQL)
    again = features.online_feature_refresh(spark, sf_small)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
