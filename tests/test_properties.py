"""Property-based checks of the laws the time-aware operators promise."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sieveline.operators import joins, splits
from sieveline.operators.rolling import HOUR_MS, RollingAggregate, rolling_aggregates
from sieveline.plans import datasets

T0 = dt.datetime(2024, 3, 1, 20, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(min_value=0, max_value=30 * 3_600_000),
        st.one_of(st.none(), st.floats(min_value=0, max_value=10, allow_nan=False)),
    ),
    min_size=1,
    max_size=25,
)

AGGS = (
    RollingAggregate("n", "count", "v", HOUR_MS),
    RollingAggregate("mx", "max", "v", 8 * HOUR_MS),
    RollingAggregate("avg", "avg", "v", 24 * HOUR_MS),
)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(k, T0 + dt.timedelta(milliseconds=ms), ms, v) for k, ms, v in rows], "k string, t timestamp, ms long, v double"
    )


def _features(spark, rows):
    out = rolling_aggregates(_frame(spark, rows), "k", "t", AGGS, keep=("ms",), collapse=False)
    return sorted((r["k"], r["ms"], r["n"], r["mx"], r["avg"]) for r in out.collect())


@SETTINGS
@given(past=events, future=events)
def test_later_rows_never_change_earlier_features(spark, past, future):
    cutoff = max(ms for _, ms, _ in past)
    later = [(k, cutoff + 1 + ms, v) for k, ms, v in future]
    before = _features(spark, past)
    after = [r for r in _features(spark, past + later) if r[1] <= cutoff]
    assert sorted(set(before)) == sorted(set(after))


@SETTINGS
@given(spine=events, feats=events)
def test_asof_keeps_rows_and_picks_latest_at_or_before(spark, spine, feats):
    unique_feats = {}
    for k, ms, v in feats:
        unique_feats[(k, ms)] = v
    feat_rows = [(k, T0 + dt.timedelta(milliseconds=ms), float(ms)) for (k, ms) in unique_feats]
    feat_df = spark.createDataFrame(feat_rows, "k string, t timestamp, f double")
    spine_df = spark.createDataFrame([(k, T0 + dt.timedelta(milliseconds=ms), ms) for k, ms, _ in spine], "k string, t timestamp, ms long")
    out = joins.asof_join(spine_df, feat_df, "k", "t", "t", ("f",), bucket_seconds=6 * 3600).collect()
    assert len(out) == len(spine)
    for r in out:
        candidates = [ms for (k, ms) in unique_feats if k == r["k"] and ms <= r["ms"]]
        assert r["f"] == (float(max(candidates)) if candidates else None)


@SETTINGS
@given(days=st.lists(st.integers(min_value=-400, max_value=2000), min_size=1, max_size=30), hours=st.integers(0, 23))
def test_fixed_splits_are_disjoint_and_leave_no_gap(spark, days, hours):
    start = dt.datetime(2019, 12, 31)
    times = [start + dt.timedelta(days=d, hours=hours) for d in days]
    df = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    got = {r[0]: r[1] for r in splits.assign_splits(df, "timestamp", datasets.FIXED_BOUNDS).collect()}
    for t in times:
        if t < start:
            assert t not in got
        elif t < dt.datetime(2023, 1, 1):
            assert got[t] == "train"
        elif t < dt.datetime(2024, 1, 1):
            assert got[t] == "validation"
        else:
            assert got[t] == "test"
