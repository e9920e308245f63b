import datetime as dt

from pyspark.sql import functions as F

from sieveline.operators import joins
from sieveline.plans import common, datasets, events, features

from sqlcheck import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def _labels(spark, rows):
    return spark.createDataFrame(rows, "unit_id string, is_defective long, label_available_date timestamp")


def test_interval_join_edges(spark):
    insp = spark.createDataFrame(
        [("A", T0), ("B", T0), ("C", T0), ("D", T0), ("E", T0), ("E", T0)], "unit_id string, timestamp timestamp"
    )
    lbl = _labels(
        spark,
        [
            ("A", 1, T0 + dt.timedelta(days=2)),
            ("B", 0, T0 + dt.timedelta(days=35)),
            ("C", 1, T0),
            ("D", 1, T0 + dt.timedelta(days=35, microseconds=1)),
            ("E", 0, T0 + dt.timedelta(days=1)),
            ("E", 1, T0 + dt.timedelta(days=3)),
            ("Z", 1, T0 + dt.timedelta(days=1)),
        ],
    )
    out = joins.interval_left_join(insp, lbl, "unit_id", "timestamp", "label_available_date", ("is_defective", "label_available_date"), 35)
    got = sorted((r["unit_id"], r["is_defective"]) for r in out.collect())
    # Same instant and beyond 35 days miss; exactly 35 days matches; repeated rows multiply.
    assert got == sorted([("A", 1), ("B", 0), ("C", None), ("D", None), ("E", 0), ("E", 1), ("E", 0), ("E", 1)])


def test_first_label_keeps_row_count_and_breaks_ties_by_larger_label(spark):
    insp = spark.createDataFrame([("E", T0), ("E", T0), ("F", T0)], "unit_id string, timestamp timestamp")
    lbl = _labels(
        spark,
        [
            ("E", 0, T0 + dt.timedelta(days=3)),
            ("E", 0, T0 + dt.timedelta(days=1)),
            ("E", 1, T0 + dt.timedelta(days=1)),
        ],
    )
    out = joins.interval_left_join_first(
        insp, lbl, "unit_id", "timestamp", "label_available_date", ("is_defective", "label_available_date"), 35,
        order=[F.col("label_available_date").asc(), F.col("is_defective").desc()],
    )
    got = sorted((r["unit_id"], r["is_defective"]) for r in out.collect())
    assert got == [("E", 1), ("E", 1), ("F", None)]


def test_asof_golden_case_never_fills_from_older_rows(spark):
    feats = spark.createDataFrame(
        [("M", T0 + dt.timedelta(seconds=10), 1.5), ("M", T0 + dt.timedelta(seconds=20), None)],
        "k string, ft timestamp, x double",
    )
    spine = spark.createDataFrame([("M", T0 + dt.timedelta(seconds=s)) for s in (5, 10, 15, 20, 25)], "k string, t timestamp")
    out = joins.asof_join(spine, feats.withColumnRenamed("ft", "t"), "k", "t", "t", ("x",)).orderBy("t").collect()
    assert [r["x"] for r in out] == [None, 1.5, 1.5, None, None]


def test_point_in_time_tasks_follow_the_rows(spark, monkeypatch):
    spine = spark.createDataFrame([("M", T0 + dt.timedelta(hours=h)) for h in range(300)], "machine_id string, timestamp timestamp")
    table = spark.createDataFrame([], features.FEATURE_SCHEMA)
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    tasks = common.tasks_for(spine)
    assert tasks >= 30
    assert datasets.point_in_time_rows(spine, table).rdd.getNumPartitions() == tasks


def test_asof_carries_rows_across_buckets_and_keys(spark):
    feats = spark.createDataFrame(
        [("M", T0, 1.0), ("M", T0 + dt.timedelta(days=3, hours=5), 2.0), ("N", T0 + dt.timedelta(days=1), 9.0)],
        "k string, t timestamp, x double",
    )
    spine = spark.createDataFrame(
        [
            ("M", T0 - dt.timedelta(seconds=1)),
            ("M", T0 + dt.timedelta(days=2)),
            ("M", T0 + dt.timedelta(days=3, hours=4)),
            ("M", T0 + dt.timedelta(days=3, hours=6)),
            ("N", T0 + dt.timedelta(days=10)),
            ("Q", T0 + dt.timedelta(days=10)),
        ],
        "k string, t timestamp",
    )
    out = joins.asof_join(spine, feats, "k", "t", "t", ("x",), bucket_seconds=86_400)
    got = sorted((r["k"], r["t"], r["x"]) for r in out.collect())
    assert [g[2] for g in got] == [None, 1.0, 1.0, 2.0, 9.0, None]
    assert out.count() == spine.count()


def test_joined_events_and_variants_match_expected_sql(spark, sf_small, duck):
    assert_same_rows(events.joined_events(spark, sf_small).drop("arrived_at"), duck, events.SILVER_EVENTS_JOIN_SQL)
    assert_same_rows(
        events.delayed_label_join_first(spark, sf_small).drop("arrived_at"), duck, events.DELAYED_LABEL_JOIN_FIRST_SQL
    )
    assert_same_rows(events.gold_defect_spine(spark, sf_small), duck, events.GOLD_DEFECT_SPINE_SQL)


def test_label_delay_profile(spark, sf_small, duck):
    df = events.label_delay_profile(spark, sf_small)
    assert_same_rows(df.where("delay_days IS NOT NULL"), duck, events.LABEL_DELAY_PROFILE_SQL + " HAVING delay_days IS NOT NULL")
    unmatched = df.where("delay_days IS NULL").first()
    assert unmatched["n_matched"] == 0
    expected = duck.sql(f"SELECT n_pairs FROM ({events.LABEL_DELAY_PROFILE_SQL}) WHERE delay_days IS NULL").fetchall()
    assert unmatched["n_pairs"] == (expected[0][0] if expected else 0)


def test_first_join_row_count_law(spark, sf_small):
    from sieveline.plans import common

    assert events.delayed_label_join_first(spark, sf_small).count() == common.clean_inspections(spark, sf_small).count()


def test_lot_and_machine_reports(spark, sf_small, duck):
    from sieveline.plans import reports

    lots = reports.defect_rate_by_lot(spark, sf_small)
    assert_same_rows(lots.drop("defect_rate_low", "defect_rate_high"), duck, reports.DEFECT_RATE_BY_LOT_SQL)
    bad = lots.where("defect_rate IS NOT NULL AND NOT (defect_rate_low <= defect_rate AND defect_rate <= defect_rate_high)")
    assert bad.count() == 0
    assert_same_rows(reports.machine_health_daily(spark, sf_small), duck, reports.MACHINE_HEALTH_DAILY_SQL)
