from __future__ import annotations

import datetime as dt

from sqlcheck import assert_same_rows

from sieveline import presets as P
from sieveline.plans import common, control, repair


def test_control_chart_equals_its_sql(spark, sf_small, duck):
    assert_same_rows(control.spc_control_chart(spark, sf_small), duck, control.SPC_CONTROL_CHART_SQL)


def test_a_run_of_eight_ignores_the_years_that_set_the_limits(spark):
    limits = spark.createDataFrame([("m", "r", 10.0, 2.0)], "machine_id string, reading string, center double, sigma double")
    means = [11.0] * 9 + [10.0, 9.0, 17.0]
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("m", "r", start + dt.timedelta(hours=2 * i), 4, x) for i, x in enumerate(means)]
    groups = spark.createDataFrame(rows, "machine_id string, reading string, hour timestamp, n_units long, mean_value double")
    found = [(r["mean_value"], r["z"], r["beyond_limits"], r["run_of_eight"]) for r in control.judge_subgroups(groups, limits).orderBy("hour").collect()]
    assert found == [(11.0, 1.0, False, True), (11.0, 1.0, False, True), (17.0, 7.0, True, False)]


def test_a_reading_that_never_varied_has_no_chart(spark):
    groups = spark.createDataFrame([("m", "r", 3, 5.0, 0.0), ("m", "s", 3, 5.0, 4.0)], "machine_id string, reading string, n_units long, mean_value double, squares double")
    assert [tuple(r) for r in control.control_limits(groups).collect()] == [("m", "s", 5.0, 2.0**0.5)]


def test_replay_equals_its_sql_and_adds_nothing_twice(spark, sf_small, duck):
    for _ in range(2):
        replayed = repair.quarantine_replay(spark, sf_small)
        assert_same_rows(replayed, duck, repair.QUARANTINE_REPLAY_SQL)
    assert replayed.where("recovered").count() > 0


def _land(spark, sf_small, folder, units: list[tuple]) -> None:
    """Land a valid inspection under each of the made-up serials, with the given machine, shift and temperature."""
    good = common.inspections(spark, sf_small).join(common.clean_inspections(spark, sf_small).limit(1).select("unit_id"), "unit_id").limit(1).first().asDict()
    rows = [good | {"unit_id": u, "machine_id": m, "shift": s, "temperature_celsius": t} for u, m, s, t in units]
    spark.createDataFrame([tuple(r[c] for c in P.INSPECTION_COLUMNS) for r in rows], P.RAW_INSPECTION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
