import math

import pytest
from pyspark.sql import functions as F

from sieveline.operators import drift
from sieveline.plans import reports


def test_psi_against_hand_computation(spark):
    # Ten rows all in bin 0 at baseline, ten rows all in bin 1 in the current period.
    base = spark.createDataFrame([("f", 0, 10)], "feature string, bin int, n long")
    cur = spark.createDataFrame([("f", "2024-01", 1, 10)], "feature string, period string, bin int, n long")
    row = drift.psi(cur, ["feature"], "period", base, 10).first()
    high, low = 10.5 / 15, 0.5 / 15
    assert row["n_rows"] == 10
    assert row["psi"] == pytest.approx(2 * (high - low) * math.log(high / low))


def test_psi_is_zero_for_the_same_distribution(spark):
    counts = [("f", b, n) for b, n in enumerate([3, 0, 7, 1, 0, 0, 2, 0, 0, 5])]
    base = spark.createDataFrame(counts, "feature string, bin int, n long")
    cur = spark.createDataFrame([(f, "p", b, n) for f, b, n in counts], "feature string, period string, bin int, n long")
    assert drift.psi(cur, ["feature"], "period", base, 10).first()["psi"] == pytest.approx(0.0, abs=1e-12)


def test_bin_edges_are_left_closed_or_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.9999,), (1.0,)], "x double")
    left = [r[0] for r in df.select(drift.bin_by_edges(F.col("x"), [0.5, 1.0])).collect()]
    right = [r[0] for r in df.select(drift.bin_by_edges(F.col("x"), [0.5, 1.0], left_closed=False)).collect()]
    assert left == [0, 1, 1, 2] and right == [0, 0, 1, 1]


def test_wilson_interval_known_values(spark):
    df = spark.createDataFrame([(0, 10), (10, 10), (5, 10), (0, 0)], "k long, n long")
    low, high = reports.wilson_bounds(F.col("k"), F.col("n"))
    rows = df.select(low.alias("lo"), high.alias("hi")).collect()
    assert rows[0]["lo"] == 0.0 and rows[0]["hi"] == pytest.approx(0.2775, abs=1e-4)
    assert rows[1]["hi"] == 1.0 and rows[1]["lo"] == pytest.approx(0.7225, abs=1e-4)
    assert rows[2]["lo"] == pytest.approx(0.2366, abs=1e-4) and rows[2]["hi"] == pytest.approx(0.7634, abs=1e-4)
    assert rows[3]["lo"] is None and rows[3]["hi"] is None
