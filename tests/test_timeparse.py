import datetime as dt

import pytest

from sieveline.functions.timeparse import parse_event_time

UTC = dt.timezone.utc

CASES = [
    ("2024-03-05T10:20:30.123Z", dt.datetime(2024, 3, 5, 10, 20, 30, 123000)),
    ("2024-03-05 10:20:30.123", dt.datetime(2024, 3, 5, 10, 20, 30, 123000)),
    ("2024-03-05T10:20:30.123456Z", dt.datetime(2024, 3, 5, 10, 20, 30, 123456)),
    ("2024-03-05T10:20:30.5+05:30", dt.datetime(2024, 3, 5, 4, 50, 30, 500000)),
    ("2024-03-05T10:20:30-05:00", dt.datetime(2024, 3, 5, 15, 20, 30)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-02-29T23:59:59.999999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("2023-02-29", None),
    ("2024-02-30T10:00:00Z", None),
    ("2024-01-01T24:00:00Z", None),
    ("2024-01-01T10:00:60Z", None),
    ("2024-01-01T10:00:00.1234567Z", None),
    ("2024-01-01T10:00Z", None),
    ("05/03/2024 10:20:30", None),
    ("1709634030000", None),
    ("N/A", None),
    ("2024-01-01T10:00:00+02:00\n", None),
    ("2024-03-05\n", None),
    ("pending", None),
    ("", None),
    (" 2024-03-05", None),
    (None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_parse_is_strict_and_zone_independent(spark, session_zone):
    rows = spark.createDataFrame([(t,) for t, _ in CASES], "s string")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = [r[0] for r in rows.select(parse_event_time("s").cast("long").alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = [None if w is None else int(w.replace(tzinfo=UTC).timestamp()) for _, w in CASES]
    assert got == want


def test_fractions_keep_microseconds(spark):
    rows = spark.createDataFrame([(t,) for t, w in CASES if w is not None], "s string")
    got = [r[0] for r in rows.select(parse_event_time("s")).collect()]
    assert got == [w for _, w in CASES if w is not None]
