"""Strict parsing of event-time text into UTC timestamps.

Landed feeds carry their times as text in several spellings. Only ISO-8601-like
text is accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS`` with an optional fraction of 1-6 digits, then optionally ``Z`` or a
``±HH:MM`` offset. Text without a zone is UTC and a bare date means midnight.
Everything else -- impossible dates, day-first dates, epoch numbers, ``N/A`` --
becomes null instead of failing the job, so the row can be quarantined.

The parser is a composition of JVM built-ins (one shape check, substrings and
``try_make_timestamp``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape: date, optional time with fraction, optional zone.
EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?"
    r"(Z|([+-])(\d{2}):(\d{2}))?\z"  # unlike $, not before a final line break
)
# Nearly every time has this spelling, which Spark's cast reads in a single pass.
USUAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z\z"


def _int(text: Column, pos: int, length: int) -> Column:
    # try_cast: text that fails the shape check must never raise under ANSI mode.
    return F.substring(text, pos, length).try_cast("int")


def parse_event_time(text: Column | str) -> Column:
    """Return a ``timestamp`` column parsed from ``text``, or null when invalid.

    Times of the usual spelling are cast. For others the shape is checked with a regular expression; every field then sits
    at a known position, so it is cut out by substring, the calendar is checked
    by ``try_make_timestamp`` and the fraction and zone offset are applied as
    integer microseconds. Text without a zone is UTC whatever the session time
    zone is.
    """
    text = F.col(text) if isinstance(text, str) else text
    n = F.length(text)
    has_clock = n >= 19
    zone_at_end = (F.substring(text, -6, 1).isin("+", "-")) & (F.substring(text, -3, 1) == ":")
    zone_len = F.when(text.endswith("Z"), F.lit(1)).when(zone_at_end, F.lit(6)).otherwise(F.lit(0))
    hour = F.when(has_clock, _int(text, 12, 2)).otherwise(F.lit(0))
    minute = F.when(has_clock, _int(text, 15, 2)).otherwise(F.lit(0))
    second = F.when(has_clock, _int(text, 18, 2)).otherwise(F.lit(0))
    # The fraction runs from position 21 to the zone (the shape check allows 1-6 digits).
    digits = F.when(
        has_clock & (F.substring(text, 20, 1) == "."), F.substr(text, F.lit(21), n - F.lit(20) - zone_len)
    )
    micros = F.coalesce(F.rpad(digits, 6, "0").try_cast("bigint"), F.lit(0).cast("bigint"))
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        zone_len == 6, sign * (_int(text, -5, 2) * 60 + _int(text, -2, 2))
    ).otherwise(F.lit(0))
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59) & (
        (zone_len != 6) | ((_int(text, -5, 2) <= 23) & (_int(text, -2, 2) <= 59))
    )
    local = F.try_make_timestamp(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), hour, minute, second, F.lit("UTC"))
    utc = F.timestamp_micros(F.unix_micros(local) + micros - offset_minutes.cast("bigint") * F.lit(60_000_000))
    usual = F.when(text.rlike(USUAL_PATTERN), text.try_cast("timestamp"))
    return usual.when(text.rlike(EVENT_TIME_PATTERN) & valid_clock, utc)


def truncate_to_millis(ts: Column | str) -> Column:
    """Truncate a timestamp to whole milliseconds.

    Projecting through this expression also yields a plain column, so an
    event-time watermark attached to the input column does not travel on.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("millisecond", ts)


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp (exact, no double rounding)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)
