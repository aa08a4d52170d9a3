"""Event times and window lengths.

Payload times are text in one of two forms, ``yyyy-MM-dd HH:mm:ss.SSS`` or
the ISO form ``yyyy-MM-ddTHH:mm:ss.SSSZ``, both UTC.  Window lengths are a
single positive term of seconds, minutes or hours such as ``30s``, ``5m`` or
``1h``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

WINDOW_LENGTH = r"^[0-9]+[smh]$"
DEFAULT_WINDOW = "5m"
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600}


def event_time(ts: Column) -> Column:
    """TIMESTAMP of payload time text (session zone UTC), NULL if unreadable."""
    return F.coalesce(F.try_to_timestamp(ts, F.lit(EVENT_TIME_FORMAT)),
                      F.try_to_timestamp(ts, F.lit(ISO_TIME_FORMAT)))


def window_seconds_col(length: Column) -> Column:
    """Seconds of a window-length text column; NULL when it is not valid.

    Valid is exactly digits followed by one lower-case unit s, m or h with
    a positive count; a NULL length means the default of five minutes.
    """
    n = F.regexp_extract(length, r"^([0-9]+)[smh]$", 1).try_cast("bigint")
    unit = F.substring(length, -1, 1)
    mult = F.when(unit == "s", 1).when(unit == "m", 60).when(unit == "h", 3600)
    ok = length.rlike(WINDOW_LENGTH) & (n > 0)
    secs = F.try_multiply(n, mult.cast("bigint"))
    return F.when(length.isNull(), F.lit(300).cast("bigint")).when(ok, secs)


def parse_window_length(length: str | None) -> int:
    """Seconds of one window-length option; raises ValueError when invalid."""
    if length is None:
        length = DEFAULT_WINDOW
    m = re.fullmatch(r"([0-9]+)([smh])", length)
    if not m or int(m.group(1)) <= 0:
        raise ValueError(f"bad window length {length!r}: expected one positive Ns, Nm or Nh term")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def window_start(t: Column, seconds: int | Column) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding time ``t``.

    A time on a boundary starts a window; times before 1970 round down.
    """
    us = F.unix_micros(t)
    length_us = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(us - F.pmod(us, length_us))


def add_seconds(t: Column, seconds: int | Column) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(t) + s.cast("bigint") * F.lit(1_000_000))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
