"""Clock and interval helpers on UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsignal.params import SessionParams


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, timezone: str) -> Column:
    """Wall-clock time in ``timezone`` of a UTC instant (the session clock must be UTC)."""
    return F.from_utc_timestamp(_col(ts), timezone)


def local_minute_of_day(ts: Column | str, timezone: str) -> Column:
    lt = local_time(ts, timezone)
    return F.hour(lt) * 60 + F.minute(lt)


def in_session(ts: Column | str, session: SessionParams = SessionParams()) -> Column:
    """True when a bar starts inside the regular session, by local minute, bounds included."""
    return local_minute_of_day(ts, session.timezone).between(session.open_minute, session.close_minute)


def outside_hours(ts: Column | str, timezone: str = SessionParams().timezone) -> Column:
    """True when the local hour is below 9 or above 16 (the data-quality rule)."""
    h = F.hour(local_time(ts, timezone))
    return (h < 9) | (h > 16)


def interval_seconds(interval: Column | str) -> Column:
    """Length in seconds of an interval text such as ``1h``, ``5m``, ``1m``, ``1d`` or ``30s``."""
    i = F.lower(F.trim(_col(interval)))
    n = F.regexp_extract(i, r"^(\d+)", 1)
    unit = F.regexp_extract(i, r"^\d+\s*([a-z]+)$", 1)
    mult = (
        F.when(unit.isin("s", "sec"), 1)
        .when(unit.isin("m", "min"), 60)
        .when(unit.isin("h", "hr"), 3600)
        .when(unit.isin("d", "day"), 86400)
        .when(unit.isin("wk", "w"), 7 * 86400)
    )
    return F.when(n != "", n).try_cast("long") * mult


def plus_interval(ts: Column | str, interval: Column | str) -> Column:
    """``ts`` plus the length of ``interval``."""
    return _col(ts) + F.make_dt_interval(secs=interval_seconds(interval).cast("decimal(18,6)"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it is treated as missing everywhere."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
