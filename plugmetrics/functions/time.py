"""UTC time buckets computed with integer arithmetic on epoch seconds.

Nothing here depends on the session time zone: days, slots and weekdays are
derived from the epoch second itself, so every executor and every session gets
the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Tariff defaults: slots 1 and 2 (06:00-18:00 UTC) on Monday to Friday are peak.
# Weekdays are numbered 1 = Sunday up to 7 = Saturday.
PEAK_SLOTS = (1, 2)
WEEKEND_DAYS = (1, 7)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts="ts") -> Column:
    """Days since 1970-01-01 UTC, rounding toward minus infinity."""
    ts = _col(ts)
    return ((ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")


def time_slot(ts="ts", slot_hours: int = 6) -> Column:
    """Part of the UTC day, 0 for the first ``slot_hours`` hours and so on."""
    return (F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / (slot_hours * 3600)).cast("int")


def hour_of_day(ts="ts") -> Column:
    """UTC hour of the day, 0 to 23."""
    return (F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_of_week(day="day") -> Column:
    """Weekday of an epoch day: 1 = Sunday up to 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(_col(day) + 4, F.lit(7)) + 1).cast("int")


def is_peak(slot="slot", day="day", peak_slots=PEAK_SLOTS, weekend_days=WEEKEND_DAYS) -> Column:
    """Peak tariff: a peak slot on a working day. There are no holidays."""
    return _col(slot).isin(*peak_slots) & ~day_of_week(day).isin(*weekend_days)


def week_start(day="day") -> Column:
    """The UTC date of the Monday on or before an epoch day."""
    d = _col(day)
    monday = d - F.pmod(d + 3, F.lit(7))
    return F.date_from_unix_date(monday.cast("int"))
