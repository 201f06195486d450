"""Stay calendars as array expressions of dates.

A calendar is a pure function of the run start (``as_of``), so it is built
per row with ``sequence``/``array`` and exploded where needed; no calendar
table is joined and nothing is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PRESETS = ("tonight", "tonight_shifted", "next_30", "weekly", "fourth_week", "day_60",
           "month_1", "month_3")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _offsets(t: Column, days) -> Column:
    return F.array(*[F.date_add(t, d) for d in days])


def stay_dates(as_of, preset: str) -> Column:
    """Check-in dates of a snapshot preset, counted from the run start."""
    ts = _col(as_of).cast("timestamp")
    t = F.to_date(ts)
    if preset == "tonight":
        return F.array(t)
    if preset == "tonight_shifted":
        return F.array(F.to_date(ts + F.expr("INTERVAL 8 HOURS")))
    if preset == "next_30":
        return F.sequence(t, F.date_add(t, 29))
    if preset == "weekly":
        return _offsets(t, [7, 14, 21, 28])
    if preset == "fourth_week":
        return F.sequence(F.date_add(t, 22), F.date_add(t, 28))
    if preset == "day_60":
        return _offsets(t, [60, 61])
    if preset == "month_1":
        return F.array(F.add_months(t, 1))
    if preset == "month_3":
        return F.array(F.add_months(t, 3))
    raise ValueError(f"unknown calendar preset: {preset}")


def monthly_week_starts(as_of, months: int = 3) -> Column:
    """Mondays starting the sampled week of each of the next ``months`` months.

    With w = (day of month - 1) div 7, take day 1 + 7w of the month (a week
    earlier if that day does not exist) and go back to the Monday on or
    before it.
    """
    t = F.to_date(_col(as_of).cast("timestamp"))
    w = F.floor((F.dayofmonth(t) - 1) / 7).cast("int")
    first = F.trunc(t, "MM")
    starts = []
    for m in range(1, months + 1):
        month_start = F.add_months(first, m)
        target = F.date_add(month_start, w * 7)
        target = F.when(F.month(target) == F.month(month_start), target) \
            .otherwise(F.date_add(month_start, (w - 1) * 7))
        starts.append(F.date_sub(target, F.weekday(target)))
    return F.array(*starts)


def monthly_week_dates(as_of, months: int = 3) -> Column:
    """The 7 x ``months`` sampled nights, as an array of (month_idx, checkin)."""
    starts = monthly_week_starts(as_of, months)
    return F.flatten(F.transform(starts, lambda d, i: F.transform(
        F.sequence(d, F.date_add(d, 6)),
        lambda x: F.struct((i + 1).alias("month_idx"), x.alias("checkin")))))


def first_week_dates(as_of, ahead: int = 5) -> Column:
    """Days 1 to 7 of the month ``ahead`` months after the run's month."""
    t = F.to_date(_col(as_of).cast("timestamp"))
    m = F.add_months(F.trunc(t, "MM"), ahead)
    return F.sequence(m, F.date_add(m, 6))


def date_range(start, end) -> Column:
    """Inclusive list of days; empty when end is before start."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def to_date_lit(value) -> Column:
    """A date literal from a ``date``/``datetime``/ISO string."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def to_ts_lit(value) -> Column:
    """A UTC timestamp literal from a ``datetime``/ISO string."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def parse_ts(value) -> dt.datetime:
    """A ``datetime`` from a ``datetime``, ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month shift that clamps to the last day of the month."""
    y, m = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return ts.replace(year=year, month=month, day=min(ts.day, last))
