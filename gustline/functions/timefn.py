"""Date and time column functions for market labels, forecast leads and calendar terms.

Market series label each quarter-hour by the *end* of its interval as a date text and an
``HH:MM`` text where ``24:00`` is legal and means the next midnight. Spark's own parsers give
NULL for ``24:00``, so labels are parsed from their parts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HHMM_TEXT = r"^[0-9]{2}:[0-9]{2}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; anything else (including 2024-02-30) gives NULL."""
    t = _c(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def label_minutes(info_time: Column | str) -> Column:
    """Minutes since midnight of an ``HH:MM`` label (``24:00`` is 1440); NULL if not valid.

    Valid hours are 00 to 23 with minutes 00 to 59, plus ``24:00``.
    """
    t = _c(info_time)
    hh = F.substring(t, 1, 2).cast("int")
    mm = F.substring(t, 4, 2).cast("int")
    ok = t.rlike(HHMM_TEXT) & (
        ((hh <= 23) & (mm <= 59)) | ((hh == 24) & (mm == 0))
    )
    return F.when(ok, hh * 60 + mm)


def market_time(info_date: Column | str, info_time: Column | str,
                quarter_hours_only: bool = False) -> Column:
    """Timestamp of a market label: the date plus the label's minutes, so ``24:00`` rolls over.

    With ``quarter_hours_only`` the label must be a quarter-hour from ``00:15`` to ``24:00``,
    the labels a market interval end can carry.
    """
    d = parse_date_text(info_date)
    m = label_minutes(info_time)
    if quarter_hours_only:
        m = F.when((m % 15 == 0) & (m >= 15) & (m <= 1440), m)
    return F.timestamp_add("MINUTE", m, d.cast("timestamp_ntz"))


def minus_minutes(ts: Column | str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(-minutes), _c(ts))


def plus_minutes(ts: Column | str, minutes: int | Column) -> Column:
    q = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", q, _c(ts))


def interval_end_label(ts: Column | str, step_minutes: int = 15) -> tuple[Column, Column, Column]:
    """(info_date, info_time, chart_time) labels of an interval that starts at ``ts``.

    ``info_date`` is the start's date, ``info_time`` the end's ``HH:MM`` with midnight written
    ``24:00``; ``chart_time`` is the same but keeps ``00:00``.
    """
    t = _c(ts)
    end = plus_minutes(t, step_minutes)
    chart = F.date_format(end, "HH:mm")
    info_date = F.date_format(t, "yyyy-MM-dd")
    info_time = F.when(chart == "00:00", F.lit("24:00")).otherwise(chart)
    return info_date, info_time, chart


def slot_index(info_time: Column | str) -> Column:
    """Quarter-hour number of an ``HH:MM`` label: floor(minutes / 15); ``24:00`` is 96."""
    return F.floor(label_minutes(info_time) / 15).cast("int")


def shift_time(text: Column | str, plus_hours: int = 0, plus_minutes_: int = 0) -> Column:
    """Parse ``yyyy-MM-dd HH:MM[:ss]`` (``24:00`` legal, a ``+hh:mm`` suffix dropped unapplied),
    shift it and format it as ``yyyy-MM-dd HH:mm:ss``; NULL when the text does not parse."""
    t = F.regexp_replace(F.trim(_c(text)), r"\+[0-9]{2}:[0-9]{2}$", "")
    pat = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2})(:[0-5][0-9])?$"
    ok = t.rlike(pat)
    day = F.regexp_extract(t, pat, 1)
    hhmm = F.regexp_extract(t, pat, 2)
    secs = F.regexp_extract(t, pat, 3)
    base = market_time(day, hhmm)
    base = F.timestamp_add(
        "SECOND", F.when(secs == "", 0).otherwise(F.substring(secs, 2, 2).cast("int")), base)
    shifted = F.timestamp_add("MINUTE", F.lit(plus_hours * 60 + plus_minutes_), base)
    return F.when(ok, F.date_format(shifted, "yyyy-MM-dd HH:mm:ss"))


def lead_days(version: Column | str, date_time: Column | str) -> Column:
    """Calendar days from the issue's date to the valid time's date."""
    return F.datediff(F.to_date(_c(date_time)), F.to_date(_c(version)))


def lead_days_capped(version: Column | str, date_time: Column | str, today) -> Column:
    """As :func:`lead_days`, with valid dates later than ``today + 1`` replaced by ``today + 1``."""
    cap = F.date_add(F.lit(today).cast("date"), 1)
    return F.datediff(F.least(F.to_date(_c(date_time)), cap), F.to_date(_c(version)))


def lead_half_days(version: Column | str, date_time: Column | str) -> Column:
    """floor((exact hours from issue to valid time − 9) / 12)."""
    hours = F.timestamp_diff("MICROSECOND", _c(version), _c(date_time)) / F.lit(3.6e9)
    return F.floor((hours - 9) / 12).cast("int")


def next_period(day: Column | str, task: str) -> tuple[Column, Column]:
    """(start, end) dates of the period after ``day``.

    ``ten_days``: day of month below 10 gives days 11-20; below 20 gives day 21 to month end;
    otherwise days 1-10 of the next month. ``month``: the whole next calendar month.
    """
    d = _c(day).cast("date")
    first = F.trunc(d, "month")
    next_first = F.add_months(first, 1)
    if task == "month":
        return next_first, F.last_day(next_first)
    if task != "ten_days":
        raise ValueError(f"unknown task {task!r}; expected 'ten_days' or 'month'")
    dom = F.dayofmonth(d)
    start = (F.when(dom < 10, F.date_add(first, 10))
             .when(dom < 20, F.date_add(first, 20))
             .otherwise(next_first))
    end = (F.when(dom < 10, F.date_add(first, 19))
           .when(dom < 20, F.last_day(d))
           .otherwise(F.date_add(next_first, 9)))
    return start, end


def calendar_terms(ts: Column | str) -> dict[str, Column]:
    """Cyclic and plain calendar features of a timestamp, by output column name."""
    t = _c(ts)
    two_pi = 2 * math.pi
    return {
        "hour_sin": F.sin(two_pi * F.hour(t) / 24),
        "hour_cos": F.cos(two_pi * F.hour(t) / 24),
        "month_sin": F.sin(two_pi * F.month(t) / 12),
        "month_cos": F.cos(two_pi * F.month(t) / 12),
        "minute_sin": F.sin(two_pi * F.minute(t) / 60),
        "minute_cos": F.cos(two_pi * F.minute(t) / 60),
        "day_of_month": F.dayofmonth(t),
        "day": F.to_date(t),
        "year_index": F.least(F.greatest(F.year(t) - 2018, F.lit(0)), F.lit(12)),
    }


def day_range_filter(ts: Column | str, start_date=None, end_date=None) -> Column:
    """``ts`` in [start_date 00:00, end_date + 1 day); a missing bound is open."""
    t = _c(ts)
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (t >= F.lit(str(start_date)).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        cond = cond & (t < F.date_add(F.lit(str(end_date)).cast("date"), 1).cast("timestamp_ntz"))
    return cond
