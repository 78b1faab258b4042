"""Validation of the unpadded ``D_M_YYYY`` and ``H_M_S`` fields.

Each field is first turned into a struct of its integer parts (NULL when
its shape is wrong); validity and the timestamp are then computed from the
struct, so the text is matched and split once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{1,2}_[0-9]{1,2}_[0-9]{4}\z"

# Patterns of the real values themselves, for matching whole lines at once.
# A four-digit leap year: divisible by 4 but not by 100, or by 400.
LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
# A real Gregorian D_M_YYYY date: days 1-28 of any month, 29 and 30 of any
# month but February, 31 of the long months, and 29 February of leap years.
REAL_DATE = (r"(?:(?:0?[1-9]|1[0-9]|2[0-8])_(?:0?[1-9]|1[0-2])_[0-9]{4}"
             r"|(?:29|30)_(?:0?[13-9]|1[0-2])_[0-9]{4}"
             r"|31_(?:0?[13578]|1[02])_[0-9]{4}"
             r"|29_0?2_" + LEAP_YEAR + ")")
# A real H_M_S clock time: hours 0-23, minutes and seconds 0-59.
REAL_CLOCK = r"(?:[01]?[0-9]|2[0-3])_[0-5]?[0-9]_[0-5]?[0-9]"
TIME_SHAPE = r"^[0-9]{1,2}_[0-9]{1,2}_[0-9]{1,2}\z"


def _parts(text: Column, shape: str, names: tuple[str, str, str]) -> Column:
    pieces = F.split(text, "_")
    return F.when(F.coalesce(text.rlike(shape), F.lit(False)),
                  F.struct(*[pieces.getItem(i).cast("int").alias(n) for i, n in enumerate(names)]))


def date_parts(text: Column) -> Column:
    """struct(day, month, year) of a D_M_YYYY field, NULL when misshapen."""
    return _parts(text, DATE_SHAPE, ("day", "month", "year"))


def clock_parts(text: Column) -> Column:
    """struct(hour, minute, second) of a H_M_S field, NULL when misshapen."""
    return _parts(text, TIME_SHAPE, ("hour", "minute", "second"))


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def real_date(parts: Column) -> Column:
    """True when date parts form a real Gregorian date; false for NULL parts."""
    day, month, year = parts["day"], parts["month"], parts["year"]
    ok = (month >= 1) & (month <= 12) & (day >= 1) & (day <= _days_in_month(year, month))
    return F.coalesce(ok, F.lit(False))


def real_clock(parts: Column) -> Column:
    """True when clock parts form a time of day; false for NULL parts."""
    ok = (parts["hour"] <= 23) & (parts["minute"] <= 59) & (parts["second"] <= 59)
    return F.coalesce(ok, F.lit(False))


def parts_timestamp(date: Column, clock: Column) -> Column:
    """TIMESTAMP_NTZ of valid date and clock parts (NULL otherwise)."""
    return F.when(real_date(date) & real_clock(clock), F.make_timestamp_ntz(
        date["year"], date["month"], date["day"], clock["hour"], clock["minute"], clock["second"]))


def half_hour(ts: Column) -> Column:
    """0 for minutes 0-29 of the hour, 30 for minutes 30-59."""
    return F.when(F.minute(ts) < 30, F.lit(0)).otherwise(F.lit(30))
