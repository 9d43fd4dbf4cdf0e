"""Day-first dates, slot times, weekdays and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# H:m:s with one or two digits each, hour 0-23, minute and second 0-59.
_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _part_is(text: Column, start: int, last: int) -> Column:
    """Whether a number from 01 to ``last`` and a slash are at ``start``: a look-up, much cheaper than a pattern."""
    return F.substring(text, start, 3).isin([f"{number:02}/" for number in range(1, last + 1)])


def parse_day_first_date(text: Column) -> Column:
    """``d/M/yyyy`` text (one or two digit day and month, four-digit year) to a DATE.

    Anything else, including two-digit years, ISO text, surrounding blanks and
    impossible dates such as 31/02/2024, gives NULL.
    """
    padded = (F.length(text) == 10) & _part_is(text, 1, 31) & _part_is(text, 4, 12)
    usual = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    parts = F.concat_ws("-", *(F.split_part(text, F.lit("/"), F.lit(part)) for part in (3, 2, 1)))
    return F.when(padded, usual).when(F.regexp_like(text, F.lit(_DAY_FIRST)), parts).try_cast("date")


def parse_slot_time(text: Column) -> Column:
    """``H:m:s`` text (one or two digits each, hour 0-23) to zero-padded ``HH:mm:ss``; else NULL."""
    padded = F.concat_ws(":", *(F.lpad(F.split_part(text, F.lit(":"), F.lit(part)), 2, "0") for part in (1, 2, 3)))
    return F.when(F.regexp_like(text, F.lit(_CLOCK)), F.when(F.length(text) == 8, text).otherwise(padded))


def iso_weekday(d: Column) -> Column:
    """1 = Monday to 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def day_type(d: Column) -> Column:
    """'weekday' for Monday to Friday, else 'saturday' or 'sunday'."""
    wd = F.weekday(d)
    return F.when(wd < 5, "weekday").when(wd == 5, "saturday").when(wd == 6, "sunday")


def half_year(d: Column) -> Column:
    """1 for January to June, 2 otherwise."""
    return F.when(F.month(d) <= 6, 1).otherwise(2).cast("int")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Day, month, quarter, half-year and year of a date, as the calendar dimension stores them."""
    return {
        "dia": F.dayofmonth(d).cast("int"),
        "mes": F.month(d).cast("int"),
        "trimestre": F.quarter(d).cast("int"),
        "semestre": half_year(d),
        "anio": F.year(d).cast("int"),
    }
