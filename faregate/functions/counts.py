"""Locale count text (``1.234``, ``12,0``, ``NA``) to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregate.functions.text import strip_blank

# Text that the exports use for a missing count.
MISSING_MARKERS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]

RAW_COUNT_COLUMNS = ["pax_pagos", "pax_pases_pagos", "pax_franq", "pax_TOTAL"]
COUNT_COLUMNS = ["pax_pagos", "pax_pases_pagos", "pax_franq", "pax_total"]


def is_missing_marker(text: Column) -> Column:
    """True for NULL, white-space-only text and exactly the missing-value markers."""
    return text.isNull() | text.isin(*MISSING_MARKERS) | F.regexp_like(text, F.lit(r"(?U)^\s*\z"))


def _grouped_value(text: Column) -> Column:
    """Integer behind text with outer blanks, thousands dots or a decimal comma; NULL unless it is whole and fits."""
    plain = F.replace(strip_blank(text), F.lit("."), F.lit(""))
    whole = F.regexp_like(plain, F.lit(r"^[+-]?[0-9]+(,0*)?\z"))
    return F.when(whole, F.substring_index(plain, ",", 1).try_cast("bigint"))


def may_be_digits(text: Column) -> Column:
    """True for plain digits, and false for nearly all other text that the exports hold."""
    digit = lambda c: (c >= "0") & (c < ":")
    return digit(text) & digit(F.substring(text, -1, 1)) & ~F.contains(text, F.lit(",")) & ~F.contains(text, F.lit("."))


def _digits_value(text: Column) -> Column:
    """Integer behind plain digits, else NULL.

    A cast that fails costs far more than one that succeeds, as an exception is made
    and caught, so text that is surely no plain digits is not cast at all.
    """
    return F.when(may_be_digits(text), text).try_cast("bigint")


def _other_value(text: Column) -> Column:
    """Integer behind text that is not plain digits. The cast also takes digits between control characters."""
    return F.coalesce(_grouped_value(text), F.when(~is_missing_marker(text), text.try_cast("bigint")))


def count_value_or_null(text: Column) -> Column:
    """The integer a count text stands for; NULL for markers and for text that is no whole number.

    Most texts are plain digits, which one cast settles; only the others meet a pattern.
    """
    return F.coalesce(_digits_value(text), _other_value(text))


def is_invalid_count(text: Column) -> Column:
    """True when a count text is neither missing nor a whole number."""
    return count_value_or_null(text).isNull() & ~is_missing_marker(text)


def parse_count(text: Column, column_name: str) -> Column:
    """Strict count parse: markers give NULL, a malformed value fails the job naming column and value.

    What is not plain digits is handled in a lambda, which Spark leaves out of the code that it
    generates for each row. With it, four counts make a method too long for the JVM to compile.
    """

    def other_than_digits(value: Column) -> Column:
        failure = F.raise_error(F.concat(F.lit(f"malformed count in column {column_name}: '"), value, F.lit("'")))
        return F.coalesce(_other_value(value), F.when(~is_missing_marker(value), failure.cast("bigint")))

    return F.coalesce(_digits_value(text), F.transform(F.array(text), other_than_digits)[0])
