"""Typing of exported text columns.

Every export column arrives as text. These expressions turn it into numbers and
times with explicit rules instead of Spark's permissive casts: Spark would read
``12d`` as 12.0 and ``2025-2-3`` as a date, which the exports must reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional point and fraction,
# optional exponent; surrounding whitespace is ignored.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*$"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FORMAT = "yyyy-MM-dd"
TOUCH_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TOUCH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Largest magnitude a double may have and still truncate into a bigint.
_LONG_LIMIT = 9.2e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain number becomes null.

    ``N/A``, ``nan``, ``12d``, ``1,250.00`` and ``$900.00`` are all rejected.
    The regex runs first, so the (ANSI) cast after it can never fail.
    """
    c = _col(c)
    return F.when(is_number(c), F.trim(c).cast("double"))


def number_value(c: Column | str) -> Column:
    """Double of text that :func:`is_number` already accepted (no second regex).

    Use it after filtering on :func:`is_number`; on other text the ANSI cast fails.
    """
    return F.trim(_col(c)).cast("double")


def count_value(c: Column | str) -> Column:
    """Bigint of text that :func:`is_number` already accepted, truncated toward
    zero; null when the number does not fit a bigint."""
    d = number_value(c)
    return F.when(F.abs(d) < F.lit(_LONG_LIMIT), d.cast("long"))


def parse_count(c: Column | str) -> Column:
    """Text to bigint through double, truncating toward zero (``'12.0'`` is 12).

    A number too large for a bigint is treated as unreadable.
    """
    d = parse_number(c)
    return F.when(F.abs(d) < F.lit(_LONG_LIMIT), d.cast("long"))


def parse_day_strict(c: Column | str, name: str) -> Column:
    """``yyyy-MM-dd`` text to midnight ``timestamp_ntz``; null stays null.

    Any other text fails the query that evaluates the column, with the column
    name and the bad value in the message.
    """
    return F.when(day_is_sound(c, name), day_value(c))


def day_value(c: Column | str) -> Column:
    """Midnight of text that :func:`day_is_sound` already accepted."""
    return F.to_date(_col(c), DAY_FORMAT).cast("timestamp_ntz")


def day_is_sound(c: Column | str, name: str) -> Column:
    """True for null and for a real ``yyyy-MM-dd`` day; any other text fails the query.

    As part of a row filter it tests every row, also those the filter then drops.
    """
    c = _col(c)
    valid = c.rlike(DAY_PATTERN) & F.try_to_date(c, DAY_FORMAT).isNotNull()
    error = F.raise_error(F.concat(F.lit(f"malformed {name}: '"), c, F.lit("'")))
    return F.when(c.isNull() | valid, F.lit(True)).otherwise(error.cast("boolean"))


def parse_touch_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time to ``timestamp_ntz``.

    Null, other layouts and impossible times such as February 30 become null.
    """
    c = _col(c)
    year, month, day = (
        F.substring(c, 1, 4).cast("int"),
        F.substring(c, 6, 2).cast("int"),
        F.substring(c, 9, 2).cast("int"),
    )
    hour, minute, second = (
        F.substring(c, 12, 2).cast("int"),
        F.substring(c, 15, 2).cast("int"),
        F.substring(c, 18, 2).cast("int"),
    )
    # make_timestamp would roll second 60 into the next minute; it is not a real time.
    return F.when(
        c.rlike(TOUCH_TIME_PATTERN) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)")),
    )
