"""Calendar-quarter keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_end(ts: Column | str) -> Column:
    """Last day of the calendar quarter of a timestamp, as a date (2025-08-15 -> 2025-09-30)."""
    first_day = F.trunc(_col(ts).cast("date"), "quarter")
    return F.last_day(F.add_months(first_day, 2))


def quarter_label(ts: Column | str) -> Column:
    """Calendar quarter of a timestamp written ``yyyyQn``, such as ``2025Q4``."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def quarter_index(ts: Column | str) -> Column:
    """Calendar quarter as one integer, ``year * 4 + quarter - 1``.

    A cheap grouping key: convert it to a date with :func:`quarter_end_of_index`
    after the aggregation, once per group instead of once per row.
    """
    ts = _col(ts)
    return F.year(ts) * F.lit(4) + F.quarter(ts) - F.lit(1)


def quarter_end_of_index(index: Column | str) -> Column:
    """Last day of the quarter a :func:`quarter_index` names, as a date."""
    index = _col(index)
    year = F.floor(index / F.lit(4)).cast("int")
    last_month = (F.pmod(index, F.lit(4)) * F.lit(3) + F.lit(3)).cast("int")
    return F.last_day(F.make_date(year, last_month, F.lit(1)))


def quarter_label_of_index(index: Column | str) -> Column:
    """The ``yyyyQn`` label of a :func:`quarter_index`."""
    index = _col(index)
    year = F.floor(index / F.lit(4)).cast("string")
    return F.concat(year, F.lit("Q"), (F.pmod(index, F.lit(4)) + F.lit(1)).cast("string"))
