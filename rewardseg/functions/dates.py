"""Calendar arithmetic as Column expressions.

Completed years and months follow the calendar, not a day count: a month is
complete once the day of month is reached again, so 2023-01-31 to 2023-02-28 is
0 months and 2020-02-29 to 2023-02-28 is 2 years. Results are integers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardseg.settings import as_date


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_literal(value: str | dt.date | None) -> Column:
    """A DATE literal; ``None`` means today."""
    return F.lit(as_date(value))


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole calendar years from ``start`` to ``end``: the year difference, less one
    when ``end``'s (month, day) comes before ``start``'s."""
    s, e = _col(start), _col(end)
    before = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(before, 1).otherwise(0)).cast("int")


def completed_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end``: 12 x year difference plus
    month difference, less one when ``end``'s day of month is below ``start``'s."""
    s, e = _col(start), _col(end)
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with microsecond fractions; negative when ``end``
    precedes ``start`` and NULL when either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(1_000_000.0)
