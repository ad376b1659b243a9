"""Date and time expressions: parsing delivered text, calendar parts, ages.

Parsing uses ``try_to_date`` / ``try_to_timestamp`` so that impossible dates
become NULL under ANSI mode instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A full ISO date and a year on its own, as delivered text.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
YEAR_TEXT = r"^\d{4}$"


def parse_date(col: Column, fmt: str) -> Column:
    """Text in ``fmt`` (``dd/MM/yyyy``, ``yyyyMMdd`` ...) to a date; bad text gives NULL."""
    return F.try_to_date(col, fmt)


def combine_date_time_expr(date_text: Column, time_text: Column, date_fmt: str = "yyyyMMdd") -> Column:
    """Join a date text and an ``H:mm``/``HH:mm`` time into a timestamp without zone.

    The time must be one or two hour digits, a colon and two minute digits;
    anything else (or an impossible date) gives NULL.
    """
    valid_time = time_text.rlike(r"^\d{1,2}:\d{2}$")
    day = F.try_to_date(date_text, date_fmt)
    hour, minute = (F.when(valid_time, F.substring_index(time_text, ":", n)).cast("int") for n in (1, -1))
    # Put together from its parts: a parsed timestamp would pass through the session's time zone.
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.day(day), hour, minute, F.lit(0))


def decade_expr(year: Column) -> Column:
    """Year rounded down to a multiple of ten."""
    return (F.floor(year / F.lit(10)) * F.lit(10)).cast("int")


def partial_date_parts(df: DataFrame, col: str) -> DataFrame:
    """Calendar parts of date text that may hold a full date or a year only.

    ``yyyy-MM-dd`` gives every part; ``yyyy`` gives year and decade with the
    finer parts NULL; any other text gives all parts NULL.
    """
    text = F.col(col)
    full = F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    year_only = F.when(text.rlike(YEAR_TEXT), text.try_cast("int"))
    year = F.coalesce(F.year(full), year_only)
    return df.withColumns(
        {
            "year": year,
            "month": F.month(full),
            "day": F.dayofmonth(full),
            "quarter": F.quarter(full),
            "week": F.weekofyear(full),
            "decade": decade_expr(year),
        }
    )


def weekday_labels(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Weekday number with Sunday = 0 and its name from ``names`` (Sunday first)."""
    number = F.dayofweek(F.col(col)) - F.lit(1)
    lookup = F.array(*[F.lit(n) for n in names])
    return df.withColumn("weekday", number.cast("int")).withColumn(
        "weekday_name", F.get(lookup, F.col("weekday"))
    )


def age_years(df: DataFrame, col: str, as_of: dt.date, out: str = "age") -> DataFrame:
    """Whole days from ``col`` to ``as_of`` integer-divided by 365 (no leap days)."""
    days = F.datediff(F.lit(as_of), F.col(col))
    return df.withColumn(out, F.floor(days / F.lit(365)).cast("int"))
