"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay JVM-side and inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_label(city: Column | str, country: Column | str) -> Column:
    """``city,country`` with a comma and no space; NULL when either part is NULL."""
    return F.concat(F.col(city) if isinstance(city, str) else city, F.lit(","),
                    F.col(country) if isinstance(country, str) else country)


def capitalize_first(col: Column | str) -> Column:
    """First character upper-cased and the rest lower-cased, as one whole string.

    ``'MARY ANN'`` becomes ``'Mary ann'``; ``initcap`` would capitalise every word.
    Case mapping follows Unicode rules, so accented letters change case too.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole elapsed hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def calendar_days_between(start: Column, end: Column) -> Column:
    """Difference of calendar dates, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def previous_month_window(as_of: _dt.date) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open ``[first day of previous month, first day of as_of's month)``.

    A half-open range on the bare timestamp covers every time of day of the last day
    and lets the Parquet scan prune by min/max statistics.
    """
    first_this = _dt.datetime(as_of.year, as_of.month, 1)
    prev_year, prev_month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    return _dt.datetime(prev_year, prev_month, 1), first_this


def set_members(col: Column | str) -> Column:
    """The non-empty members of a comma-separated ``SET`` value, as an array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, ","), lambda m: m != F.lit(""))


# Tokens are maximal runs of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def word_tokens(col: Column) -> Column:
    """Lower-cased tokens of a text column, in order, repeats kept.

    Tokens are cut before they are lower-cased, which can add characters that are no letters.
    """
    return F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0), F.lower)


def differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality: NULL equals NULL and differs from any value."""
    return ~a.eqNullSafe(b)


def ordered_string_agg(value: str, order: str, sep: str) -> Column:
    """``listagg`` of ``value`` ordered by ``order``; NULL values are skipped.

    Built-in and partially aggregated map-side; the group's whole string is the
    result, so nothing is truncated.
    """
    sep_sql = sep.replace("'", "''")
    return F.expr(f"listagg({value}, '{sep_sql}') WITHIN GROUP (ORDER BY {order})")
