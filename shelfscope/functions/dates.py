"""Parse the catalog's free-text release dates, and convert timestamps and dates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import is_full_match

# Inclusive range of plausible release years. Years outside it are data entry errors.
VALID_YEAR_RANGE = (1996, 2023)

# Supported date formats: 2018/1/5, 2019-07-04, 2022 and "Jun 9, 2021".
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_NUMERIC_DATE_PATTERN = (
    _YEAR_PATTERN + "(?:/[0-9]{1,2}/[0-9]{1,2}|-[0-9]{1,2}-[0-9]{1,2})?"
)
_MONTH_NAME_DATE_PATTERN = "[A-Za-z]{3} [0-9]{1,2}, " + _YEAR_PATTERN


def parse_release_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a release date, returning null if it is invalid. A bare year maps to January 1.

    ``formats`` are Spark datetime patterns to try instead of the built-in formats.
    """
    trimmed = F.trim(text)
    if formats:
        return F.coalesce(*[F.try_to_date(trimmed, pattern) for pattern in formats])
    numeric_date = F.replace(trimmed, F.lit("/"), F.lit("-")).try_cast("date")
    month_name_date = F.try_to_date(trimmed, "MMM d, yyyy")
    return F.when(is_full_match(trimmed, _NUMERIC_DATE_PATTERN), numeric_date).when(
        is_full_match(trimmed, _MONTH_NAME_DATE_PATTERN), month_name_date
    )


def release_year(text: Column, formats: Sequence[str] = ()) -> Column:
    """Return the year of the date parsed by :func:`parse_release_date`."""
    return F.year(parse_release_date(text, formats))


def is_year_only(text: Column) -> Column:
    """Check whether the text is a year without a month and day."""
    return is_full_match(F.trim(text), _YEAR_PATTERN)


def classify_date_format(text: Column, year: Column) -> Column:
    """Classify the format of a release date string, given the year parsed from it."""
    return (
        F.when(text.isNull() | (F.trim(text) == ""), "missing")
        .when(year.isNull(), "unreadable")
        .when(text.contains("/"), "slash")
        .when(text.contains("-"), "dash")
        .when(text.contains(","), "month_name")
        .otherwise("year_only")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def month_index(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_date(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))
