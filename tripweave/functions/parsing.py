"""Strict parsers for a feed's text fields. Whitespace is not trimmed, and malformed values parse to null."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, substring, substring_index, when

# Accepted formats. Only ASCII digits match.
INTEGER_PATTERN = r"[0-9]{1,9}"
TIME_PATTERN = r"[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"
DATE_PATTERN = r"(?:19|2[0-9])[0-9]{6}"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def _full_match(text: Column | str, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def is_integer(text: Column | str) -> Column:
    """Return whether the text consists of one to nine digits."""
    return _full_match(text, INTEGER_PATTERN)


def is_time(text: Column | str) -> Column:
    """Return whether the text matches ``H:MM:SS`` or ``HH:MM:SS``."""
    return _full_match(text, TIME_PATTERN)


def parse_integer(text: Column | str) -> Column:
    """Parse one to nine digits as an int, so that ``03`` equals ``3`` and 2 sorts before 10."""
    return when(is_integer(text), as_column(text).try_cast("int"))


def parse_valid_time_to_seconds(text: Column | str) -> Column:
    """Convert a time already validated by :func:`is_time` to seconds since the start of the service day."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring(text, -5, 2).try_cast("int")
    seconds = substring(text, -2, 2).try_cast("int")
    return hours * 3600 + minutes * 60 + seconds


def parse_time(text: Column | str) -> Column:
    """Parse a time to service-day seconds, without wrapping at midnight: ``25:45:00`` is 92700."""
    return when(is_time(text), parse_valid_time_to_seconds(text))


def parse_date(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` as a date, returning null unless it is a valid date in the years 1900 to 2999."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(_full_match(text, DATE_PATTERN), iso_date.try_cast("date"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal as a double, returning null for exponents, plus signs and decimal commas."""
    return when(_full_match(text, DECIMAL_PATTERN), as_column(text).try_cast("double"))


def parse_service_date(date: str) -> datetime.date:
    """Validate and parse a ``yyyyMMdd`` argument, since a malformed date would silently select no trips."""
    if not re.fullmatch(DATE_PATTERN, date):
        raise ValueError(f"expected a date written as yyyyMMdd, got {date!r}")
    return datetime.datetime.strptime(date, "%Y%m%d").date()
