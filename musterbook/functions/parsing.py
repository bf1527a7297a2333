"""Lenient parsers for manually entered ids and dates. Unparseable values become null instead of raising an error."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPLOYEE_NUMBER_PATTERN = r"\A\s*[+-]?[0-9]+(\.[0-9]*)?\s*\z"
_YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T]|\z)"
_MONTH_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def employee_number(text: Column) -> Column:
    """Parse a 32-bit employee number: ``'012'``, ``' 12.0'``, ``'12.7'`` give 12; ``'1e3'``, ``'TBD'`` give null."""
    return F.when(
        text.rlike(_EMPLOYEE_NUMBER_PATTERN), F.substring_index(text, ".", 1)
    ).try_cast("int")


def contract_date(text: Column, more_formats: Sequence[str] = ()) -> Column:
    """Parse a date as ``yyyy-M-d`` (time optional), ``M/d/yyyy`` or one of ``more_formats``; null if invalid."""
    year_first = F.concat(
        F.substring(text, -4, 4), F.lit("/"), F.substring_index(text, "/", 2)
    )
    parsed_date = (
        F.when(text.rlike(_YEAR_FIRST_DATE_PATTERN), text)
        .when(
            text.rlike(_MONTH_FIRST_DATE_PATTERN),
            F.replace(year_first, F.lit("/"), F.lit("-")),
        )
        .try_cast("date")
    )
    return F.coalesce(
        parsed_date, *(F.try_to_date(text, pattern) for pattern in more_formats)
    )


def utc_timestamp_lit(timestamp: dt.datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal, ignoring the session time zone. Naive input is assumed to be UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat(" ")).cast("timestamp_ntz")


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to naive UTC. Naive input is returned unchanged."""
    return (
        timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
