"""Infer column types from a full scan of their string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.operators.cleanse import text_columns

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LEADING_ZERO_PATTERN = r"\A *[+-]?0[0-9]"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"

# One bit flag per type, so that the types seen in a column can be aggregated with a bitwise OR.
_WHOLE, _DECIMAL, _TRUTH, _OTHER = 1, 2, 4, 8

NUMERIC_TYPES = ("bigint", "double")


def infer_type_flag(text: Column) -> Column:
    """Return the bit flag of the narrowest type that fits the trimmed value, or null for null input.

    Uses regex checks because a cast alone would parse ``'12D'`` as a number and ``'y'`` as true.
    """
    value = F.trim(text)
    return (
        F.when(
            value.rlike(_INTEGER_PATTERN) & value.try_cast("long").isNotNull(), _WHOLE
        )
        .when(value.rlike(_DECIMAL_PATTERN), _DECIMAL)
        .when(value.rlike(_BOOLEAN_PATTERN), _TRUTH)
        .when(value.isNotNull(), _OTHER)
    )


def try_parse_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a decimal number."""
    return F.when(F.trim(text).rlike(_DECIMAL_PATTERN), text).cast("double")


def resolve_type_name(type_flags: Column) -> Column:
    """Return the first of bigint, double, boolean and string that is compatible with all of ``type_flags``."""
    return (
        F.when(type_flags == _WHOLE, "bigint")
        .when(type_flags.isin(_DECIMAL, _WHOLE | _DECIMAL), "double")
        .when(type_flags == _TRUTH, "boolean")
        .otherwise("string")
    )


def infer_types(df: DataFrame, keep_text: Sequence[str] = ()) -> DataFrame:
    """Cast each string column to the type that fits all its values, inferred in one pass over the table.

    Nulls are ignored. Dates, ``keep_text`` columns and columns with leading zeros, such as ``007``, remain strings.
    """
    candidate_cols = [name for name in text_columns(df) if name not in keep_text]
    if not candidate_cols:
        return df
    type_flags = (
        F.when(text.rlike(_LEADING_ZERO_PATTERN), _OTHER).otherwise(
            infer_type_flag(text)
        )
        for text in map(column, candidate_cols)
    )
    inferred_types = df.agg(
        *(resolve_type_name(F.bit_or(type_flag)) for type_flag in type_flags)
    ).first()
    return df.withColumns(
        {
            name: F.trim(column(name)).cast(dtype)
            for name, dtype in zip(candidate_cols, inferred_types)
            if dtype != "string"
        }
    )
