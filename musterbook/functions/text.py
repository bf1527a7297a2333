"""Helpers for string values and column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Cell values treated as null in an export (exact match), taken from the pandas default ``na_values``.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches runs of characters that table formats do not allow in column names.
INVALID_NAME_CHARS_PATTERN = "[ ,;{}()\n\t=]+"

# A header containing this word (case-insensitive) is a spreadsheet artifact, not a real column.
UNNAMED = "unnamed"

_MAX_SAFE_INTEGER = float(2**53)
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_name_key(name: str) -> str:
    """Return a comparison key matching Spark's case-insensitive column resolution, including for the dotless i."""
    return "".join(
        char.upper().lower() if len(char.upper()) == 1 else char for char in name
    )


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def nullify_tokens(
    value: Column, null_tokens: Sequence[Column | str] = NULL_TOKENS
) -> Column:
    """Replace values that exactly match one of ``null_tokens`` with null."""
    return F.when(~value.isin(*null_tokens), value)


def sanitize_column_name(header: Column) -> Column:
    """Convert a header to a valid column name, e.g. ``'Cost (USD)'`` to ``'Cost_USD'``."""
    return F.btrim(
        F.regexp_replace(header, INVALID_NAME_CHARS_PATTERN, "_"), F.lit("_")
    )


def folded(text: Column | str) -> Column:
    """Normalize text for cross-system comparison: trim spaces, lowercase, and convert ``''`` to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def concat_sorted(values: Column) -> Column:
    """Sort an array of strings and join the elements with commas."""
    return F.array_join(F.sort_array(values), ",")


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value of any type to string, using plain decimal notation for floating-point numbers."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return decimal_text(value.cast("double"))
    return value.cast("string")


def decimal_text(number: Column) -> Column:
    """Format a double as the shortest round-trip decimal string with no exponent. NaN and infinity become null.

    A plain cast would format ``12345678.0`` as ``1.2345678E7``, which is not a valid employee number.
    """
    magnitude = F.abs(number)
    in_safe_range = magnitude < _MAX_SAFE_INTEGER
    return (
        F.when(
            in_safe_range & (number == F.rint(number)),
            number.cast("long").cast("string"),
        )
        .when(
            in_safe_range,
            F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL_FORMAT)),
        )
        .when(magnitude < float("inf"), _format_large_integer(number))
    )


def _format_large_integer(number: Column) -> Column:
    """Format a large double with the fewest significant digits that round-trip, zero-padded to its magnitude."""
    sig15, sig16, sig17 = (
        F.format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    )
    scientific = (
        F.when(sig15.cast("double") == number, sig15)
        .when(sig16.cast("double") == number, sig16)
        .otherwise(sig17)
    )
    width = F.substring_index(scientific, "e", -1).cast("int") + F.when(
        number < 0, 2
    ).otherwise(1)
    return F.rpad(F.regexp_replace(scientific, r"\.|e.*", ""), width, F.lit("0"))
