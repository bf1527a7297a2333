"""Derive the target table and read options from a file name. All matching is case-insensitive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORKBOOK = "workbook"
CSV = "csv"


def route_to_table(name: Column, routes: Sequence[tuple[str, str]]) -> Column:
    """Return the table of the first route whose literal substring occurs in the file name, or null if none does."""
    lower_name = F.lower(name)
    matches = (
        F.when(lower_name.contains(substring.lower()), table)
        for substring, table in routes
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def file_format(name: Column) -> Column:
    """Return ``'workbook'`` for ``.xlsx`` and ``.xls`` files, and ``'csv'`` for any other extension."""
    lower_name = F.lower(name)
    return F.when(
        lower_name.endswith(".xlsx") | lower_name.endswith(".xls"), WORKBOOK
    ).otherwise(CSV)


def header_row(name: Column) -> Column:
    """Return the zero-based header row index. The source system of ``.xls`` exports writes a title row first."""
    return F.when(F.lower(name).endswith(".xls"), 1).otherwise(0)
