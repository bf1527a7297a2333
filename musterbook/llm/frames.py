"""Helpers for filtering and annotating DataFrames with arbitrary columns and possibly null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.operators.skew import anti_join


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_row(
    packed: DataFrame, result_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the original columns and add ``result_cols``, replacing any columns of the same name."""
    output_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    output_cols |= {
        name.lower(): value.alias(name) for name, value in (result_cols or {}).items()
    }
    return packed.select(*output_cols.values())


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids, provided their content differs.

    Keys sort by id, nulls last.
    """
    digest = F.xxhash64(*(F.xxhash64(column(name)) for name in content_cols))
    return F.struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        digest.alias("content"),
    )


def exclude_keys(df: DataFrame, key: Column, rejected_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``rejected_keys``."""
    return unpack_row(
        anti_join(pack_row(df, key=key), rejected_keys.toDF("key"), ["key"])
    )


def column_type_ddl(df: DataFrame, name: str) -> str:
    """Return a column's type as a DDL string, so ids of any type can be passed through a task."""
    return df.schema[name].dataType.simpleString()
