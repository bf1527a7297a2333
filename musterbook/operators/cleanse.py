"""Clean, align and union tables from manually created exports.

Every step is a projection or a filter, except ``drop_empty_columns``, which scans the table once.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from musterbook.functions.parsing import utc_timestamp_lit
from musterbook.functions.text import (
    INVALID_NAME_CHARS_PATTERN,
    NULL_TOKENS,
    UNNAMED,
    as_text,
    column,
    column_name_key,
    quoted,
    nullify_tokens,
)

_FLOAT_TYPES = (DoubleType, FloatType)
_BLANK_HEADER_PATTERN = re.compile(r"_c\d+")


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has column names that cannot be stored."""


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` if any of ``required_cols`` is missing."""
    existing_cols = {column_name_key(name) for name in df.columns}
    if missing_cols := [
        name for name in required_cols if column_name_key(name) not in existing_cols
    ]:
        raise SchemaError(
            f"{table_name} lacks the required column(s) {', '.join(missing_cols)}; it has {', '.join(df.columns)}"
        )
    return df


def add_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add a typed null column for each of ``fields`` missing from ``df``."""
    existing_cols = {column_name_key(name) for name in df.columns}
    missing_cols = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in fields
        if column_name_key(f.name) not in existing_cols
    ]
    return df.select("*", *missing_cols) if missing_cols else df


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return add_missing_columns(spark.range(1).limit(0).drop("id"), fields)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist, in the given order. If ``columns`` is empty, return ``df`` unchanged."""
    existing_cols = set(df.columns)
    return (
        df.select([column(name) for name in columns if name in existing_cols])
        if columns
        else df
    )


def normalize_nulls(
    df: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Replace empty strings and null tokens such as ``N/A`` with null."""
    return df.withColumns(
        {
            name: nullify_tokens(column(name), ("", *null_tokens))
            for name in text_columns(df)
        }
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null or NaN in every row."""
    value_counts = df.agg(
        *(F.count_if(has_value(field)) for field in df.schema)
    ).first()
    return df.select(
        [column(name) for name, count in zip(df.columns, value_counts) if count]
    )


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose header was blank or contains ``unnamed``, even if they hold data."""
    named_cols = [
        name
        for name in df.columns
        if UNNAMED not in name.lower() and not _BLANK_HEADER_PATTERN.fullmatch(name)
    ]
    return df.select([column(name) for name in named_cols])


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace invalid characters in column names; raise ``SchemaError`` if this yields empty or duplicate names."""
    names = [
        re.sub(INVALID_NAME_CHARS_PATTERN, "_", name).strip("_") for name in df.columns
    ]
    name_counts = Counter(column_name_key(name) for name in names)
    if invalid_cols := [
        old
        for old, new in zip(df.columns, names)
        if not new or name_counts[column_name_key(new)] > 1
    ]:
        raise SchemaError(
            f"these headers give empty or clashing column names: {invalid_cols}"
        )
    return df.toDF(*names)


def trim_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Trim spaces from all string columns not in ``exclude``. Tabs and non-breaking spaces are preserved."""
    return df.withColumns(
        {name: F.trim(column(name)) for name in text_columns(df) if name not in exclude}
    )


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, with numbers in plain decimal notation and NaN as null."""
    non_string_fields = [
        field for field in df.schema if not isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            field.name: as_text(column(field.name), field.dataType)
            for field in non_string_fields
        }
    )


def has_value(field: StructField) -> Column:
    """Return true where the column is neither null nor NaN. An empty string counts as a value."""
    value = column(field.name)
    return (
        value.isNotNull() & ~F.isnan(value)
        if isinstance(field.dataType, _FLOAT_TYPES)
        else value.isNotNull()
    )


def drop_blank_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows where every column not in ``ignore`` is null or NaN."""
    checked_cols = [quoted(name) for name in df.columns if name not in ignore]
    return df.dropna(how="all", subset=checked_cols) if checked_cols else df.limit(0)


def drop_sentinel_keys(df: DataFrame, key: str, sentinels: Sequence[str]) -> DataFrame:
    """Drop rows whose key is null or, cast to string, exactly matches a missing-value sentinel."""
    return df.filter(~column(key).cast("string").isin(*sentinels))


def add_ingest_date(df: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Add the run timestamp as the last column, ``ingest_date``."""
    return df.drop("ingest_date").withColumn(
        "ingest_date", utc_timestamp_lit(ingested_at)
    )


def tag_source(df: DataFrame, output_col: str, tag: str) -> DataFrame:
    """Append a literal column that identifies the source of the rows."""
    return df.drop(output_col).withColumn(output_col, F.lit(tag))


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    Columns keep the order in which they first appear. Columns with conflicting types are cast to string;
    Spark's implicit coercion would pick the numeric type and then fail on the first non-numeric value.
    """
    dfs = list(dfs)
    column_types = {
        (column_name_key(field.name), field.dataType.simpleString())
        for df in dfs
        for field in df.schema
    }
    conflicting_cols = {
        name
        for name, type_count in Counter(name for name, _ in column_types).items()
        if type_count > 1
    }
    aligned_dfs = (_widen_to_string(df, conflicting_cols) for df in dfs)
    return reduce(_union_pair, aligned_dfs)


def _union_pair(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Union by position if the columns already align, since Spark takes minutes to plan a very wide union by name."""
    if lower.dtypes[: len(upper.columns)] == upper.dtypes:
        return add_missing_columns(upper, lower.schema).union(lower)
    return upper.unionByName(lower, allowMissingColumns=True)


def _widen_to_string(df: DataFrame, names: set[str]) -> DataFrame:
    """Cast the named columns to string without losing values, including infinities."""
    widened_cols = {
        f.name: F.coalesce(
            as_text(column(f.name), f.dataType),
            F.when(has_value(f), column(f.name).cast("string")),
        )
        for f in df.schema
        if column_name_key(f.name) in names and not isinstance(f.dataType, StringType)
    }
    return df.withColumns(widened_cols) if widened_cols else df


def row_counts(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Count rows in several tables in one job, returning ``table_name``, the ``by`` columns and ``row_count``."""
    return union_sources(
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
