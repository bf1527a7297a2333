"""Bulk import a table into bronze, such as a full extract or a table from a previous installation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterbook.operators import cleanse
from musterbook.plans.exports.layout import RENAMED_COLUMNS
from musterbook.sources.warehouse import Warehouse


def normalize_table(raw_df: DataFrame) -> DataFrame:
    """Normalize null tokens, drop empty and unnamed columns, and sanitize column names, as a file load does."""
    cleaned = cleanse.drop_empty_columns(
        cleanse.normalize_nulls(cleanse.drop_unnamed_columns(raw_df))
    )
    sanitized = cleanse.sanitize_columns(cleaned)
    return sanitized.toDF(
        *(RENAMED_COLUMNS.get(name.lower(), name.lower()) for name in sanitized.columns)
    )


def import_table(
    warehouse: Warehouse,
    table_name: str,
    raw_df: DataFrame,
    source_folder: str | None = None,
) -> int:
    """Overwrite a bronze table's rows for the source folders in ``raw_df`` and return the table's new row count.

    Args:
        source_folder: the folder to assign to all rows. If omitted, the input needs a ``source_folder`` column.
    """
    df = normalize_table(raw_df)
    if not df.columns:
        raise cleanse.SchemaError("no named column holds a value")
    if source_folder is not None:
        df = cleanse.tag_source(df, "source_folder", source_folder)
    cleanse.require_columns(df, ["source_folder"], table_name)
    warehouse.bronze(table_name).replace_keys(df, df)
    return warehouse.bronze(table_name).read().count()
