"""Infer each export's schema and validate that the file can be loaded.

All functions take the ``records`` of many files at once, as returned by ``read_records``. Cells are aggregated
map-side, so only one row per file and column is shuffled. A file may be split into chunks that each
repeat its header; their counts are summed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.text import (
    UNNAMED,
    sanitize_column_name,
    quoted,
    nullify_tokens,
)
from musterbook.operators.inference import (
    NUMERIC_TYPES,
    try_parse_double,
    resolve_type_name,
    infer_type_flag,
)
from musterbook.operators.skew import lookup_join
from musterbook.sources.exports import is_present

OK = "ok"
KEPT = "kept"

# Sanitized headers that are stored under a different column name.
RENAMED_COLUMNS = {"account_#": "account_no"}


def profile_columns(records: DataFrame) -> DataFrame:
    """Return one row per file and column with its header, value count, status (``fate``) and, if kept, output names.

    A column with no values is marked ``empty``; one without a valid header is marked ``unnamed``.
    """
    is_readable = F.count("error").over(Window.partitionBy("file_id")) == 0
    columns = (
        _describe_columns(records)
        .withColumn("is_readable", is_readable)
        .filter("occurs AND is_readable")
    )
    return columns.select(
        "file_id",
        "col_idx",
        "header",
        "value_count",
        "fate",
        "column_name",
        "table_column",
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer a type that fits all values of each kept column in valid files, with min and max for numeric columns."""
    files = _compute_verdicts(
        records, details=("column_name", "kinds", "min_number", "max_number")
    )
    is_numeric = F.col("data_type").isin(*NUMERIC_TYPES)
    return (
        files.filter(F.col("verdict") == OK)
        .select("file_id", F.inline("kept"))
        .withColumn("data_type", resolve_type_name(F.col("kinds")))
        .select(
            "file_id",
            "column_name",
            "data_type",
            F.when(is_numeric, F.col("min_number")).alias("min_number"),
            F.when(is_numeric, F.col("max_number")).alias("max_number"),
        )
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict``: ``unreadable``, ``no_data``, ``bad_header`` or ``ok``.

    Rejected files have a ``reason``. Accepted files have a ``row_count``, a ``column_count`` and
    ``columns``, which maps each table column to its index in the file's records.
    """
    is_ok = F.col("verdict") == OK
    return _compute_verdicts(records, details=("col_idx",)).select(
        "file_id",
        "verdict",
        "reason",
        F.when(is_ok, F.col("data_rows")).otherwise(0).alias("row_count"),
        F.when(is_ok, F.size("kept")).otherwise(0).alias("column_count"),
        F.when(is_ok, F.map_from_entries("kept")).alias("columns"),
    )


def promote_header(
    records: DataFrame, files: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the data rows of accepted ``files``, using ``column_mapping`` (table column to file column).

    Columns are resolved against each file's own header. Null tokens and missing columns become null.
    ``source_folder`` always holds the file's folder. The records of a large file stay distributed across tasks.
    """
    source_columns = F.from_json(
        F.lit(json.dumps(list(column_mapping.values()))), "array<string>"
    )
    indices = F.transform(
        source_columns, lambda name: F.try_element_at("columns", name)
    )
    layouts = files.select("file_id", "source_folder", indices.alias("places"))
    data_rows = lookup_join(
        records.filter(F.col("row_idx") > F.col("header_row")), layouts, ["file_id"]
    )
    aligned_cells = F.transform(
        "places", lambda idx: nullify_tokens(F.get("cells", idx))
    )
    aligned_rows = data_rows.filter(F.col("places").isNotNull()).select(
        aligned_cells.alias("_placed"), "source_folder"
    )
    exprs = {name: f"_placed[{idx}]" for idx, name in enumerate(column_mapping)} | {
        "source_folder": "source_folder"
    }
    return aligned_rows.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )


def _compute_verdicts(records: DataFrame, details: Sequence[str]) -> DataFrame:
    """Return each file's ``verdict``, ``reason`` and ``kept`` (the name and ``details`` of each kept column)."""
    kept_column = F.when(F.col("fate") == KEPT, F.struct("table_column", *details))
    files = (
        _describe_columns(records)
        .groupBy("file_id")
        .agg(
            F.max("error").alias("error"),
            F.max("data_rows").alias("data_rows"),
            F.collect_list(kept_column).alias("kept"),
        )
    )
    names = F.col("kept.table_column")
    rejection_rules = (
        ("unreadable", F.col("error").isNotNull(), F.col("error")),
        ("no_data", F.size(names) == 0, F.lit("no named column holds a value")),
        (
            "bad_header",
            F.array_contains(names, ""),
            F.lit("a header gives an empty column name"),
        ),
        (
            "bad_header",
            F.size(F.array_distinct(names)) < F.size(names),
            F.lit("two headers give one column name"),
        ),
    )
    return files.withColumns(
        {
            "verdict": F.coalesce(
                *(
                    F.when(condition, verdict)
                    for verdict, condition, _ in rejection_rules
                ),
                F.lit(OK),
            ),
            "reason": F.coalesce(
                *(F.when(condition, reason) for _, condition, reason in rejection_rules)
            ),
        }
    )


def _describe_columns(records: DataFrame) -> DataFrame:
    """Return each column's statistics, status and output names. Spark prunes aggregates the caller does not use."""
    header = F.col("header")
    duplicate_idx = (
        F.row_number().over(Window.partitionBy("file_id", "header").orderBy("col_idx"))
        - 1
    )
    column_status = (
        F.when(F.col("value_count") == 0, "empty")
        .when(header.isNull() | F.lower(header).contains(UNNAMED), "unnamed")
        .otherwise(KEPT)
    )
    return (
        _aggregate_cells(records)
        .withColumns(
            {
                "fate": column_status,
                "numbered": F.concat_ws(
                    ".", header, F.when(duplicate_idx > 0, duplicate_idx)
                ),
            }
        )
        .withColumn(
            "column_name",
            F.when(F.col("fate") == KEPT, sanitize_column_name(F.col("numbered"))),
        )
        .withColumn("table_column", _to_table_column_name(F.col("column_name")))
    )


def _to_table_column_name(name: Column) -> Column:
    lowered = F.lower(name)
    return F.coalesce(
        *(F.when(lowered == old, new) for old, new in RENAMED_COLUMNS.items()), lowered
    )


def _aggregate_cells(records: DataFrame) -> DataFrame:
    """Aggregate cells by file and column. Title rows and errors get a null ``col_idx``, so no file is dropped."""
    row_idx = F.col("row_idx")
    header_idx = F.col("header_row")
    cell = F.col("cell")
    cells = records.select(
        "*",
        F.posexplode_outer(F.when(row_idx >= header_idx, F.col("cells"))).alias(
            "col_idx", "cell"
        ),
    )
    value = F.when(row_idx > header_idx, nullify_tokens(cell))
    # Put string columns in the grouping key so the pass over all cells uses a hash aggregate, not a sort aggregate.
    partial_aggs = cells.groupBy(
        "file_id",
        "col_idx",
        "error",
        F.when(row_idx == header_idx, cell).alias("header"),
    ).agg(
        F.bool_or(F.col("col_idx").isNotNull() & is_present(cell)).alias("occurs"),
        F.count_if(row_idx > header_idx).alias("data_rows"),
        F.count(value).alias("value_count"),
        F.bit_or(infer_type_flag(value)).alias("kinds"),
        F.min(try_parse_double(value)).alias("min_number"),
        F.max(try_parse_double(value)).alias("max_number"),
    )
    agg_funcs = {
        "error": F.max,
        "header": F.max,
        "occurs": F.bool_or,
        "data_rows": F.sum,
        "value_count": F.sum,
        "kinds": F.bit_or,
        "min_number": F.min,
        "max_number": F.max,
    }
    by_column = partial_aggs.repartition("file_id").groupBy("file_id", "col_idx")
    return by_column.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
