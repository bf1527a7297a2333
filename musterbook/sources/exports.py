"""Scan export files with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from musterbook.functions.routing import CSV, WORKBOOK, file_format, header_row
from musterbook.operators.skew import anti_join
from musterbook.sources import decoders, remote
from musterbook.storage import stage_with_count

# Pickle the decoders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(remote)

_RECORD_FIELDS = [
    StructField("row_idx", IntegerType()),
    StructField("cells", ArrayType(StringType())),
    StructField("error", StringType()),
]


def read_records(files_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode ``files_df`` (``file_id``, ``file_name``, ``file_bytes``) on the executors into one row per record.

    Each row has the file's ``file_id``, ``carry`` pass-through columns, ``file_format`` and ``header_row``, plus the
    record's ``row_idx`` and ``cells``. An unreadable file ends with a row that has an ``error`` and no record data;
    other files are unaffected.
    """
    file_name = F.col("file_name")
    null_listed_file = F.lit(None).cast("struct<path: string, size_bytes: bigint>")
    file_struct = F.struct(
        (file_format(file_name) == WORKBOOK).alias("is_workbook"),
        F.col("file_bytes").alias("content"),
        (
            F.col("listed_file")
            if "listed_file" in files_df.columns
            else null_listed_file
        ).alias("listed"),
    )
    input_df = files_df.select(
        "file_id",
        *carry,
        file_format(file_name).alias("file_format"),
        header_row(file_name).alias("header_row"),
        file_struct.alias("file"),
    )
    metadata_fields = input_df.drop("file").schema.fields
    return input_df.mapInArrow(
        decoders.decode_batches, StructType(metadata_fields + _RECORD_FIELDS)
    )


def is_present(cell: Column) -> Column:
    """Return whether a cell exists in the source. Empty CSV fields count as present; blank sheet cells do not."""
    return (F.col("file_format") == CSV) | cell.isNotNull()


def scan_csv(chunks_df: DataFrame) -> DataFrame:
    """Return the cells of the CSV files in ``Archive.pieces``, with row indices relative to the whole file.

    One corrupt chunk invalidates its entire file, so split files are validated first.
    """
    chunks_df = chunks_df.filter(file_format(F.col("file_name")) == CSV)
    first_row = F.col("first_row")
    errors_df = read_records(chunks_df.filter(first_row.isNotNull())).filter(
        F.col("error").isNotNull()
    )
    corrupt_df, error_count = stage_with_count(errors_df.select("file_id"))
    records_df = read_records(
        anti_join(chunks_df, corrupt_df, ["file_id"]) if error_count else chunks_df,
        carry=["first_row"],
    )
    # Every chunk after the first starts with a copy of the header, which must not count as a row.
    has_repeated_header = F.coalesce(first_row > 0, F.lit(False))
    row_idx = F.col("row_idx")
    file_row_idx = F.when(has_repeated_header, first_row + row_idx - 1).otherwise(
        row_idx
    )
    return _explode_cells(
        records_df.filter(~has_repeated_header | (row_idx > 0)).withColumn(
            "row_idx", file_row_idx
        )
    )


def scan_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the cells of each readable workbook's first sheet."""
    return _explode_cells(
        read_records(files_df.filter(file_format(F.col("file_name")) == WORKBOOK))
    )


def _explode_cells(records_df: DataFrame) -> DataFrame:
    cells_df = records_df.select("*", F.posexplode("cells").alias("col_idx", "cell"))
    return cells_df.filter(is_present(F.col("cell"))).select(
        "file_id", "row_idx", "col_idx", "cell"
    )
