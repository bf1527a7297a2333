"""Tables produced or consumed by external systems: catalog tables, Parquet folders and bulk CSV extracts."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.session import map_concurrently

log = logging.getLogger(__name__)

# Exception types raised when a Spark job fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table by name or, if ``source`` contains a slash, the Parquet or ``.csv`` files at that path."""
    if "/" not in source:
        return spark.table(source)
    return (
        read_csv_table(spark, source)
        if source.lower().endswith(".csv")
        else spark.read.parquet(source)
    )


def scan_existing(
    spark: SparkSession,
    names: Iterable[str],
    read: Callable[[str], DataFrame],
    required: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Open each table with the ``read`` callable, such as ``spark.table``.

    A missing or unreadable table is logged and skipped, unless it is ``required``.
    """

    def try_read(name: str) -> DataFrame | None:
        try:
            return read(name)
        except (LookupError, ValueError, *SPARK_ERRORS) as error:
            if name in required:
                raise
            log.warning("skipping table %s: %s", name, str(error).partition("\n")[0])
            return None

    return {
        name: df
        for name, df in map_concurrently(spark, names, try_read).items()
        if df is not None
    }


def filter_readable_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the tables that can be read in full. Only a full scan detects corruption inside a data file."""

    def force_full_scan(name: str) -> DataFrame:
        tables[name].write.format("noop").mode("append").save()
        return tables[name]

    return scan_existing(spark, tables, force_full_scan)


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register the Parquet files at ``path`` as the external table ``namespace.table`` in the session's catalog.

    Raises:
        ValueError: if the name belongs to a view or a managed table.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by something other than an external table"
            )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=path)
        if spark.table(name).schema.simpleString() == schema.simpleString():
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet", schema)


def read_csv_table(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings.

    A blank column name becomes ``Unnamed: <index>``, and the nth duplicate of a name gets the suffix ``.n``.

    Args:
        path: a file, directory or glob pattern.
        multiline: whether a quoted field may span lines. Disable it to let Spark split large files.
    """
    options = {"escape": '"', "multiLine": multiline}
    column_names, header_counts = [], Counter()
    for col_idx, header in enumerate(
        spark.read.options(**options).csv(path).first() or ()
    ):
        deduplicated_name = (
            f"{header}.{header_counts[header]}" if header_counts[header] else header
        )
        column_names.append(deduplicated_name if header else f"Unnamed: {col_idx}")
        header_counts[header] += 1
    return spark.read.options(**options, header=True).csv(path).toDF(*column_names)
