"""Predefined queries over the ``export_files`` table of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.exports import layout, screening
from musterbook.sources import exports
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every CSV export, including headers.

    No schema is required, so it can inspect files from any office.
    """
    return _with_version_id(exports.scan_csv(_read_files(spark, data_dir)))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell on the first sheet of every spreadsheet export.

    Cells use the same schema as in the CSV scan.
    """
    return _with_version_id(exports.scan_workbooks(_read_files(spark, data_dir)))


def tidy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each export are kept on load, and their output names.

    Use it to find out why a column was dropped or renamed.
    """
    return _with_version_id(layout.profile_columns(_read_records(spark, data_dir)))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and numeric range of each column in the valid exports.

    Bronze stores values as strings, so type changes show up here instead.
    """
    return _with_version_id(layout.infer_column_types(_read_records(spark, data_dir)))


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every export and write the rejected ones to a quarantine table.

    This allows offices to be notified before a load fails.
    """
    dataset = Dataset(spark, data_dir)
    quarantine = Warehouse.empty(dataset).table("quarantine", "exports")
    return screening.validate_exports(
        screening.profile_exports(dataset.archive()), quarantine
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed between consecutive exports of a feed.

    A removed column is silently filled with nulls in bronze.
    """
    dataset = Dataset(spark, data_dir)
    return screening.schema_drift(
        screening.profile_exports(dataset.archive()), dataset.feeds.routes
    )


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).archive().pieces()


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_records(_read_files(spark, data_dir))


def _with_version_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file_id", "version_id")
