"""Data quality checks that report source rows with invalid IDs or dates so they can be corrected at the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.config import CONTRACT_COLUMNS, FeedConfig
from musterbook.functions.parsing import contract_date, employee_number
from musterbook.functions.states import DIRECTORY_ID_SENTINELS
from musterbook.functions.text import column
from musterbook.operators.cleanse import select_available, union_sources
from musterbook.plans.ingest.silver import clean_rows

_LINEAGE_COLUMNS = ("source_folder",)


def find_invalid_rows(
    bronze_tables: Mapping[str, DataFrame], directory: DataFrame, feeds: FeedConfig
) -> DataFrame:
    """Return each invalid row with its ``table_name``, ``source_folder``, ``problems`` and the record as JSON.

    Roster and badge rows are validated after silver cleaning; directory rows are validated as is.
    """
    accounts = _apply_checks(
        directory,
        "directory_accounts",
        _build_id_checks(F.col("employeeid"), DIRECTORY_ID_SENTINELS),
    )
    return union_sources([accounts, checked_rows(bronze_tables, feeds)]).filter(
        F.size("problems") > 0
    )


def checked_rows(
    bronze_tables: Mapping[str, DataFrame], feeds: FeedConfig
) -> DataFrame:
    """Return all non-blank roster and badge rows, valid or not, with the same schema as ``find_invalid_rows``."""
    checked_dfs = []
    for name, raw_df in bronze_tables.items():
        if name == feeds.contract_table:
            roster = clean_rows(
                select_available(raw_df, CONTRACT_COLUMNS + _LINEAGE_COLUMNS),
                feeds,
                _LINEAGE_COLUMNS,
            )
            checked_dfs.append(
                _apply_checks(
                    roster,
                    name,
                    _build_id_checks(_text(roster, "id"))
                    | _build_date_checks(roster, feeds),
                )
            )
        elif name in feeds.badge_tables:
            badges = clean_rows(raw_df, feeds, _LINEAGE_COLUMNS)
            checked_dfs.append(
                _apply_checks(
                    badges, name, _build_id_checks(_text(badges, "employee_id"))
                )
            )
    return union_sources(checked_dfs)


def count_problems(invalid_df: DataFrame) -> DataFrame:
    """Count ``bad_rows`` per table, folder and problem. A row is counted once for each check it fails."""
    problems = invalid_df.select(
        "table_name", "source_folder", F.explode("problems").alias("problem")
    )
    return problems.groupBy(*problems.columns).agg(F.count("*").alias("bad_rows"))


def _build_id_checks(
    id_col: Column, sentinels: Sequence[str] = ("",)
) -> dict[str, Column]:
    is_missing = id_col.isNull() | id_col.isin(*sentinels)
    return {
        "id_missing": is_missing,
        "id_invalid": ~is_missing & employee_number(id_col).isNull(),
    }


def _build_date_checks(roster: DataFrame, feeds: FeedConfig) -> dict[str, Column]:
    begin, expire = (
        contract_date(_text(roster, name), feeds.date_formats)
        for name in ("begin_date", "expire_date")
    )
    return {
        "begin_invalid": begin.isNull(),
        "expire_invalid": expire.isNull(),
        "dates_reversed": begin > expire,
    }


def _apply_checks(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    failed_checks = F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in checks.items()
            )
        ),
        "",
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        _text(df, "source_folder").alias("source_folder"),
        failed_checks.alias("problems"),
        F.to_json(F.struct(*map(column, df.columns))).alias("record"),
    )


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")
