"""Projections and filters that standardize each source with a typed employee number (``emplid``) and a status.

A missing key or rule column raises an error, because it would silently change statuses. A missing
pass-through column is filled with nulls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from musterbook.functions.parsing import (
    contract_date,
    employee_number,
    flag,
    utc_timestamp_lit,
)
from musterbook.functions.states import (
    DIRECTORY_ID_SENTINELS,
    KEEP,
    REVOKE,
    account_state,
    badge_state,
    contract_state,
)
from musterbook.functions.text import as_text
from musterbook.operators.cleanse import drop_sentinel_keys, require_columns
from musterbook.operators.skew import add_key_count


@dataclass(frozen=True)
class Sources:
    """The three standardized sources and the as-of date used to evaluate contract status."""

    contracts: DataFrame
    badges: DataFrame
    accounts: DataFrame
    as_of: dt.date


def standardize_contracts(
    silver_df: DataFrame,
    as_of: dt.date,
    date_formats: Sequence[str] = (),
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return contracts with typed IDs and dates, their status on ``as_of``, and the ``keep`` columns."""
    resolver = _ColumnResolver(
        silver_df, "contracts", required=("id", "contract_status", "expire_date")
    )
    typed_df = silver_df.select(
        employee_number(resolver.text("id")).alias("emplid"),
        resolver.text("account_no").alias("account_no"),
        resolver.text("contract_status").alias("contract_status"),
        contract_date(resolver.text("begin_date"), date_formats).alias("begin_date"),
        contract_date(resolver.text("expire_date"), date_formats).alias("expire_date"),
        resolver.text("description").alias("empowhr_description"),
        *keep,
    )
    return with_contract_status(typed_df, F.lit(as_of))


def with_contract_status(contracts: DataFrame, as_of: Column) -> DataFrame:
    """Set ``empowhr_status`` to each typed contract's status on ``as_of``."""
    return contracts.withColumn(
        "empowhr_status",
        contract_state(F.col("contract_status"), F.col("expire_date"), as_of),
    )


def flag_duplicates(contracts: DataFrame) -> DataFrame:
    """Add the contract count per emplid and a duplicate flag. Null emplids are counted as a single key."""
    return with_duplicate_flag(
        add_key_count(contracts, ["emplid"], "empowhr_duplicate_count")
    )


def with_duplicate_flag(df: DataFrame) -> DataFrame:
    """Derive ``is_duplicate_emplid`` from an existing ``empowhr_duplicate_count`` column."""
    return df.withColumn(
        "is_duplicate_emplid", flag(F.col("empowhr_duplicate_count") > 1)
    )


def standardize_badges(
    silver_df: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return badge records with a typed ID, one of four statuses, and the ``keep`` columns."""
    resolver = _ColumnResolver(
        silver_df, "badges", required=("employee_id", "current_issuance_status")
    )
    passthrough_cols = (
        "last_name",
        "first_name",
        "middle_name",
        "employment_status",
        "org_association_category",
        "current_issuance_status",
        "upn",
        "mission_area",
    )
    return silver_df.select(
        employee_number(resolver.text("employee_id")).alias("emplid"),
        *(resolver.text(name).alias(name) for name in passthrough_cols),
        badge_state(resolver.text("current_issuance_status")).alias("piv_status"),
        *keep,
    )


def standardize_directory(
    directory: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return accounts with a typed ID, a status and the ``keep`` columns, dropping those with a sentinel ID."""
    resolver = _ColumnResolver(
        directory,
        "directory",
        required=("employeeid", "accountdisabled", "description"),
    )
    return drop_sentinel_keys(directory, "employeeid", DIRECTORY_ID_SENTINELS).select(
        employee_number(resolver.text("employeeid")).alias("emplid"),
        *(
            resolver.text(name).alias(name)
            for name in ("displayname", "samaccountname", "userprincipalname")
        ),
        resolver.text("description").alias("ad_description"),
        resolver.time("lastlogon").alias("ad_last_logon"),
        resolver.time("accountlastmodified").alias("ad_last_modified"),
        account_state(resolver.text("accountdisabled")).alias("ad_account_status"),
        resolver.time("ingest_date").alias("ad_ingest_date"),
        *keep,
    )


def standardize_reviews(decisions: DataFrame) -> DataFrame:
    """Return closed access reviews with a typed ID and an ``is_revoked`` flag."""
    return decisions.filter(F.col("decision").isin(KEEP, REVOKE)).select(
        "review_id",
        employee_number(F.col("employee_id")).alias("emplid"),
        "decided_at",
        (F.col("decision") == REVOKE).alias("is_revoked"),
    )


def get_account_owner(employee_id: Column) -> Column:
    """Parse a raw account's emplid as ``standardize_directory`` does. Sentinel and invalid IDs return null."""
    return F.when(
        ~employee_id.isin(*DIRECTORY_ID_SENTINELS), employee_number(employee_id)
    )


def unlinked_accounts(directory: DataFrame) -> DataFrame:
    """Return raw accounts that have no valid employee number and are therefore excluded from the report."""
    return directory.filter(get_account_owner(F.col("employeeid")).isNull())


def get_ingest_date(silver_df: DataFrame) -> Column:
    """Return a silver table's ingestion timestamp, or null if the column is missing."""
    return _ColumnResolver(silver_df, "silver", required=()).time("ingest_date")


class _ColumnResolver:
    """Resolves a table's columns case-insensitively, returning null for missing columns."""

    def __init__(self, df: DataFrame, table: str, required: Sequence[str]):
        self.fields = {
            field.name.lower(): field
            for field in require_columns(df, required, table).schema
        }

    def text(self, name: str) -> Column:
        field = self.fields.get(name)
        return (
            as_text(F.col(field.name), field.dataType)
            if field
            else F.lit(None).cast("string")
        )

    def time(self, name: str) -> Column:
        """Return the column as a UTC ``timestamp_ntz``, with null for unparseable values."""
        field = self.fields.get(name)
        if field and isinstance(field.dataType, TimestampNTZType):
            return F.col(field.name)
        if field and isinstance(field.dataType, TimestampType):
            return F.timestamp_add(
                "MICROSECOND",
                F.unix_micros(field.name),
                utc_timestamp_lit(dt.datetime(1970, 1, 1)),
            )
        return self.text(name).try_cast("timestamp_ntz")
