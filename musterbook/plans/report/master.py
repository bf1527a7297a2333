"""The status report: contracts left-joined to badges and accounts on employee number.

The grain is one row per contract, badge and account combination, so multiple matches fan out to multiple rows per
person. Every contract is included; badges and accounts without a matching contract are excluded.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.rules import (
    Predicates,
    overall_status,
    review_notes,
    build_row_predicates,
)
from musterbook.operators.cleanse import select_available
from musterbook.operators.skew import salted_left_join
from musterbook.plans.report.standardize import (
    Sources,
    get_ingest_date,
    standardize_badges,
    standardize_contracts,
    standardize_directory,
    with_duplicate_flag,
)
from musterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The published columns. Downstream consumers depend on this order.
REPORT_COLUMNS = (
    "emplid",
    "last_name",
    "first_name",
    "account_no",
    "org_association_category",
    "mission_area",
    "empowhr_description",
    "begin_date",
    "expire_date",
    "ad_last_logon",
    "ad_last_modified",
    "empowhr_status",
    "piv_status",
    "ad_account_status",
    "overall_status",
    "review_notes",
    "contract_status",
    "current_issuance_status",
    "ad_description",
    "upn",
    "samaccountname",
    "missing_usaccess",
    "missing_ad",
    "is_duplicate_emplid",
    "empowhr_duplicate_count",
    "empowhr_ingest_date",
    "usaccess_ingest_date",
    "ad_ingest_date",
)


def build_report_sources(
    contracts: DataFrame,
    badges: DataFrame,
    directory: DataFrame,
    as_of: dt.date,
    date_formats: Sequence[str] = (),
) -> Sources:
    """Standardize the two silver tables and the directory, keeping their ingestion timestamps."""
    contract_ingest_date = get_ingest_date(contracts).alias("empowhr_ingest_date")
    return Sources(
        standardize_contracts(
            contracts, as_of, date_formats, keep=[contract_ingest_date]
        ),
        standardize_badges(
            badges, keep=[get_ingest_date(badges).alias("usaccess_ingest_date")]
        ),
        standardize_directory(directory),
        as_of,
    )


def load_stored_sources(
    warehouse: Warehouse, directory: DataFrame, as_of: dt.date
) -> Sources:
    """Read the warehouse's silver tables and standardize them with ``build_report_sources``."""
    contracts = warehouse.contracts.read()
    badges = warehouse.badges.read()
    return build_report_sources(
        contracts, badges, directory, as_of, warehouse.feeds.date_formats
    )


def join_sources(sources: Sources) -> DataFrame:
    """Left-join badges and accounts to contracts, and add the contract count per emplid.

    Accounts join directly to contracts, so they match even without a badge. Salting spreads skewed keys, such as
    placeholder IDs, across tasks.
    """
    right_dfs = [
        select_available(df, REPORT_COLUMNS)
        for df in (sources.badges, sources.accounts)
    ]
    return with_duplicate_flag(
        salted_left_join(
            sources.contracts, right_dfs, "emplid", count_as="empowhr_duplicate_count"
        )
    )


def flag_missing(joined_df: DataFrame, predicates: Predicates) -> DataFrame:
    """Add 0/1 flags for contracts with no matching badge or no matching account."""
    return joined_df.withColumns(
        {
            "missing_usaccess": flag(predicates["no_badge"]),
            "missing_ad": flag(predicates["no_account"]),
        }
    )


def classify(joined_df: DataFrame, predicates: Predicates) -> DataFrame:
    """Add the ``overall_status`` and ``review_notes`` columns."""
    return joined_df.withColumns(
        {
            "overall_status": overall_status(predicates),
            "review_notes": review_notes(predicates),
        }
    )


def build_report(sources: Sources) -> DataFrame:
    """Join and classify the output of ``build_report_sources``, and select the published columns."""
    predicates = build_row_predicates(F.lit(sources.as_of))
    return classify(flag_missing(join_sources(sources), predicates), predicates).select(
        *REPORT_COLUMNS
    )


def master_status(
    contracts: DataFrame, badges: DataFrame, directory: DataFrame, as_of: dt.date
) -> DataFrame:
    """Build the report for ``as_of`` from silver contracts, silver badges and the directory."""
    return build_report(build_report_sources(contracts, badges, directory, as_of))


def publish_report(
    warehouse: Warehouse, directory: DataFrame, as_of: dt.date
) -> DataFrame:
    """Overwrite the stored report with one built from the warehouse's silver tables, and return it."""
    row_count = warehouse.report.materialize(
        build_report(load_stored_sources(warehouse, directory, as_of)), as_of
    )
    log.info("published %d report row(s) for %s", row_count, as_of)
    return warehouse.report.read()
