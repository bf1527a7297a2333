"""Incrementally refresh the report between full rebuilds, assuming contract and badge data are unchanged."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.states import contract_state
from musterbook.operators.skew import semi_join
from musterbook.plans.directory.changes import (
    ACCOUNT_KEY,
    apply_changes,
    get_latest_updates,
    get_pending_changes,
    get_upsert_rows,
)
from musterbook.plans.report.master import build_report, load_stored_sources
from musterbook.plans.report.standardize import Sources, get_account_owner
from musterbook.session import map_concurrently
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import Location, scratch, stage, stage_with_count


def refresh_report(warehouse: Warehouse, updates: DataFrame, as_of: dt.date) -> int:
    """Apply directory ``updates`` and refresh the stored report to ``as_of``, rewriting only affected people.

    The result matches a full rebuild. The report is written before the account table, so if the job fails between
    the two writes, the changes remain pending and are reapplied on retry. Returns the number of emplids
    rewritten, which is 0 when a completed refresh is rerun.
    """
    accounts = warehouse.accounts.read()
    with scratch(warehouse.spark) as scratch_dir:
        changes, change_count = stage_with_count(
            get_pending_changes(accounts, get_latest_updates(updates)),
            scratch_dir / "changes",
        )
        sources = load_stored_sources(
            warehouse, apply_changes(accounts, changes, scratch_dir / "merge"), as_of
        )
        owners = get_affected_owners(accounts, changes, scratch_dir / "owners")
        affected = owners.union(
            _get_emplids_with_contract_status_change(
                sources.contracts, warehouse.report.as_of()
            )
        )
        people, people_count = stage_with_count(
            affected.distinct(), scratch_dir / "people"
        )
        if people_count:
            warehouse.report.replace_keys(
                people,
                build_report(_filter_sources_by_people(sources, people, scratch_dir)),
                as_of=as_of,
            )
        if change_count:
            warehouse.accounts.replace_keys(changes, get_upsert_rows(changes))
    return people_count


def get_affected_owners(
    accounts: DataFrame, changes: DataFrame, scratch_dir: Location | None = None
) -> DataFrame:
    """Return the emplids that own a changed account before or after the change. May contain duplicates."""
    previous_ids = semi_join(
        accounts.select(*ACCOUNT_KEY, "employeeid"), changes, ACCOUNT_KEY, scratch_dir
    ).select("employeeid")
    employee_ids = previous_ids.union(changes.select("employeeid"))
    return employee_ids.select(
        get_account_owner(F.col("employeeid")).alias("emplid")
    ).dropna()


def _filter_sources_by_people(
    sources: Sources, people: DataFrame, scratch_dir: Location
) -> Sources:
    """Filter each source to ``people`` and stage it so that the report's joins avoid full table scans."""

    def filter_source(name: str) -> DataFrame:
        return stage(
            semi_join(
                getattr(sources, name), people, ["emplid"], scratch_dir / f"{name}_keys"
            ),
            scratch_dir / name,
        )

    return replace(
        sources,
        **map_concurrently(
            scratch_dir.spark, ("contracts", "badges", "accounts"), filter_source
        ),
    )


def _get_emplids_with_contract_status_change(
    contracts: DataFrame, report_date: dt.date | None
) -> DataFrame:
    """Return emplids (including null) with a contract status change since ``report_date``, or all if it is None."""
    if report_date is None:
        return contracts.select("emplid")
    previous_status = contract_state(
        F.col("contract_status"), F.col("expire_date"), F.lit(report_date)
    )
    return contracts.filter(F.col("empowhr_status") != previous_status).select("emplid")
