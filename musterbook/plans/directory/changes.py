"""Process the directory change feed. Updates are full account records and may be late, out of order or duplicated.

An account's updates are ordered by event time, then by ``update_id``, never by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.states import DISABLED, account_state
from musterbook.operators.ordered import (
    last_per_key,
    add_running_aggregates,
    previous_row,
    collapse_runs,
)
from musterbook.operators.skew import anti_join
from musterbook.sources import schemas
from musterbook.sources.tables import Table
from musterbook.storage import Location, scratch, stage, stage_with_count

ACCOUNT_KEY = ["samaccountname"]
ACCOUNT_COLUMNS = schemas.names(schemas.DIRECTORY_ACCOUNTS)
CHANGE_ORDER_COLUMNS = ["accountlastmodified", "update_id"]

# A change to any of these columns starts a new version in the account history; a logon alone does not.
TRACKED_COLUMNS = ["employeeid", "accountdisabled", "description", "is_deleted"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each account, including deletes."""
    return last_per_key(updates, ACCOUNT_KEY, CHANGE_ORDER_COLUMNS)


def get_pending_changes(accounts: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the ``latest_updates`` that are newer than all of their account's rows, excluding no-op deletes."""
    existing = accounts.groupBy(*ACCOUNT_KEY).agg(
        F.max("accountlastmodified").alias("stored_at"), F.count("*").alias("stored")
    )
    is_newer = F.col("stored_at").isNull() | (
        F.col("accountlastmodified") > F.col("stored_at")
    )
    is_noop_delete = F.col("is_deleted") & F.col("stored").isNull()
    return (
        latest_updates.join(existing, ACCOUNT_KEY, "left")
        .filter(is_newer & ~is_noop_delete)
        .select(*latest_updates.columns)
    )


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the account rows to insert or update from ``changes``."""
    return changes.filter(~F.col("is_deleted")).select(*ACCOUNT_COLUMNS)


def apply_changes(
    accounts: DataFrame, changes: DataFrame, scratch_dir: Location | None = None
) -> DataFrame:
    """Apply pending ``changes`` to ``accounts``. Other rows are preserved, including duplicates and null keys."""
    unchanged = anti_join(
        accounts.select(*ACCOUNT_COLUMNS), changes, ACCOUNT_KEY, scratch_dir
    )
    return unchanged.unionByName(get_upsert_rows(changes))


def merge_directory_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the accounts with all updates applied, without writing to the account table."""
    return apply_changes(
        accounts, stage(get_pending_changes(accounts, get_latest_updates(updates)))
    )


def directory_upsert(table: Table, updates: DataFrame) -> int:
    """Atomically merge updates into the account table and return the number of accounts changed.

    Only the buckets of the changed accounts are read and written. Reapplying the same updates writes nothing.
    """
    with scratch(updates.sparkSession) as scratch_dir:
        pending = get_pending_changes(
            table.read_near(updates), get_latest_updates(updates)
        )
        changes, change_count = stage_with_count(pending, scratch_dir / "changes")
        if change_count:
            table.replace_keys(changes, get_upsert_rows(changes))
    return change_count


def account_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per account version, valid from its first update until the next version."""
    deduplicated = updates.select(
        *ACCOUNT_KEY, *CHANGE_ORDER_COLUMNS, *TRACKED_COLUMNS
    ).distinct()
    return collapse_runs(
        deduplicated, ACCOUNT_KEY, CHANGE_ORDER_COLUMNS, state=TRACKED_COLUMNS
    ).select(
        *ACCOUNT_KEY,
        F.col("run_no").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("first.accountlastmodified").alias("valid_from"),
        F.col("following.accountlastmodified").alias("valid_to"),
        F.col("rows").alias("updates"),
    )


def to_disabled_states(updates: DataFrame) -> DataFrame:
    """Project updates to the account key, ordering columns and ``is_disabled``, which is null for deletes."""
    is_disabled = F.when(
        ~F.col("is_deleted"), account_state(F.col("accountdisabled")) == DISABLED
    )
    return updates.select(
        *ACCOUNT_KEY, *CHANGE_ORDER_COLUMNS, is_disabled.alias("is_disabled")
    )


def reenabled_accounts(states: DataFrame) -> DataFrame:
    """Find direct disabled-to-enabled transitions in the output of ``to_disabled_states``."""
    with_previous = add_running_aggregates(
        states.distinct(),
        ACCOUNT_KEY,
        CHANGE_ORDER_COLUMNS,
        last=previous_row("is_disabled", "accountlastmodified"),
    )
    return with_previous.filter(
        F.col("last.is_disabled") & ~F.col("is_disabled")
    ).select(
        "update_id",
        *ACCOUNT_KEY,
        F.col("accountlastmodified").alias("enabled_at"),
        F.col("last.accountlastmodified").alias("last_disabled_at"),
    )
