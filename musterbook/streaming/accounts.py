"""Streaming jobs for the directory change feed, which may contain late, out-of-order or duplicate updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.states import (
    ACTIVE,
    DISABLED,
    account_state,
    contract_code_state,
)
from musterbook.operators.skew import lookup_join, semi_join
from musterbook.plans.directory import changes
from musterbook.plans.directory.changes import ACCOUNT_KEY
from musterbook.plans.report.people import aggregate_by_person, with_status
from musterbook.plans.report.standardize import get_account_owner, standardize_directory
from musterbook.session import run_concurrently
from musterbook.sources import schemas
from musterbook.sources.tables import Table
from musterbook.storage import Location, stage
from musterbook.streaming.job import StreamJob, deduplicate_stream

# Extract rows get the maximum update ID so that they take precedence over updates with the same timestamp.
_EXTRACT_UPDATE_ID = 2**63 - 1


class AccountActivity(StreamJob):
    """Hourly counts of updates, accounts, disabled updates, deletions and updates that arrived over an hour late.

    Each update is exploded into two events: one for the update and one for the account's activity in that hour.
    Deduplicating them reduces both exact distinct counts to sums, which avoids storing a set of accounts per hour.
    """

    name = "account_activity"
    schema = (
        "hour_start timestamp_ntz, updates bigint, accounts bigint, disabled_updates bigint, deletions bigint, "
        "late_updates bigint"
    )
    key = ("hour_start",)

    def transform(self, source: DataFrame) -> DataFrame:
        changed_at = F.col("accountlastmodified")
        is_update = F.col("is_update")
        hour_parts = (
            F.year(changed_at),
            F.month(changed_at),
            F.day(changed_at),
            F.hour(changed_at),
            F.lit(0),
            F.lit(0),
        )
        metric_conditions = {
            "updates": is_update,
            "accounts": ~is_update,
            "disabled_updates": is_update
            & (account_state(F.col("accountdisabled")) == DISABLED),
            "deletions": is_update & F.col("is_deleted"),
            "late_updates": is_update
            & (F.col("ingest_date") > changed_at + F.expr("INTERVAL 1 HOUR")),
        }
        events = source.withColumn(
            "is_update", F.explode(F.array(F.lit(True), F.lit(False)))
        ).select(
            F.make_timestamp_ntz(*hour_parts).alias("hour_start"),
            F.when(is_update, F.col("update_id")).alias("update_id"),
            F.when(~is_update, F.col("samaccountname")).alias("samaccountname"),
            *(
                flag(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        return deduplicate_stream(events).select(*schemas.names(self.schema))

    def write_batch(
        self, batch: DataFrame, batch_id: int, scratch_dir: Location
    ) -> None:
        hours = batch.select("hour_start").distinct()
        existing_counts = self.table.read_near(hours).join(
            hours, "hour_start", "left_semi"
        )
        sums = (F.sum(name).alias(name) for name in batch.columns[1:])
        self.table.replace_keys(
            hours,
            batch.unionByName(existing_counts).groupBy("hour_start").agg(*sums),
            batch_id,
        )


@dataclass(frozen=True)
class AccessAlerts(StreamJob):
    """Emits an alert for each update to an enabled account whose owner has no active contract or only terminated badges.

    ``contracts`` and ``badges`` are standardized tables. They are aggregated to one row per person on each start.
    """

    contracts: DataFrame
    badges: DataFrame

    name = "access_alerts"
    schema = "update_id bigint, samaccountname string, emplid int, changed_at timestamp_ntz, reason string"

    @property
    def _owners(self) -> Table:
        return self._keyed("state", "alert_owners", ["emplid"], ["emplid"])

    def set_up(self) -> None:
        super().set_up()
        is_active = contract_code_state(F.col("contract_status")) == ACTIVE
        covered_until = F.max(F.when(is_active, F.col("expire_date"))).alias(
            "covered_until"
        )
        all_badges_terminated = (F.col("badges") > 0) & (
            F.col("terminated_badges") == F.col("badges")
        )
        people = aggregate_by_person(
            self.contracts, self.badges, extra=[covered_until]
        ).filter(F.col("contracts") > 0)
        self._owners.materialize(
            people.select(
                "emplid", "covered_until", all_badges_terminated.alias("locked_out")
            )
        )

    def transform(self, source: DataFrame) -> DataFrame:
        accounts = standardize_directory(
            source.filter(~F.col("is_deleted")), keep=["update_id"]
        )
        active_accounts = accounts.filter(
            (F.col("ad_account_status") == ACTIVE) & F.col("emplid").isNotNull()
        )
        changed_at = F.col("ad_last_modified").alias("changed_at")
        return deduplicate_stream(
            active_accounts.select("update_id", "samaccountname", "emplid", changed_at)
        )

    def write_batch(
        self, batch: DataFrame, batch_id: int, scratch_dir: Location
    ) -> None:
        has_active_contract = F.coalesce(
            F.col("covered_until") >= F.col("changed_at").cast("date"), F.lit(False)
        )
        reason = F.when(~has_active_contract, "no_active_contract").when(
            F.col("locked_out"), "badge_terminated"
        )
        owners = self._owners.read_near(batch).join(
            batch.select("emplid").distinct(), "emplid", "left_semi"
        )
        alerts = lookup_join(batch, owners, ["emplid"]).filter(
            F.col("locked_out").isNotNull() & reason.isNotNull()
        )
        self.table.append(
            alerts.select(*batch.columns, reason.alias("reason")), batch_id
        )


class ReenabledAccounts(StreamJob):
    """Detects updates that re-enable a disabled account.

    A late update can add or retract a result, so a compact log of all updates is kept. Each micro-batch recomputes
    the results for its accounts, starting from each account's earliest update in the batch.
    """

    name = "reenabled_accounts"
    schema = "update_id bigint, samaccountname string, enabled_at timestamp_ntz, last_disabled_at timestamp_ntz"
    key = ("update_id",)
    bucket_by = tuple(ACCOUNT_KEY)

    @property
    def _log(self) -> Table:
        return self._keyed("state", "account_switches", self.key, ACCOUNT_KEY)

    def tables_written(self) -> list[Table]:
        return [self.table, self._log]

    def transform(self, source: DataFrame) -> DataFrame:
        return changes.to_disabled_states(source)

    def write_batch(
        self, batch: DataFrame, batch_id: int, scratch_dir: Location
    ) -> None:
        replay_starts = batch.groupBy(*ACCOUNT_KEY).agg(
            F.min("accountlastmodified").alias("reopened_at")
        )
        history = lookup_join(
            self._log.create(batch.schema).read_near(batch), replay_starts, ACCOUNT_KEY
        )
        needs_replay = F.col("accountlastmodified") >= F.col("reopened_at")
        replay_updates = stage(
            batch.unionByName(history.filter(needs_replay).drop("reopened_at")),
            scratch_dir / "reopened",
        )
        prior_states = changes.get_latest_updates(
            history.filter(~needs_replay).drop("reopened_at")
        )

        self.table.replace_keys(
            replay_updates,
            changes.reenabled_accounts(replay_updates.unionByName(prior_states)),
        )
        self._log.replace_keys(batch, batch.distinct())


@dataclass(frozen=True)
class PersonStatus(StreamJob):
    """Incrementally updates each contractor's status as accounts change.

    ``contracts`` and ``badges`` are standardized tables and ``directory`` is the raw extract used as the initial
    snapshot; all three are read once, on the first start. The state holds the latest version of each account. Deleted
    accounts remain as tombstones, so a stale update cannot overwrite a newer one or restore an account. Accounts are
    stored twice, bucketed by name and by owner, so a micro-batch reads only the buckets for its accounts and owners.
    """

    contracts: DataFrame
    badges: DataFrame
    directory: DataFrame

    name = "person_status"
    schema = "emplid int, overall_status string, accounts bigint, active_accounts bigint, last_logon timestamp_ntz"
    key = bucket_by = ("emplid",)

    @property
    def _roster(self) -> Table:
        return self._keyed("state", "status_roster", self.key, self.bucket_by)

    @property
    def _by_name(self) -> Table:
        return self._keyed("state", "accounts_by_name", ACCOUNT_KEY, ACCOUNT_KEY)

    @property
    def _by_owner(self) -> Table:
        return self._keyed("state", "accounts_by_owner", ACCOUNT_KEY, self.bucket_by)

    def tables_written(self) -> list[Table]:
        return [self.table, self._by_name, self._by_owner]

    def set_up(self) -> None:
        if self.table.exists():
            return
        extract = self.directory.withColumns(
            {"update_id": F.lit(_EXTRACT_UPDATE_ID), "is_deleted": F.lit(False)}
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self._by_name.materialize(self.transform(extract)),
            lambda: self._by_owner.materialize(self._owned(self.transform(extract))),
            lambda: self._roster.materialize(
                aggregate_by_person(self.contracts, self.badges).filter(
                    F.col("contracts") > 0
                )
            ),
        )
        self.table.materialize(
            self._statuses(self._roster.read(), self._by_owner.read())
        )

    def transform(self, source: DataFrame) -> DataFrame:
        owner = get_account_owner(F.col("employeeid")).alias("emplid")
        return source.select(
            *ACCOUNT_KEY,
            *changes.CHANGE_ORDER_COLUMNS,
            *changes.TRACKED_COLUMNS,
            "lastlogon",
            owner,
        )

    def write_batch(
        self, batch: DataFrame, batch_id: int, scratch_dir: Location
    ) -> None:
        existing_accounts = stage(
            semi_join(self._by_name.read_near(batch), batch, ACCOUNT_KEY),
            scratch_dir / "before",
        )
        version = F.struct(*changes.CHANGE_ORDER_COLUMNS)
        stored_versions = existing_accounts.groupBy(*ACCOUNT_KEY).agg(
            F.max(version).alias("stored")
        )
        is_newer = F.coalesce(version > F.col("stored"), F.lit(True))
        newer_updates = (
            changes.get_latest_updates(batch)
            .join(stored_versions, ACCOUNT_KEY, "left")
            .filter(is_newer)
        )
        upserts = stage(newer_updates.drop("stored"), scratch_dir / "applied")

        # Pair each changed account with its previous and new owner. The by-name table is written last so that a
        # replayed batch can still look up the previous owners.
        affected_keys = (
            semi_join(existing_accounts, upserts, ACCOUNT_KEY)
            .unionByName(upserts)
            .select(*ACCOUNT_KEY, "emplid")
        )
        affected_keys = stage(
            affected_keys.dropna().distinct(), scratch_dir / "touched"
        )
        self._by_owner.replace_keys(affected_keys, self._owned(upserts))
        roster = semi_join(
            self._roster.read_near(affected_keys), affected_keys, ["emplid"]
        )
        self.table.replace_keys(
            affected_keys,
            self._statuses(roster, self._by_owner.read_near(affected_keys)),
        )
        self._by_name.replace_keys(upserts, upserts)

    @staticmethod
    def _owned(accounts: DataFrame) -> DataFrame:
        return accounts.filter(~F.col("is_deleted") & F.col("emplid").isNotNull())

    def _statuses(self, roster: DataFrame, accounts: DataFrame) -> DataFrame:
        people = roster.join(
            aggregate_by_person(accounts=standardize_directory(accounts)),
            "emplid",
            "left",
        ).fillna(0)
        return with_status(people).select(*schemas.names(self.schema))
