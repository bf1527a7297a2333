"""Tests that streaming jobs produce the same final table regardless of batch boundaries and restarts."""

from __future__ import annotations

import itertools
import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from musterbook.plans.report.inputs import load_badges, load_contracts
from musterbook.sources.dataset import Dataset
from musterbook.storage import FileLayout, Location, scratch, stage
from musterbook.streaming import queries
from musterbook.streaming.accounts import (
    AccessAlerts,
    AccountActivity,
    PersonStatus,
    ReenabledAccounts,
)
from musterbook.streaming.files import BronzeLoad, FileChanges
from tests import awkward, brute_force
from tests.support import assert_matches_sql, assert_same_rows, get_file_mtimes

UPDATE_JOBS = {
    "stream_account_activity": lambda warehouse, data: AccountActivity(warehouse),
    "stream_reenabled_accounts": lambda warehouse, data: ReenabledAccounts(warehouse),
    "stream_access_alerts": lambda warehouse, data: AccessAlerts(
        warehouse, load_contracts(data), load_badges(data)
    ),
    "stream_person_status": lambda warehouse, data: PersonStatus(
        warehouse,
        load_contracts(data),
        load_badges(data),
        data.table("directory_accounts"),
    ),
}


@pytest.fixture
def bumpy_ride(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over four micro-batches with injected failures.

    The job is restarted between deliveries and after each commit of the second batch.
    """
    original_create_text = Location.create_text

    def inject_failure_after(commits: int) -> None:
        commit_counter = itertools.count(1)

        def failing_create_text(location: Location, text: str) -> None:
            original_create_text(location, text)
            if next(commit_counter) == commits:
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(Location, "create_text", failing_create_text)

    def run_with_restarts(job, table: str, rows: list[dict]):
        input_dir = Path(tmp_path, "inbox", f"{table}.parquet")
        input_dir.mkdir(parents=True)

        def write_input_batch(index: int) -> None:
            batch_rows = rows[index * len(rows) // 4 : (index + 1) * len(rows) // 4]
            pq.write_table(
                awkward.arrow_table(batch_rows, awkward.SCHEMAS[table]),
                input_dir / f"{index}.parquet",
            )
            os.utime(input_dir / f"{index}.parquet", (1e9 + index,) * 2)

        def drain():
            return job.drain(
                Dataset(spark, str(input_dir.parent)).stream(
                    table, maxFilesPerTrigger=1
                )
            )

        write_input_batch(0)
        drain()
        write_input_batch(1)
        for commits in itertools.count(1):
            inject_failure_after(commits)
            try:
                drain()
                break
            except (StreamingQueryException, InterruptedError) as error:
                assert "stopped for the test" in str(error)
        assert commits > 1
        inject_failure_after(0)
        write_input_batch(2)
        write_input_batch(3)
        return drain()

    return run_with_restarts


def read_shuffled_rows(data_dir: str, table: str) -> list[dict]:
    rows = brute_force.read(data_dir, table)
    return random.Random(4).sample(rows, len(rows))


def get_latest_files(data_dir: str) -> dict:
    files_by_feed = brute_force.get_loadable_exports_by_feed(data_dir)
    return {
        feed: max(
            files, key=lambda f: (f.file_last_modified, f.file_name, f.version_id)
        )
        for feed, files in files_by_feed.items()
    }


def expected_contents(data_dir: str) -> list[tuple]:
    files = get_latest_files(data_dir)
    return [
        (*feed, f.version_id, f.file_name, f.file_last_modified, len(f.data_rows))
        for feed, f in files.items()
    ]


@pytest.mark.parametrize("name", UPDATE_JOBS)
def test_jobs_handle_out_of_order_updates(
    spark, awkward_dir, warehouse, bumpy_ride, name
):
    job = UPDATE_JOBS[name](warehouse, Dataset(spark, awkward_dir))
    result_df = bumpy_ride(
        job, "directory_updates", read_shuffled_rows(awkward_dir, "directory_updates")
    )
    assert_matches_sql(result_df, name, awkward_dir)


def test_running_job_processes_new_files(spark, awkward_dir, warehouse, tmp_path):
    updates = pq.read_table(f"{awkward_dir}/directory_updates.parquet")
    source = tmp_path / "directory_updates.parquet"
    source.mkdir()
    query = AccountActivity(warehouse).start(
        Dataset(spark, str(tmp_path)).stream("directory_updates"), "1 second"
    )
    try:
        for name, rows in (("first", updates[:200]), ("second", updates[100:])):
            pq.write_table(rows, tmp_path / name)
            (tmp_path / name).rename(source / name)
            deadline = time.monotonic() + 60
            while not any(
                progress.numInputRows == len(rows) for progress in query.recentProgress
            ):
                assert time.monotonic() < deadline and not query.awaitTermination(1)
    finally:
        query.stop()
    assert_matches_sql(
        AccountActivity(warehouse).table.read(), "stream_account_activity", awkward_dir
    )


def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, sample_dir, warehouse, monkeypatch
):
    data = Dataset(spark, sample_dir)
    original_read_all = FileLayout.read_all
    scanned_buckets = []
    job = UPDATE_JOBS["stream_person_status"](warehouse, data)
    job.set_up()
    files_before = get_file_mtimes(warehouse.root.uri, "*.parquet")

    def spy_read_all(layout: FileLayout, folders, schema):
        scanned_buckets.extend(
            folder.uri for folder in folders if "_bucket=" in folder.uri
        )
        return original_read_all(layout, folders, schema)

    monkeypatch.setattr(FileLayout, "read_all", spy_read_all)
    with scratch(spark) as scratch_dir:
        latest_df = (
            data.table("directory_updates")
            .orderBy("accountlastmodified", ascending=False)
            .limit(3)
        )
        job.write_batch(
            stage(job.transform(latest_df), scratch_dir / "batch"), 0, scratch_dir
        )
    assert 0 < len(scanned_buckets) < len(files_before) / 4
    assert (
        0
        < len(get_file_mtimes(warehouse.root.uri, "*.parquet").keys() - files_before)
        < len(files_before) / 8
    )


def test_file_changes_are_emitted_once_despite_late_listings(
    awkward_dir, warehouse, bumpy_ride
):
    listings = sorted(
        brute_force.read(awkward_dir, "folder_listings"),
        key=lambda row: row["listed_at"],
    )
    listings = listings[len(listings) // 8 :] + listings[: len(listings) // 8]
    assert_matches_sql(
        bumpy_ride(FileChanges(warehouse), "folder_listings", listings),
        "stream_file_changes",
        awkward_dir,
    )


def test_bronze_load_keeps_latest_loadable_file_per_feed(spark, data_dir):
    assert_same_rows(
        queries.stream_bronze_load(spark, data_dir), expected_contents(data_dir)
    )


def test_bronze_load_deduplicates_files_within_batch(spark, awkward_dir, tmp_path):
    duplicates_dir = awkward.write_tables(
        tmp_path, {"export_files": brute_force.read(awkward_dir, "export_files") * 2}
    )
    assert_same_rows(
        queries.stream_bronze_load(spark, duplicates_dir),
        expected_contents(awkward_dir),
    )


def test_bronze_load_handles_out_of_order_files(awkward_dir, warehouse, bumpy_ride):
    job = BronzeLoad(warehouse)
    bumpy_ride(job, "export_files", read_shuffled_rows(awkward_dir, "export_files"))
    assert_same_rows(job.contents(), expected_contents(awkward_dir))

    bronze_df = warehouse.bronze("contract_roster").read()
    rosters = [
        file
        for (_, table), file in get_latest_files(awkward_dir).items()
        if table == "contract_roster"
    ]
    assert_same_rows(
        bronze_df,
        [
            tuple(map(row.get, bronze_df.columns))
            for file in rosters
            for row in file.rows()
        ],
    )

    routed = [
        file
        for file in brute_force.exports(awkward_dir).values()
        if brute_force.get_table_name(file.file_name)
    ]
    rejected = [
        (file.version_id, file.verdict) for file in routed if file.verdict != "ok"
    ]
    assert_same_rows(job.rejected.read().select("version_id", "verdict"), rejected)
