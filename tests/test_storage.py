"""Tests for table storage, the ingest ledger and scratch directories."""

from __future__ import annotations

import csv
import datetime as dt
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterbook.operators.skew import ROWS_PER_SLICE_SETTING
from musterbook.sources import schemas, tables
from musterbook.sources.dataset import Dataset
from musterbook.sources.tables import BUCKET_BYTES_SETTING, MissingTableError, Table
from musterbook.storage import (
    SHARED_FOLDER_SETTING,
    Location,
    new_staging_location,
    scratch,
    stage,
)
from tests.support import assert_same_rows, get_file_mtimes, collect_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Location(spark, str(tmp_path / "table")), key=["k"], max_additions=3)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_empty_table_preserves_schema(spark, table):
    assert table.create("k int, a string").read().dtypes == [
        ("k", "int"),
        ("a", "string"),
    ]
    assert table.materialize(spark.createDataFrame([], "b date")) == 0
    assert table.create("k int").read().dtypes == [("b", "date")]


def test_overwrite_evolving_keeps_missing_columns_and_updates_types(spark, table):
    table.overwrite_evolving(spark.createDataFrame([(1, 2)], "a int, b int"))
    assert (
        table.overwrite_evolving(spark.createDataFrame([(3, "x")], "c int, a string"))
        == 1
    )
    assert table.read().dtypes == [("a", "string"), ("b", "int"), ("c", "int")]
    assert collect_rows(table.read()) == [("x", None, 3)]


def test_replace_keys_updates_deletes_and_widens_schema(spark, table):
    table.materialize(
        spark.createDataFrame(
            [(1, 1.0), (1, 1.0), (2, 2e7), (3, 3.0), (None, 4.0)], "k int, v double"
        )
    )
    snapshot_df = table.read()
    keys_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k int")
    for _ in range(2):
        table.replace_keys(
            keys_df,
            spark.createDataFrame([("n", "TBD", 1)], "new string, v string, k int"),
        )
        assert_same_rows(table.read(), [(1, "TBD", "n"), (2, "20000000", None)])
    assert snapshot_df.count() == 5


def test_old_versions_expire_only_on_request_and_only_for_current_process(
    spark, table, monkeypatch
):
    for step in range(6):
        if step == 2:
            monkeypatch.setattr(tables, "_own_folders", set())
        updates_df = spark.createDataFrame([(step % 2, step)], "k int, v int")
        table.replace_keys(updates_df, updates_df)
    assert len(table.superseded()) == 5 and all(
        Path(folder).exists() for folder in table.superseded()
    )

    table.expire(keep=2)
    assert list(map(int, table.location.children())) == [1, 2, 5, 6]
    assert_same_rows(table.read(), [(0, 4), (1, 5)])
    assert_same_rows(spark.read.parquet(table.path()), [(0, 4), (1, 5)])


def test_append_skips_replayed_batches_even_after_compaction(spark, table):
    for batch_id in (0, 0, 1, 2, 3, 4, 4, 1):
        table.append(spark.range(2).toDF("k"), batch_id)
    assert table.read().count() == 10 and table.superseded()


def test_large_table_is_bucketed_and_upsert_rewrites_only_affected_buckets(
    spark, table, settings
):
    settings(
        {BUCKET_BYTES_SETTING: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for size_setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        settings({f"spark.sql.adaptive.{size_setting}": "20k"})
    settings(
        {"spark.sql.files.maxPartitionBytes": "100k", ROWS_PER_SLICE_SETTING: "2000"}
    )
    table = replace(table, catalog_name="storage_test.grown")
    table.materialize(
        spark.range(0, 90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, NULL, id) AS k", "id AS v"
        )
    )
    first_df, second_df = (
        spark.createDataFrame([(k, -1, "x")], "k long, v long, added string")
        for k in (1, 2)
    )
    table.replace_keys(first_df, first_df.drop("added"))
    files_before = set(table.read().inputFiles())
    assert (
        table.read().filter("k IS NULL").select(F.input_file_name()).distinct().count()
        > 2
    )

    table.replace_keys(second_df, second_df)
    table.expire()
    files_after = set(table.read().inputFiles())
    pruned_df = table.read_near(second_df)
    assert (
        files_after - files_before == set(pruned_df.inputFiles())
        and len(files_after & files_before) > 2
    )
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    for df in (table.read(), spark.table("storage_test.grown")):
        assert df.count() == 90_000
        assert_same_rows(
            df.filter("k < 5"), [(1, -1, None), (2, -1, "x"), (4, 4, None)]
        )


@pytest.mark.parametrize("dealt_before", [False, True])
def test_upsert_across_all_buckets_does_not_shuffle_table_rows(
    spark, table, settings, shuffles, dealt_before
):
    settings({BUCKET_BYTES_SETTING: "5000"})
    table.materialize(spark.range(6000).selectExpr("nullif(id, 0) AS k", "id AS v"))
    if dealt_before:
        table.replace_keys(*[table.read().filter("k = 1")] * 2)
        assert any("v" in columns for columns in shuffles)
        shuffles.clear()

    updates_df = spark.range(0, 6000, 10).selectExpr(
        "nullif(id, 0) AS k", "-id - 1 AS v"
    )
    table.replace_keys(updates_df, updates_df)
    table.expire()
    assert not any("v" in columns for columns in shuffles)
    for stored_df in (table.read(), spark.read.parquet(table.path())):
        assert_same_rows(
            stored_df, [(n or None, n if n % 10 else -n - 1) for n in range(6000)]
        )


def test_materialize_does_not_overwrite_managed_table(spark, table):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="external"):
        replace(table, catalog_name="default.managed").materialize(spark.range(1))
    assert spark.table("managed").count() == 3


def test_failed_write_leaves_table_and_catalog_entry_unchanged(spark, table):
    table = replace(table, catalog_name="storage_test.kept")
    table.materialize(spark.range(3).toDF("k"))
    bad_df = spark.range(0, 8, numPartitions=8).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("stop")).alias("k")
    )
    for write in (
        lambda: table.materialize(bad_df),
        lambda: table.replace_keys(spark.range(3).toDF("k"), bad_df),
    ):
        with pytest.raises(Exception, match="stop"):
            write()
        assert_same_rows(table.read(), [(0,), (1,), (2,)])
        assert_same_rows(spark.table("storage_test.kept"), [(0,), (1,), (2,)])
    table.materialize(table.read().filter("k > 0"))
    assert_same_rows(table.read(), [(1,), (2,)])


def test_ledger_is_empty_before_first_run(spark, warehouse, tmp_path):
    assert warehouse.ledger.read().isEmpty()
    assert Dataset(spark, str(tmp_path)).ledger().isEmpty()


def test_ledger_round_trip_preserves_schema_and_rows(spark, awkward_dir, warehouse):
    ledger_df = Dataset(spark, awkward_dir).table("ingest_ledger")
    warehouse.ledger.append(ledger_df)
    assert warehouse.ledger.read().dtypes == ledger_df.dtypes
    assert_same_rows(warehouse.ledger.read(), ledger_df)


def test_ledger_round_trip_preserves_special_characters(spark, warehouse):
    rng = random.Random(1)
    ts = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999)

    def fuzz_text() -> str:
        """Return a short random string that stresses CSV escaping and encoding."""
        return "".join(rng.choices('"" ,\\\r\n\t\0#a\ufeff😀', k=rng.randrange(6)))

    rows = [
        (
            rng.choice(["1", "01", "x/y=%20"]),
            fuzz_text(),
            None,
            n,
            ts,
            fuzz_text(),
            ts,
            fuzz_text(),
        )
        for n in range(2000)
    ]
    warehouse.ledger.append(spark.createDataFrame(rows, schemas.INGEST_LEDGER))
    assert_same_rows(warehouse.ledger.read(), rows)


def test_append_run_adds_log_without_modifying_existing_logs(
    spark, awkward_dir, warehouse
):
    ledger_df = Dataset(spark, awkward_dir).table("ingest_ledger")
    is_last_run = F.col("run_id") == "20240508_123000"
    warehouse.ledger.append(ledger_df.filter(~is_last_run))
    mtimes_before = get_file_mtimes(warehouse.root.uri, "*.csv")
    for _ in range(2):
        warehouse.ledger.append_run("20240508_123000", ledger_df.filter(is_last_run))
    assert mtimes_before.items() < get_file_mtimes(warehouse.root.uri, "*.csv").items()
    assert_same_rows(warehouse.ledger.read(), ledger_df)
    with open(next(iter(mtimes_before)), newline="", encoding="utf-8") as log_file:
        assert next(csv.reader(log_file)) == ledger_df.columns[1:]


def test_ledger_keeps_latest_status_per_file_for_retried_run(spark, warehouse):
    def log_run(run_id: str, **statuses: str) -> None:
        rows = [
            {"run_id": run_id, "source_folder": "/", "file_name": f, "status": s}
            for f, s in statuses.items()
        ]
        warehouse.ledger.append_run(
            run_id, spark.createDataFrame(rows, schemas.INGEST_LEDGER)
        )

    log_run("1", a="success", b="failed: one", c="failed: one")
    log_run("1", b="success", c="failed: two")
    log_run("2", c="success")
    log_run("1", c="failed: three")
    expected = [
        ("1", "a", "success"),
        ("1", "b", "success"),
        ("1", "c", "failed: three"),
        ("2", "c", "success"),
    ]
    assert_same_rows(
        warehouse.ledger.read().select("run_id", "file_name", "status"), expected
    )


def test_scratch_uses_shared_folder_and_deletes_only_its_own_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default: {SHARED_FOLDER_SETTING: str(tmp_path)}[name],
    )
    staging_dir = new_staging_location(spark, "kept")
    stage(spark.range(1), staging_dir)
    with scratch(spark) as scratch_dir:
        stage(spark.range(1), scratch_dir / "rows")
        assert scratch_dir.uri.startswith(str(tmp_path))
    assert staging_dir.exists() and not scratch_dir.exists()
