"""Load new and modified exports into the bronze tables.

All files in a run are decoded, validated and written together in a fixed number of Spark jobs. Table writes are
idempotent and happen before the ledger write, so a run that fails at any point can be recovered by rerunning it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import to_naive_utc, utc_timestamp_lit
from musterbook.functions.text import column_name_key
from musterbook.operators.cleanse import empty_frame, union_sources
from musterbook.operators.skew import coalesce_if_small
from musterbook.plans.exports.layout import OK, validate_files, promote_header
from musterbook.plans.ingest.planning import get_files_to_load
from musterbook.plans.ingest.replay import replay
from musterbook.session import map_concurrently
from musterbook.sources import schemas
from musterbook.sources.archive import Fetch
from musterbook.sources.decoders import NOT_DOWNLOADED
from musterbook.sources.exports import read_records
from musterbook.sources.ledger import FAILED, SUCCESS
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import Location, scratch, stage, stage_with_count

log = logging.getLogger(__name__)

MAX_MESSAGE_LENGTH = 200

# The ``verdict`` for a valid file whose rows could not be written.
NOT_STORED = "not_stored"


@dataclass(frozen=True)
class Batch:
    """A batch of routed files, decoded once.

    Attributes:
        files: one row per file, with its ``verdict`` from ``validate_files`` (null if it could not be fetched).
        records: the decoded records of all files.
    """

    files: DataFrame
    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The files that passed validation."""
        return self.files.filter(F.col("verdict") == OK)


def load_bronze(
    warehouse: Warehouse, listing: DataFrame, fetch: Fetch, run_time: dt.datetime
) -> DataFrame:
    """Load the new and modified files in ``listing`` and return the run's ledger rows, one per attempted file.

    A failed file is logged, leaves its table unchanged and is retried on the next run. Nothing is written
    if there are no files to load.
    """
    load_results = write_changed_exports(warehouse, listing, fetch)
    if load_results is None:
        return empty_frame(warehouse.spark, schemas.RUN_RESULT)
    ledger_rows = to_ledger_rows(load_results, run_time)
    warehouse.ledger.append_run(run_id(run_time), ledger_rows)
    return ledger_rows


def load_backlog(warehouse: Warehouse, listings: DataFrame, fetch: Fetch) -> DataFrame:
    """Replay a backlog as one run per ``listed_at``, oldest first, and return the ledger rows of all runs."""
    results = [empty_frame(warehouse.spark, schemas.RUN_RESULT)]
    with replay(warehouse, listings) as (replay_warehouse, pending):
        # Each run depends on the previous run's ledger, so collect only the run times and process them sequentially.
        for (run_time,) in sorted(pending.select("listed_at").distinct().collect()):
            results.append(
                load_bronze(
                    replay_warehouse,
                    pending.filter(F.col("listed_at") == utc_timestamp_lit(run_time)),
                    fetch,
                    run_time,
                )
            )
            for table in replay_warehouse.feeds.tables:
                replay_warehouse.bronze(table).expire(keep=2)
    return union_sources(results)


def write_changed_exports(
    warehouse: Warehouse, listing: DataFrame, fetch: Fetch
) -> DataFrame | None:
    """Write changed exports to bronze without updating the ledger. Return the attempted files, if any."""
    changed_files = get_files_to_load(
        listing, warehouse.ledger.read(), warehouse.feeds.routes
    )
    with scratch(warehouse.spark) as scratch_dir:
        files, file_count = assign_file_ids(changed_files, scratch_dir)
        log.info("%d file(s) are new or modified", file_count)
        if not file_count:
            return None
        batch = decode(files, fetch, scratch_dir, keep_verdicts=True)
        return write_accepted_files(warehouse, batch.records, batch.files)


def assign_file_ids(files: DataFrame, scratch_dir: Location) -> tuple[DataFrame, int]:
    """Stage a run's files with a unique ``file_id`` each, since one version may be listed in several locations."""
    return stage_with_count(
        files.withColumn("file_id", F.monotonically_increasing_id()),
        scratch_dir / "wanted",
    )


def dry_run(files: DataFrame, fetch: Fetch) -> DataFrame:
    """Return validation results for ``files``, which must have a ``file_id``, without writing anything."""
    return files.join(validate_files(read_records(fetch(files))), "file_id", "left")


def decode(
    files: DataFrame, fetch: Fetch, scratch_dir: Location, keep_verdicts: bool = False
) -> Batch:
    """Fetch, decode and validate files by ``file_id``, staging records in ``scratch_dir`` partitioned by table.

    Args:
        keep_verdicts: stage the validation results outside ``scratch_dir`` so that they survive its cleanup.
    """
    records = stage(
        read_records(fetch(files), carry=["table_name"]),
        scratch_dir / "records",
        partition_by=["table_name"],
    )
    validated = files.join(validate_files(records), "file_id", "left")
    return Batch(
        stage(validated, None if keep_verdicts else scratch_dir / "verdicts"), records
    )


def write_accepted_files(
    warehouse: Warehouse, records: DataFrame, files: DataFrame
) -> DataFrame:
    """Write each accepted file (at most one per folder and table), overwriting its folder's rows in the target table.

    Returns ``files``, with failed writes marked ``not_stored`` along with a reason. Failures are isolated per
    table. Within a table, one file's new columns can fail the whole write, so files that add no new
    columns are retried without the others.
    """
    accepted = files.filter(F.col("verdict") == OK)
    table_columns = _columns_by_table(accepted)

    def try_write(
        table: str, file_filter: Column, column_names: list[str]
    ) -> Column | None:
        target = warehouse.bronze(table)
        try:
            table_records = records.filter(F.col("table_name") == table)
            column_mapping = _resolve_column_mapping(column_names, target.columns())
            rows = promote_header(
                table_records, accepted.filter(file_filter), column_mapping
            )
            target.replace_keys(
                coalesce_if_small(accepted.filter(file_filter).select(*target.key)),
                rows,
            )
        except InterruptedError:
            raise
        except Exception as error:
            log.warning("could not write %s", table, exc_info=True)
            return F.when(
                file_filter,
                f"{table} could not be written: {error}"[:MAX_MESSAGE_LENGTH],
            )
        log.info("loaded %s", table)
        return None

    def write_table(table: str) -> Column | None:
        table_filter = (F.col("table_name") == table) & (F.col("verdict") == OK)
        if (failure := try_write(table, table_filter, table_columns[table])) is None:
            return None
        existing_columns = set(warehouse.bronze(table).columns())
        common_columns = [
            name for name in table_columns[table] if name in existing_columns
        ]
        fits_schema = (
            F.size(F.array_except(F.map_keys("columns"), F.lit(common_columns))) == 0
        )
        if (
            0 < len(common_columns) < len(table_columns[table])
            and try_write(table, table_filter & fits_schema, common_columns) is None
        ):
            return F.when(~fits_schema, failure)
        return failure

    failures = [
        failure
        for failure in map_concurrently(
            warehouse.spark, table_columns, write_table
        ).values()
        if failure is not None
    ]
    reason = F.coalesce(*failures, F.lit(None).cast("string"))
    verdict = F.when(reason.isNotNull(), NOT_STORED).otherwise(F.col("verdict"))
    return files.withColumns(
        {"verdict": verdict, "reason": F.coalesce(reason, "reason")}
    )


def run_id(run_time: dt.datetime) -> str:
    """Format ``run_time`` as a run ID that sorts chronologically."""
    return to_naive_utc(run_time).strftime("%Y%m%d_%H%M%S")


def to_ledger_rows(load_results: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Convert per-file load results to ledger rows, with ``outcome`` set to ``success`` or ``failed``."""
    is_ok = F.col("verdict") == OK
    reason = F.coalesce("reason", F.lit(NOT_DOWNLOADED))
    failure_status = F.concat(
        F.lit(f"{FAILED}: "), F.substring(reason, 1, MAX_MESSAGE_LENGTH)
    )
    return load_results.select(
        F.lit(run_id(run_time)).alias("run_id"),
        "source_folder",
        "file_name",
        F.when(is_ok, F.col("table_name")).alias("table_name"),
        F.when(is_ok, F.col("row_count")).otherwise(0).alias("row_count"),
        "file_last_modified",
        utc_timestamp_lit(run_time).alias("ingested_at"),
        F.when(is_ok, SUCCESS).otherwise(FAILED).alias("outcome"),
        F.when(is_ok, SUCCESS).otherwise(failure_status).alias("status"),
    )


def _resolve_column_mapping(
    file_columns: list[str], existing_columns: list[str]
) -> dict[str, str]:
    """Map table columns to file columns, with existing columns first in table order, followed by new ones.

    A name that would collide with a different one in Spark gets a ``_`` suffix, so one file cannot fail the write.
    """
    names_by_key = {
        column_name_key(name): name.lower()
        for name in ("source_folder", *existing_columns)
    }
    mapping = {}
    for name in (*file_columns, "source_folder"):
        target_name = name
        while (
            names_by_key.setdefault(column_name_key(target_name), target_name)
            != target_name
        ):
            target_name += "_"
        mapping[target_name] = name
    return {
        name: mapping[name] for name in existing_columns if name in mapping
    } | mapping


def _columns_by_table(files: DataFrame) -> dict[str, list[str]]:
    """Return the distinct columns in ``files`` for each table, ordered by average header position."""
    column_positions = (
        files.select("table_name", F.explode("columns").alias("name", "place"))
        .groupBy("table_name", "name")
        .agg(F.avg("place").alias("place"))
        .collect()
    )
    table_columns = defaultdict(list)
    for row in sorted(column_positions, key=lambda row: (row.place, row.name)):
        table_columns[row.table_name].append(row.name)
    return table_columns
