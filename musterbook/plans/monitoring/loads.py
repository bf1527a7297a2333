"""Load history metrics from the ledger. Sequences are scanned in chunks to avoid skew from a high-volume feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.cleanse import row_counts
from musterbook.operators.ordered import (
    Fold,
    max_before,
    last_per_key,
    add_running_aggregates,
    collapse_runs,
    trailing_values,
)
from musterbook.plans.ingest.planning import FEED_KEY, FILE_KEY
from musterbook.sources.ledger import SUCCESS

_LOAD_ORDER_COLUMNS = ["run_id", "ingested_at", "file_name"]
_LOAD_COLUMNS = ["run_id", "source_folder", "file_name", "table_name", "row_count"]


def feed_freshness(
    ledger: DataFrame, tables: Sequence[str], as_of: dt.date, stale_after_days: int = 14
) -> DataFrame:
    """Return the data age and freshness (fresh, stale or never loaded) per logged folder for each of ``tables``."""

    def get_latest_timestamp(table: str, timestamp_column: str) -> Column:
        return F.max(
            F.when(
                (F.col("status") == SUCCESS) & (F.col("table_name") == table),
                F.col(timestamp_column),
            )
        )

    feed_stats = (
        F.struct(
            F.lit(table).alias("table_name"),
            get_latest_timestamp(table, "file_last_modified").alias("data_modified"),
            get_latest_timestamp(table, "ingested_at").alias("last_loaded_at"),
        )
        for table in tables
    )
    age = F.datediff(F.lit(as_of), F.col("data_modified").cast("date"))
    freshness = (
        F.when(age.isNull(), "never")
        .when(age > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return (
        ledger.groupBy("source_folder")
        .agg(F.array(*feed_stats).alias("feeds"))
        .select("source_folder", F.inline("feeds"))
        .withColumns({"age_days": age, "freshness": freshness})
    )


def file_states(ledger: DataFrame) -> DataFrame:
    """Return the attempt count, success count, latest loaded version and last attempt for each file in the ledger."""
    succeeded = F.col("status") == SUCCESS
    attempt = F.struct(
        *(
            F.col(name).alias(f"last_{name}")
            for name in ("run_id", "status", "ingested_at")
        )
    )
    return (
        ledger.groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded).alias("successes"),
            F.max(F.when(succeeded, F.col("file_last_modified"))).alias(
                "loaded_modified"
            ),
            F.max(attempt).alias("last"),
        )
        .select(*FILE_KEY, "attempts", "successes", "loaded_modified", "last.*")
    )


def failure_streaks(ledger: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed attempts per file, and the run in which it recovered, if any."""
    attempts = ledger.select(
        *FILE_KEY, "run_id", "status", (F.col("status") != SUCCESS).alias("failed")
    )
    return (
        collapse_runs(
            attempts, FILE_KEY, ["run_id"], state=["failed"], carry=["status"]
        )
        .filter("failed")
        .select(
            *FILE_KEY,
            F.col("first.run_id").alias("first_run_id"),
            F.col("last.run_id").alias("last_run_id"),
            F.col("rows").alias("failures"),
            F.col("last.status").alias("last_status"),
            F.col("following.run_id").alias("recovered_run_id"),
        )
    )


def wasted_loads(ledger: DataFrame) -> DataFrame:
    """Return loads whose file was no newer than one the feed had already loaded, labeled ``repeat`` or ``older``."""
    modified = F.col("file_last_modified")
    previous_max = F.col("newest_before")
    return (
        _with_earlier_loads(ledger, newest_before=max_before(modified))
        .filter(modified <= previous_max)
        .select(
            *_LOAD_COLUMNS,
            modified,
            previous_max,
            F.when(modified == previous_max, "repeat").otherwise("older").alias("kind"),
        )
    )


def row_count_swings(
    ledger: DataFrame, window_size: int = 5, min_loads: int = 3, factor: float = 2
) -> DataFrame:
    """Return loads over ``factor`` times smaller or larger than the median of the feed's prior ``window_size`` loads.

    A feed is only checked once it has at least ``min_loads`` prior loads.
    """
    sorted_counts = F.sort_array("recent")
    num_loads = F.size("recent")
    lower = F.get(sorted_counts, F.shiftright(num_loads - 1, 1))
    upper = F.get(sorted_counts, F.shiftright(num_loads, 1))
    median = F.when(num_loads >= min_loads, F.array((lower.cast("double") + upper) / 2))
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    # Exploding drops the loads without a median, and keeps Spark from recomputing it for each filter predicate.
    return (
        _with_earlier_loads(ledger, recent=trailing_values(row_count, window_size))
        .select(*_LOAD_COLUMNS, F.explode(median).alias("usual_rows"))
        .withColumn(
            "swing",
            F.when(row_count < baseline / factor, "drop").when(
                row_count > baseline * factor, "jump"
            ),
        )
        .filter(F.col("swing").isNotNull())
    )


def bronze_ledger_audit(
    bronze: Mapping[str, DataFrame], ledger: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Reconcile each folder's stored row count in each of ``tables`` with its last successful load in the ledger."""
    stored = row_counts(bronze, by=["source_folder"]).withColumnRenamed(
        "row_count", "stored_rows"
    )
    loads = (
        _get_successful_loads(ledger)
        .filter(F.col("table_name").isin(*tables))
        .select(*FEED_KEY, *_LOAD_ORDER_COLUMNS, "row_count")
    )
    logged = last_per_key(loads, FEED_KEY, _LOAD_ORDER_COLUMNS).select(
        *FEED_KEY, F.col("row_count").alias("logged_rows")
    )
    audit_status = (
        F.when(F.col("logged_rows").isNull(), "unlogged")
        .when(F.col("logged_rows") == F.col("stored_rows"), "match")
        .otherwise("mismatch")
    )
    joined = stored.join(logged, ["table_name", "source_folder"], "full").fillna(
        0, subset=["stored_rows"]
    )
    return joined.withColumn("verdict", audit_status)


def _get_successful_loads(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("status") == SUCCESS) & F.col("table_name").isNotNull())


def _with_earlier_loads(ledger: DataFrame, **aggregates: Fold) -> DataFrame:
    return add_running_aggregates(
        _get_successful_loads(ledger), FEED_KEY, _LOAD_ORDER_COLUMNS, **aggregates
    )
