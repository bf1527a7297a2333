"""Skew-resistant ordered operations per key that never sort a hot key in a single task.

Like a range partitioner, these operators sample rows by hash to use as boundaries. A hot key is split into many
ordered chunks regardless of its value distribution, while other keys are not split. A window over one summary
row per chunk computes the state carried over from preceding chunks, and that state is added to each chunk as a
seed row that sorts first. The choice of boundaries does not affect the result.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.operators.skew import join_null_safe, get_rows_per_slice
from musterbook.storage import stage

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_NUMBER_BITS = 33

# Number of binary search steps, which also caps the size of the broadcast boundary list.
_SEARCH_STEPS = 15

# Boundaries are unevenly spaced. With this many per slice of rows, even the largest chunk rarely exceeds a slice.
_BOUNDARIES_PER_SLICE = 8


@dataclass(frozen=True)
class Fold:
    """An associative aggregate over the rows preceding the current row.

    Attributes:
        value: the input expression for each row.
        earlier: aggregates the values of a window's preceding rows; null, zero or empty if there are none.
        merge: combines a partial aggregate with one more value.
    """

    value: Column
    earlier: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def previous_row(*columns: Column | str) -> Fold:
    """Build a fold for the previous row as a struct of ``columns``; null for a key's first row."""
    return Fold(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        lambda _, x: x,
    )


def max_before(value: Column) -> Fold:
    """Build a fold for the maximum non-null value over all preceding rows."""
    return Fold(
        value, lambda values, window: F.max(values).over(before(window)), F.greatest
    )


def sum_before(value: Column) -> Fold:
    """Build a fold for the sum over all preceding rows. ``value`` must not be null."""
    return Fold(
        value,
        lambda values, window: F.sum(values).over(cumulative_frame(window)) - values,
        operator.add,
    )


def trailing_values(value: Column, length: int) -> Fold:
    """Build a fold that collects the values of up to ``length`` immediately preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, length))

    def collect_preceding(values: Column, window: WindowSpec) -> Column:
        lagged = (
            F.coalesce(F.lag(values, offset).over(window), F.array())
            for offset in range(length, 0, -1)
        )
        return take_last(F.concat(*lagged))

    return Fold(
        F.array(value), collect_preceding, lambda acc, x: take_last(F.concat(acc, x))
    )


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation shuffles only one row per key and partition."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_last"))
        .select("_last.*")
    )


def add_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add one column per fold, aggregating the preceding rows with the same key.

    ``order`` sorts a key's rows, nulls first. The folds must not depend on how ties are broken.
    """
    chunk_window, key_window = _build_chunk_windows(keys, order)
    chunked = _assign_chunks(df, keys, order).withColumns(
        {name: fold.value for name, fold in folds.items()}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {name: fold.earlier(F.col(name), window) for name, fold in folds.items()}

    chunk_aggs = {
        name: folds[name].merge(acc, F.col(name))
        for name, acc in aggregate_preceding(chunk_window).items()
    }
    seeds = _summarize_chunks(chunked, keys, chunk_window, chunk_aggs).withColumns(
        aggregate_preceding(key_window)
    )
    return _drop_seed_rows(
        _add_seed_rows(chunked, seeds).withColumns(aggregate_preceding(chunk_window))
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` (null-safe) into one row per run (gaps and islands).

    Returns the keys, the state, ``run_no`` (from 1 per key) and ``rows``, and three structs of the ``order``
    and ``carry`` columns: the run's ``first`` and ``last`` row and the row ``following`` it, if any.
    """
    row = F.struct(*order, *carry)
    partial_runs = (
        _number_runs(df, keys, order, state)
        .groupBy(*keys, "_chunk", "run_no", "_state")
        .agg(
            F.count("*").alias("rows"),
            F.min(row).alias("first"),
            F.max(row).alias("last"),
        )
    )
    # A run has one partial aggregate per chunk it spans. Copy each to the previous run to compute `following`.
    exploded_runs = partial_runs.withColumn(
        "_own", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    is_current_run = F.col("_own")
    return (
        exploded_runs.groupBy(
            *keys, (F.col("run_no") - flag(~is_current_run)).alias("run_no")
        )
        .agg(
            F.max(F.when(is_current_run, F.col("_state"))).alias("_state"),
            F.sum(F.when(is_current_run, F.col("rows"))).alias("rows"),
            F.min(F.when(is_current_run, F.col("first"))).alias("first"),
            F.max(F.when(is_current_run, F.col("last"))).alias("last"),
            F.min(F.when(~is_current_run, F.col("first"))).alias("following"),
        )
        .filter(F.col("run_no") > 0)
        .select(*keys, "_state.*", "run_no", "rows", "first", "last", "following")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Compute ``row_number()`` for very large keys using one distributed sort and per-partition offsets.

    ``order`` must have no ties within a key.
    """
    sorted_df = stage(
        df.orderBy(*keys, *order).withColumn("_place", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_block", F.shiftright("_place", _ROW_NUMBER_BITS))
    partition_stats = sorted_df.groupBy(*keys, "_block").agg(
        F.min("_place").alias("_start"), F.count("*").alias("_rows")
    )
    preceding_count = F.sum("_rows").over(
        cumulative_frame(Window.partitionBy(*keys).orderBy("_block"))
    ) - F.col("_rows")
    offsets = partition_stats.select(
        *keys, "_block", (preceding_count - F.col("_start") + 1).alias("_offset")
    )
    return (
        join_null_safe(sorted_df, offsets, [*keys, "_block"], "inner")
        .withColumn(output_col, F.col("_place") + F.col("_offset"))
        .drop("_place", "_block", "_offset")
    )


def _number_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Add ``run_no``. Each seed row holds the previous chunk's final state and the number of runs started so far."""
    chunk_window, key_window = _build_chunk_windows(keys, order)
    chunked = _assign_chunks(df, keys, order).withColumn("_state", F.struct(*state))
    is_run_start = flag(~F.col("_state").eqNullSafe(F.lag("_state").over(chunk_window)))
    chunk_aggs = {
        "_first_state": F.first("_state").over(cumulative_frame(chunk_window)),
        "_opened": F.sum(is_run_start).over(cumulative_frame(chunk_window)),
        "_state": F.col("_state"),
    }
    continues_run = flag(F.col("_first_state") == F.lag("_state").over(key_window))
    seeds = _summarize_chunks(chunked, keys, chunk_window, chunk_aggs).select(
        *keys,
        "_chunk",
        F.lag("_state").over(key_window).alias("_state"),
        F.coalesce(
            F.sum(F.col("_opened") - continues_run).over(before(key_window)), F.lit(0)
        ).alias("_opened"),
    )
    run_no = F.sum(F.coalesce(F.col("_opened"), is_run_start)).over(
        cumulative_frame(chunk_window)
    )
    return (
        _add_seed_rows(chunked, seeds)
        .withColumn("run_no", run_no)
        .filter(~F.col("_is_seed"))
    )


def _build_chunk_windows(
    keys: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return a window over each chunk's rows, seed row first, and a window over each key's chunks."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(
        F.desc("_is_seed"), *order
    )
    return chunk_window, Window.partitionBy(*keys).orderBy("_chunk")


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_chunk``, the number of the key's boundaries before the row, and ``_is_cut``, true if the key is split."""
    chunk_cols = {
        "_is_cut": F.col("_cuts").isNotNull(),
        "_chunk": F.lit(0),
        "_is_seed": F.lit(False),
    }
    chunked = join_null_safe(df, _cuts(df, keys, order), keys).withColumns(chunk_cols)
    chunk = F.col("_chunk")
    sort_key = F.struct(*order)
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        is_after_boundary = F.get("_cuts", chunk + (step - 1)) < sort_key
        chunked = chunked.withColumn(
            "_chunk", F.when(is_after_boundary, chunk + step).otherwise(chunk)
        )
    return chunked.drop("_cuts")


def _cuts(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deterministically sample sorted chunk boundaries (``_cuts``), keeping keys with enough samples to be hot."""
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    sample_interval = max(1, rows_per_slice // _BOUNDARIES_PER_SLICE)
    candidates = df.select(
        *keys, F.struct(*order).alias("_cut"), F.xxhash64(*keys, *order).alias("_draw")
    )
    return F.broadcast(
        candidates.filter(F.col("_draw") < -(2**63) + (2**64 - 1) // sample_interval)
        .orderBy("_draw", *keys, "_cut")
        .limit(2**_SEARCH_STEPS - 1)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .filter(F.size("_cuts") > rows_per_slice / sample_interval / 2)
    )


def _summarize_chunks(
    df: DataFrame,
    keys: Sequence[str],
    chunk_window: WindowSpec,
    chunk_aggs: dict[str, Column],
) -> DataFrame:
    """Return one row per chunk of a hot key, with the running ``chunk_aggs`` evaluated at the chunk's last row."""
    is_last = F.lead("_is_seed").over(chunk_window).isNull()
    return (
        df.filter("_is_cut")
        .select(
            *keys,
            "_chunk",
            *(value.alias(name) for name, value in chunk_aggs.items()),
            is_last.alias("_is_last"),
        )
        .filter("_is_last")
        .drop("_is_last")
    )


def _add_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    return df.unionByName(
        seeds.withColumn("_is_seed", F.lit(True)), allowMissingColumns=True
    )


def _drop_seed_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_is_seed")).drop("_is_seed", "_is_cut", "_chunk")
