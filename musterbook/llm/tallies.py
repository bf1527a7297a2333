"""Count the units of a corpus, such as words or byte sequences, and sum their weights per text.

The unit table grows with the corpus, so it stays distributed. To compute the sums, its most frequent rows are
broadcast, which resolves nearly every lookup map-side. The remaining occurrences are joined to the full table.
That join has no skewed keys, because every frequent unit is covered by the broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    make_list_array,
    sizes_to_offsets,
    run_starts,
    make_struct_array,
)
from musterbook.llm.blocks import (
    get_block_bytes,
    iter_blocks,
    apply_block_udf,
    broadcast_object,
)
from musterbook.llm.hashtable import HashTable
from musterbook.storage import Location, stage

# Maps a block of texts to 64-bit keys and the key count per text. Every text must produce at least one key.
UnitExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_ROWS = 1_000_000

_MAX_ENTRIES_PER_TASK = 600_000
_STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class WeightTable:
    """A unit extractor and a materialized ``table`` of each unit's ``key``, frequency (``seen``) and weights."""

    units: UnitExtractor
    table: DataFrame

    @property
    def names(self) -> list[str]:
        """The names of the weight columns."""
        return [name for name in self.table.columns if name not in ("key", "seen")]


def count_units(
    texts: DataFrame,
    extractors_by_kind: Mapping[str, UnitExtractor],
    output_dir: Location,
) -> dict[str, DataFrame]:
    """Count each kind of unit by ``key``, across all texts (``seen``) and in those flagged ``train`` (``count``)."""
    block_bytes = get_block_bytes(texts.sparkSession)
    extractors = list(extractors_by_kind.values())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [_PartialCounter(kind_id) for kind_id in range(len(extractors))]
        for block in iter_blocks(batches, block_bytes):
            for is_train, mask in (
                (True, block["train"]),
                (False, pc.invert(block["train"])),
            ):
                for extract_units, counter in zip(extractors, counters):
                    yield from counter.add(
                        extract_units(block["text"].filter(mask))[0], is_train
                    )
        yield from (counter.drain() for counter in counters)

    partial_counts = texts.select("text", "train").mapInArrow(
        count_partition, "kind byte, key long, seen long, count long"
    )
    totals = partial_counts.groupBy("kind", "key").agg(
        F.sum("seen").alias("seen"), F.sum("count").alias("count")
    )
    staged_totals = stage(totals, output_dir, partition_by=["kind"])
    return {
        kind: staged_totals.filter(F.col("kind") == kind_id).drop("kind")
        for kind_id, kind in enumerate(extractors_by_kind)
    }


def sum_weights(
    texts: DataFrame,
    weights_by_kind: Mapping[str, WeightTable],
    scratch_dir: Location,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace ``text`` with one column per weight, summed over all units in the text.

    At most ``max_broadcast_rows`` rows of each table are broadcast. This limit does not affect the sums.
    """
    lookups_bc = broadcast_object(
        {
            kind: _FrequentWeights(weights, max_broadcast_rows)
            for kind, weights in weights_by_kind.items()
        }
    )

    def sum_frequent_weights(block: pa.Array) -> pa.Array:
        return make_struct_array(
            **{kind: lookup.sums(block) for kind, lookup in lookups_bc.value.items()}
        )

    return_schema = ", ".join(
        f"{kind} struct<sums: array<double>, rare: array<long>>"
        for kind in weights_by_kind
    )
    partial_sums = texts.withColumn(
        "partial", apply_block_udf(sum_frequent_weights, return_schema, F.col("text"))
    ).drop("text")
    result = partial_sums = stage(
        partial_sums.withColumn("number", F.monotonically_increasing_id()),
        scratch_dir / "partial",
    )
    for kind, weights in weights_by_kind.items():
        lookup_result = F.col("partial")[kind]
        rare_weights = partial_sums.select(
            "number", F.explode(lookup_result["rare"]).alias("key")
        ).join(weights.table, "key")
        rare_sums = rare_weights.groupBy("number").agg(
            *(F.sum(name).alias(name) for name in weights.names)
        )
        total_cols = {
            name: lookup_result["sums"][i] + F.coalesce(name, F.lit(0.0))
            for i, name in enumerate(weights.names)
        }
        result = result.join(rare_sums, "number", "left").withColumns(total_cols)
    return result.drop("partial", "number")


class _PartialCounter:
    """Per-task partial counts for one kind of unit, flushed whenever the buffer exceeds its size limit."""

    def __init__(self, kind: int):
        self._kind = kind
        self._parts = [np.empty((3, 0), np.int64)]

    def add(self, keys: np.ndarray, is_train: bool) -> Iterator[pa.RecordBatch]:
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._parts.append(np.stack((unique_keys, counts, counts * is_train)))
        if (
            sum(part.shape[1] for part in self._parts[1:]) > _MAX_ENTRIES_PER_TASK
            and self._merged().shape[1] > _MAX_ENTRIES_PER_TASK
        ):
            yield self.drain()

    def drain(self) -> pa.RecordBatch:
        (keys, total_counts, train_counts), self._parts = self._merged(), [
            np.empty((3, 0), np.int64)
        ]
        kind_ids = np.full(len(keys), self._kind, np.int8)
        return pa.record_batch(
            {"kind": kind_ids, "key": keys, "seen": total_counts, "count": train_counts}
        )

    def _merged(self) -> np.ndarray:
        keys, total_counts, train_counts = np.concatenate(self._parts, axis=1)
        order = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys[order])
        sums = (
            np.add.reduceat(values[order], group_starts)
            for values in (total_counts, train_counts)
        )
        self._parts = [np.stack((keys[order[group_starts]], *sums))]
        return self._parts[0]


class _FrequentWeights:
    """Weight lookup for the most frequent units, using the lowest frequency cutoff that fits within ``max_rows``."""

    def __init__(self, weights: WeightTable, max_rows: int):
        frequency_bucket = F.floor(F.log2("seen") * _STEPS_PER_DOUBLING)
        histogram = sorted(
            weights.table.groupBy(frequency_bucket).count().collect(), reverse=True
        )
        cutoff_index = np.searchsorted(
            np.cumsum([n_rows for _, n_rows in histogram]), max_rows, side="right"
        )
        cutoff_bucket = (
            histogram[cutoff_index][0] if cutoff_index < len(histogram) else -1
        )
        frequent_units = (
            weights.table.filter(frequency_bucket > cutoff_bucket)
            .drop("seen")
            .toArrow()
        )
        self._units = weights.units
        self._table = HashTable(frequent_units["key"].to_numpy())
        self._weights = [
            np.append(frequent_units[name].to_numpy(), 0.0) for name in weights.names
        ]

    def sums(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's weight ``sums`` over the units in this lookup, and the unmatched keys as ``rare``."""
        keys, keys_per_text = self._units(texts)
        indices = self._table.find(keys)
        offsets = sizes_to_offsets(keys_per_text)
        sums = np.column_stack(
            [
                np.add.reduceat(weights.take(indices), offsets[:-1])
                for weights in self._weights
            ]
        )
        miss_indices = np.flatnonzero(indices < 0)
        return make_struct_array(
            sums=make_list_array(sums.ravel(), np.full(len(texts), len(self._weights))),
            rare=make_list_array(
                keys[miss_indices], np.diff(np.searchsorted(miss_indices, offsets))
            ),
        )
