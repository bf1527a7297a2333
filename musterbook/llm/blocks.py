"""Run vectorized functions on executors over blocks of complete texts.

A block holds about ``spark.musterbook.blockBytes`` of text, or a single longer text. A task's working memory is a
small multiple of that, regardless of partition size. Results do not depend on block boundaries.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.functions.text import column
from musterbook.llm.arrays import slice_by_budget
from musterbook.storage import FileLayout

BLOCK_BYTES_SETTING = "spark.musterbook.blockBytes"
DEFAULT_BLOCK_BYTES = 2 << 20

# Parquet options for tables with one row per block. Row groups are kept small because readers load each one in full.
BLOCK_FILE_LAYOUT = FileLayout(
    options={
        "compression": "zstd",
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
        "parquet.enable.dictionary": False,
    }
)

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Value = TypeVar("Value")


def sanitize_text(name: str) -> Column:
    """Prepare a text column for tasks by replacing null with ``''`` and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def get_block_bytes(spark: SparkSession) -> int:
    """Return the target block size: the bytes of text a task processes at a time."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def iter_blocks(batches: Iterable[Rows], block_bytes: int) -> Iterator[Rows]:
    """Split batches into blocks. In multi-column batches, the text must be the first column."""
    for batch in batches:
        for row_slice in slice_by_budget(_sizes(batch) + 1, block_bytes):
            yield batch[row_slice]


def apply_block_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, values: Column
) -> Column:
    """Apply ``function`` to each block of ``values`` as an Arrow UDF. It must return one result per input row."""
    block_bytes = get_block_bytes(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, iter_blocks(batches, block_bytes))

    # The UDF is deterministic, but is marked otherwise so Spark does not inline it into every filter and field access.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def map_blocks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` to each block of ``df`` with ``mapInArrow``. The text must be the first column."""
    block_bytes = get_block_bytes(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(function, iter_blocks(batches, block_bytes)), schema
    )


def broadcast_object(value: Value) -> Broadcast[Value]:
    """Broadcast an object of bounded size. Each worker reuses its copy, including any cached state, across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _sizes(rows: Rows) -> np.ndarray:
    if isinstance(rows, pa.RecordBatch):
        return _sizes(rows.column(0))
    if pa.types.is_struct(rows.type):
        return _sizes(rows.field(0))
    return (
        pc.list_value_length(rows)
        if pa.types.is_nested(rows.type)
        else pc.binary_length(rows)
    ).to_numpy()
