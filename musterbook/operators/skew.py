"""Skew-resistant left joins for data where one key accounts for a large share of the rows.

Spark's adaptive skew handling only splits a join that sits directly on two shuffles. It does not apply to chained
joins on one key or to joins against an aggregate, which are the two patterns this library needs most.
This module detects skewed keys from pre-aggregated counts and salts them; all other keys join as usual.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.storage import Location, stage, stage_with_count

ROWS_PER_SLICE_SETTING = "spark.musterbook.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000

# Caps the broadcast list of skewed keys. A key beyond the cap holds less than this fraction
# (1/2048) of the rows, so it is joined unsalted, with the same result.
MAX_SKEWED_KEYS = 2048
MAX_SLICES = 16_384

# These settings give the Bloom filter a false positive rate of about 1 in 200. Capping its 64-bit words keeps it
# small enough to broadcast; past the cap, more false positives reach the exact check, but the result is the same.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def find_skewed_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``_rows`` exceed the skew threshold, with their salt bucket count as ``_slices``.

    The result is deterministic, has at most ``MAX_SKEWED_KEYS`` rows, and carries a broadcast hint.
    """
    row_count = F.col("_rows")
    rows_per_slice = get_rows_per_slice(key_counts.sparkSession)
    skewed_keys = (
        key_counts.filter(row_count > rows_per_slice)
        .orderBy(row_count.desc(), *keys)
        .limit(MAX_SKEWED_KEYS)
    )
    num_buckets = F.ceil(F.least(row_count / rows_per_slice, F.lit(MAX_SLICES))).cast(
        "int"
    )
    return F.broadcast(skewed_keys.withColumn("_slices", num_buckets).drop("_rows"))


def key_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count per key as ``_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Spark's own test for a broadcast: the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df.sparkSession)
    )


def coalesce_if_small(keys: DataFrame) -> DataFrame:
    """Coalesce broadcast-sized ``keys`` to one partition so they can be deduplicated without a shuffle."""
    return keys.coalesce(1) if fits_broadcast(keys) else keys


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` that has at most one row per key, using null-safe equality.

    Salting is skipped if Spark will broadcast the table, because the rows are then not shuffled.
    """
    if fits_broadcast(table):
        return join_null_safe(rows, table, keys)
    skewed_keys = find_skewed_keys(key_sizes(rows, keys), keys)
    salted = (
        join_null_safe(rows, skewed_keys, keys)
        .withColumn("_slice", _row_salt(rows))
        .drop("_slices")
    )
    replicated = (
        join_null_safe(table, skewed_keys, keys)
        .withColumn("_slice", F.explode(_all_salts()))
        .drop("_slices")
    )
    return join_null_safe(salted, replicated, [*keys, "_slice"]).drop("_slice")


def semi_join(
    rows: DataFrame,
    present: DataFrame,
    keys: Sequence[str],
    work: Location | None = None,
) -> DataFrame:
    """Return the ``rows`` whose key occurs in ``present``, using null-safe equality.

    Args:
        work: an unused staging directory that must be kept until the result has been read. If there are too many
            keys to broadcast, it is used to shuffle only the keys instead of full rows.
    """
    return _mark_present(rows, present, keys, work).filter("_present").drop("_present")


def anti_join(
    rows: DataFrame,
    present: DataFrame,
    keys: Sequence[str],
    work: Location | None = None,
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``present``. See ``semi_join`` for null handling and ``work``."""
    return (
        _mark_present(rows, present, keys, work)
        .filter("_present IS NULL")
        .drop("_present")
    )


def flag_present(
    rows: DataFrame, present: DataFrame, keys: Sequence[str], name: str, work: Location
) -> DataFrame:
    """Flag whether each row's key occurs in ``present``. See ``semi_join`` for null handling and ``work``."""
    return (
        _mark_present(rows, present, keys, work)
        .withColumn(name, F.col("_present").isNotNull())
        .drop("_present")
    )


def add_key_count(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the row count per key, like a window count but without sending all of a skewed key's rows to one task."""
    return lookup_join(
        rows, key_sizes(rows, keys).withColumnRenamed("_rows", name), keys
    )


def salted_left_join(
    rows: DataFrame,
    right_dfs: Sequence[DataFrame],
    key: str,
    count_as: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to each of ``right_dfs`` on one many-to-many join key. Null keys never match.

    A key is skewed if its join *output* is large, whichever input causes that. Its largest input is split into
    salt buckets and the other inputs are replicated to every bucket, so each input is shuffled once.

    Args:
        count_as: also add the number of ``rows`` per key under this name; null keys count as one group.
    """
    right_dfs = [right_df.filter(F.col(key).isNotNull()) for right_df in right_dfs]
    skewed_keys = find_skewed_keys(_join_output_sizes([rows, *right_dfs], key), [key])
    input_sizes = F.col("_sizes")
    largest_index = F.array_position(input_sizes, F.array_max(input_sizes)) - 1

    def add_salt(df: DataFrame, index: int) -> DataFrame:
        salts = F.when(largest_index == index, F.array(_row_salt(df))).otherwise(
            _all_salts()
        )
        return (
            join_null_safe(df, skewed_keys, [key])
            .withColumn("_slice", F.explode(salts))
            .drop("_slices")
        )

    result = add_salt(rows, 0)
    if count_as:
        # Skewed keys have precomputed counts. Other keys are not split, so the window shares the join partitioning.
        result = result.withColumn(
            count_as,
            F.coalesce(
                input_sizes[0], F.count("*").over(Window.partitionBy(key, "_slice"))
            ),
        )
    for index, right_df in enumerate(right_dfs, start=1):
        salted_right = (
            add_salt(right_df, index).drop("_sizes").withColumn("_matched", F.lit(True))
        )
        # If the right side was split, it has rows for the key, so an empty bucket must not emit an unmatched row.
        in_empty_bucket = largest_index.eqNullSafe(index) & F.col("_matched").isNull()
        result = (
            result.join(salted_right, [key, "_slice"], "left")
            .filter(~in_empty_bucket)
            .drop("_matched")
        )
    return result.drop("_sizes", "_slice")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def _mark_present(
    rows: DataFrame, present: DataFrame, keys: Sequence[str], work: Location | None
) -> DataFrame:
    """Add ``_present``: true if the row's key occurs in ``present``, otherwise null."""
    lookup_keys = present.select(*keys).distinct().withColumn("_present", F.lit(True))
    if (
        work is None
        or _get_broadcast_threshold(rows.sparkSession) < 0
        or fits_broadcast(lookup_keys)
    ):
        return lookup_join(rows, lookup_keys, keys)
    lookup_keys, key_count = stage_with_count(lookup_keys, work / "keys")
    # Equal keys of different types hash differently, so a Bloom filter would give false negatives.
    if (
        fits_broadcast(lookup_keys)
        or rows.select(*keys).dtypes != lookup_keys.select(*keys).dtypes
    ):
        return lookup_join(rows, lookup_keys, keys)

    probed = _apply_bloom_filter(
        rows,
        lookup_keys,
        keys,
        min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS),
        work / "filter",
    )
    candidates = probed.filter("_passes").select(*keys, F.lit(False).alias("_present"))
    checked_keys = (
        candidates.unionByName(lookup_keys)
        .groupBy(*keys)
        .agg((~F.bool_or("_present")).alias("_is_stray"))
    )
    false_positives = stage(checked_keys.filter("_is_stray"), work / "strays")
    is_present = F.when(F.col("_passes") & F.col("_is_stray").isNull(), True)
    return (
        lookup_join(probed, false_positives, keys)
        .withColumn("_present", is_present)
        .drop("_passes", "_is_stray")
    )


def _apply_bloom_filter(
    rows: DataFrame,
    lookup_keys: DataFrame,
    keys: Sequence[str],
    words: int,
    target: Location,
) -> DataFrame:
    """Add ``_passes`` from a broadcast Bloom filter: true for all ``lookup_keys`` and a few false positives."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), words)
    bloom_filter = stage(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        ),
        target,
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.withColumn(
        "_passes", F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")


def _join_output_sizes(inputs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's row count per input as ``_sizes`` and its left join output size as ``_rows``."""
    tagged = reduce(
        DataFrame.union,
        (
            df.select(key, F.lit(index).alias("_side"))
            for index, df in enumerate(inputs)
        ),
    )
    input_sizes = [F.count_if(F.col("_side") == index) for index in range(len(inputs))]
    output_size = reduce(
        operator.mul, (F.greatest(size, F.lit(1.0)) for size in input_sizes)
    )
    return tagged.groupBy(key).agg(
        output_size.alias("_rows"), F.array(*input_sizes).alias("_sizes")
    )


def _row_salt(df: DataFrame) -> Column:
    """Return the salt bucket for each row.

    The salt depends on the row's values and input partition but not on row order, so a retried task assigns
    the same salts, while duplicate rows from different partitions are still spread across buckets.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.hash(F.spark_partition_id(), *map(column, hashable_cols))
    return F.when(F.col("_slices").isNull(), 0).otherwise(
        F.pmod(salt, F.col("_slices"))
    )


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.coalesce(F.col("_slices"), F.lit(1)) - 1)
