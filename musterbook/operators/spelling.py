"""Fuzzy join on a Levenshtein distance of at most two, using lossless blocking to avoid a cross join.

Each target is split into five segments. Two edits affect at most two of them, so the other three appear unchanged
in the probe, offset by any insertions or deletions. Both sides emit one hashed blocking key per way of masking two
segments, a fixed number regardless of string length, and only strings that share a blocking key are compared.

Blocks that are skewed on both sides, as with a common surname, are split further: masked remainders within two
edits share a variant with at most two characters deleted, so these deletion variants are added to the join key.
Neither step can miss a match.

Exact matches are resolved first, then matches at distance one, which mask one segment. Only probes that are still
unmatched are tried at distance two, where all very short strings match each other.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.storage import Location, scratch, stage, stage_with_count

MAX_EDITS = 2
SEGMENTS = 5


def closest_matches(
    probes: DataFrame,
    targets: DataFrame,
    crowd: int = 32,
    target: Location | None = None,
) -> DataFrame:
    """Match each distinct ``probe`` to all its nearest ``target`` values. Each input has a single string column.

    ``distance`` counts insertions, deletions and substitutions of code points. Probes with no match within
    ``MAX_EDITS`` are omitted.

    Args:
        crowd: a block is split if both sides have more strings than this. It affects performance, not the result.
        target: the output location, passed to ``stage``.
    """
    with scratch(probes.sparkSession) as work:
        targets = stage(targets.toDF("target").dropna().distinct(), work / "targets")
        probes = probes.toDF("probe").dropna().distinct()
        probes = stage(
            probes.join(targets, F.col("probe") == F.col("target"), "left"),
            work / "probes",
        )
        matches = probes.dropna().withColumn("distance", F.lit(0))
        unmatched = probes.filter(F.col("target").isNull()).drop("target")
        for edits in range(1, MAX_EDITS + 1):
            step_dir = work / str(edits)
            unmatched, unmatched_count = stage_with_count(
                unmatched, step_dir / "unmatched"
            )
            if not unmatched_count:
                break
            new_matches = stage(
                near_pairs(unmatched, targets, edits, crowd, step_dir).distinct(),
                step_dir / "found",
            )
            matches, unmatched = matches.unionByName(new_matches), unmatched.subtract(
                new_matches.select("probe").distinct()
            )
        return stage(matches, target)


def near_pairs(
    probes: DataFrame, targets: DataFrame, edits: int, crowd: int, work: Location
) -> DataFrame:
    """Return all ``probe`` and ``target`` pairs within ``edits`` (one or two), possibly with duplicates."""
    probe_keys = _build_blocking_keys(probes, "probe", _generate_masks(edits))
    target_keys = _build_blocking_keys(
        targets,
        "target",
        [mask for mask in _generate_masks(edits) if mask[-2:] == (0, 0)],
    )
    skewed_keys, skewed_count = _find_skewed_blocking_keys(
        target_keys, crowd, work / "crowded_targets"
    )
    if skewed_count:
        skewed_keys, skewed_count = _find_skewed_blocking_keys(
            probe_keys.join(skewed_keys, "key", "left_semi"), crowd, work / "crowded"
        )
    if skewed_count:
        probe_keys, target_keys = (
            _split_skewed_keys(keys, skewed_keys, edits)
            for keys in (probe_keys, target_keys)
        )
    # Spark's size estimates ignore the rows added by exploding the masks, so force a sort-merge join.
    candidates = probe_keys.select("key", "probe").join(
        target_keys.select("key", "target").hint("merge"), "key"
    )
    distance = F.levenshtein("probe", "target", edits)
    return candidates.select("probe", "target", distance.alias("distance")).filter(
        F.col("distance") >= 0
    )


def _find_skewed_blocking_keys(
    keys: DataFrame, crowd: int, target: Location
) -> tuple[DataFrame, int]:
    """Return the blocking keys shared by more than ``crowd`` strings, and the number of such keys."""
    return stage_with_count(
        keys.groupBy("key").count().filter(F.col("count") > crowd), target
    )


def _generate_masks(edits: int) -> list[tuple[int, ...]]:
    """Return all masks of one segment per edit: four segment boundaries, then each masked span's length delta."""
    if edits == 1:
        return [
            (i, i + 1, i + 1, i + 1, delta, 0)
            for i in range(SEGMENTS)
            for delta in (-1, 0, 1)
        ]
    masks = []
    for first, second in itertools.combinations(range(SEGMENTS), 2):
        if second == first + 1:
            masks += [
                (first, second + 1, second + 1, second + 1, delta, 0)
                for delta in range(-2, 3)
            ]
        else:
            masks += [
                (first, first + 1, second, second + 1, *deltas)
                for deltas in itertools.product((-1, 0, 1), repeat=2)
            ]
    return masks


def _build_blocking_keys(
    texts: DataFrame, name: str, masks: list[tuple[int, ...]]
) -> DataFrame:
    """Return one row per string and mask, with the unmasked segments hashed as ``key`` and the masked ``remainder``."""
    text, mask = F.col(name), F.col("mask")
    target_length = F.length(text) - mask[4] - mask[5]
    offsets = (F.lit(0), mask[4], mask[4], mask[4] + mask[5])
    boundaries = [
        F.floor(mask[n] * target_length / SEGMENTS).cast("int") + offset
        for n, offset in enumerate(offsets)
    ]
    split_points = [F.lit(0), *boundaries, F.length(text)]
    substrings = [
        text.substr(start + 1, end - start)
        for start, end in itertools.pairwise(split_points)
    ]
    all_masks = F.expr(
        "array(" + ", ".join(f"array{mask_values}" for mask_values in masks) + ")"
    )
    repartitioned = texts.repartition(
        max(
            texts.rdd.getNumPartitions(),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )
    return repartitioned.withColumn("mask", F.explode(all_masks)).select(
        name,
        F.xxhash64(target_length, mask[0], mask[3], *substrings[0::2]).alias("key"),
        F.concat(*substrings[1::2]).alias("remainder"),
    )


def _split_skewed_keys(
    keys: DataFrame, skewed_keys: DataFrame, edits: int
) -> DataFrame:
    """Rehash each skewed key with every variant of its remainder that has up to ``edits`` characters deleted."""
    remainder = F.col("remainder")
    place = F.col("place")
    keys = keys.join(skewed_keys, "key", "left")
    keys = keys.withColumns(
        {
            "remainder": F.when(F.col("count") > 0, remainder).otherwise(""),
            "place": F.lit(0),
        }
    )
    for _ in range(edits):
        keys = keys.withColumn(
            "place", F.explode(F.sequence(place, F.length(remainder)))
        )
        keys = keys.withColumn("remainder", _delete_char_at(remainder, place))
    return keys.withColumn("key", F.xxhash64("key", remainder))


def _delete_char_at(text: Column, place: Column) -> Column:
    """Delete the character at zero-based index ``place``; an index past the end is a no-op."""
    return F.overlay(text, F.lit(""), place + 1, 1)
