"""SimHash near-duplicate detection, using a grid join on per-segment bit counts.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of a point. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. The range join buckets points into grid cells, filters the pairs in each cell by that
bound, and verifies the remaining candidates against the full fingerprints.

In this many dimensions, a cell has too many neighbours to search. Each grid therefore ignores half of the axes, and
the grids are chosen so that any two points within range share a cell in at least one. There are no false negatives.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import (
    make_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from musterbook.llm.blocks import iter_blocks, apply_block_udf, sanitize_text
from musterbook.llm.frames import pack_row, row_key, unpack_row
from musterbook.llm.linking import assign_tiles, assign_component_ids, union_edges
from musterbook.llm.words import split_words, xxh64
from musterbook.operators.skew import lookup_join
from musterbook.storage import Location, scratch, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Two-bit popcounts preserve most of a fingerprint's information. Wider segments concentrate all points in a few cells.
SEGMENT_BITS = 2
CHUNK_ROWS = 1024

_SEGMENT_SHIFTS = range(0, 64, SEGMENT_BITS)
_MEMBERS_PER_BATCH = 50_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    with A-Z lowercased. A text shorter than a shingle counts as one shingle; a text with no words has fingerprint zero.
    """
    return apply_block_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. ``component_id`` is the smallest id in the
    resulting connected component.

    Null, empty and blank texts have fingerprint zero and are clustered normally. Long texts are not truncated. Rows
    with a null or duplicate id are linked only by their texts; a component with only null ids has a null
    ``component_id``. Other columns are ignored. Empty input returns no rows.
    """
    with scratch(docs.sparkSession) as scratch_dir:
        fingerprints = docs.select(
            column(id_col), fingerprint(sanitize_text(text_col), shingle_words)
        )
        return cluster_fingerprints(
            stage(fingerprints.toDF("doc_id", "fingerprint"), scratch_dir / "prints"),
            max_distance,
        )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Cluster a materialized table of ``doc_id`` and ``fingerprint``, as described in ``find_near_duplicates``.

    Identical fingerprints are deduplicated into one point. Cells with more than ``chunk_rows`` points are split into
    tiles and compared across tasks. Each task emits a spanning forest rather than every matching pair.
    """
    with scratch(fingerprints.sparkSession) as scratch_dir:
        doc_nodes = fingerprints.select("doc_id", F.col("fingerprint").alias("node"))
        nodes = (
            doc_nodes.groupBy("node")
            .agg(F.min("doc_id").alias("id"))
            .withColumn("point", segment_counts("node"))
        )
        nodes = stage(nodes, scratch_dir / "nodes")
        components = assign_component_ids(
            nodes,
            _find_edges(nodes, max_distance, chunk_rows, scratch_dir),
            scratch_dir,
        )
        return stage(
            lookup_join(doc_nodes, components, ["node"]).withColumnRenamed(
                "node", "fingerprint"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Null ids sort last. Ties on the id are broken by a hash of the text, and any remaining ties arbitrarily.
    """
    key = row_key(id_col, text_col)
    clusters = find_near_duplicates(
        docs.select(key.alias("doc_id"), column(text_col).alias("text")),
        shingle_words,
        max_distance,
    )
    keys_to_keep = clusters.select(
        F.col("component_id").alias("key"), F.lit(True).alias("stays")
    )

    # A single aggregation deduplicates the rows and attaches the keep flags, so the texts are shuffled only once.
    grouped = (
        pack_row(docs, key=key)
        .unionByName(keys_to_keep, allowMissingColumns=True)
        .groupBy("key")
    )
    return unpack_row(
        grouped.agg(
            F.first("row", ignorenulls=True).alias("row"), F.max("stays").alias("stays")
        ).filter("stays")
    )


def segment_counts(col_name: str) -> Column:
    """Convert the fingerprint in ``col_name`` to a point, encoding each segment's popcount in unary in its own bits.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    count_exprs = {
        shift: f"bit_count(shiftright({col_name}, {shift}) & {2**SEGMENT_BITS - 1})"
        for shift in _SEGMENT_SHIFTS
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
            for shift, count in count_exprs.items()
        )
    )


def grid_masks(max_distance: int) -> list[int]:
    """Return a bitmask of the axes each grid uses. Every set of ``max_distance`` axes is ignored by at least one grid.

    Each axis is assigned a vector of ``max_distance + 1`` bits, and grid ``g`` uses the axes whose vector is not
    orthogonal to ``g``. The guarantee holds because ``max_distance`` vectors cannot span that space
    (Pagh, "Locality-sensitive hashing without false negatives", 2016).
    """
    vectors = range(1, 2 ** (max_distance + 1))
    axes = list(
        zip(
            _SEGMENT_SHIFTS,
            itertools.cycle(random.Random(0).sample(vectors, len(vectors))),
        )
    )
    shifts_per_grid = (
        [shift for shift, vector in axes if (vector & grid).bit_count() % 2]
        for grid in vectors
    )
    masks = [
        sum((2**SEGMENT_BITS - 1) << shift for shift in shifts)
        for shifts in shifts_per_grid
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts, _ = split_words(texts, lower=True)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    is_short = (word_counts > 0) & (word_counts < shingle_words)
    n_windows = max(len(words) - shingle_words + 1, 0)
    windows = pc.binary_join_element_wise(
        *(words[offset : offset + n_windows] for offset in range(shingle_words)), b" "
    )
    short_shingles = pc.binary_join(
        make_list_array(words, word_counts).filter(is_short), b" "
    )
    hashes = np.concatenate(
        (
            xxh64(windows)[
                concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
            ],
            xxh64(short_shingles),
        )
    )
    bin_offsets = 256 * np.concatenate(
        (parent_indices(shingle_counts), np.flatnonzero(is_short))
    )

    # Build a per-text histogram for each byte of the hashes, then convert the histograms to per-bit counts.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    byte_planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        np.bincount(bin_offsets + plane, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for plane in byte_planes
    ]
    majority_bits = 2 * np.hstack(bit_counts) > (shingle_counts + is_short)[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_edges(
    nodes: DataFrame, max_distance: int, chunk_rows: int, scratch_dir: Location
) -> DataFrame:
    grid_nodes = nodes.withColumn(
        "mask", F.explode(F.lit(grid_masks(max_distance)).cast("array<long>"))
    )
    cell_members = grid_nodes.select(
        F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
        "node",
        "point",
    )
    tiles = (
        assign_tiles(cell_members, ["cell"], chunk_rows, scratch_dir)
        .repartition("cell", "tile")
        .groupBy("cell", "tile")
    )
    candidate_tiles = tiles.agg(
        F.collect_list(F.struct("node", "point")).alias("members")
    ).filter(F.size("members") > 1)

    def compare_tile_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _MEMBERS_PER_BATCH):
            yield _find_spanning_edges(block["members"], max_distance)

    return candidate_tiles.select("members").mapInArrow(
        compare_tile_members, "node long, root long"
    )


def _find_spanning_edges(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each tile, vectorized across tiles, and return a spanning forest of the matches."""
    fingerprints, points = (
        field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
    )
    tile_sizes = tiles.value_lengths().to_numpy()
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    for offset in range(1, tile_sizes.max()):
        left = left[left + offset < tile_ends[left]]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        union_edges(roots, node_indices[matches], node_indices[matches + offset])
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
