"""Shared helpers for similarity joins: tiling skewed cells and grouping matched pairs into connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.components import connected_components
from musterbook.operators.skew import lookup_join
from musterbook.storage import Location, stage


def assign_tiles(
    members: DataFrame, cell_cols: Sequence[str], chunk_rows: int, staging_dir: Location
) -> DataFrame:
    """Add ``chunk`` and ``tile`` columns to rows with a ``node`` to bound the size of each (cell, tile) group.

    Each cell is hash-partitioned into chunks of about ``chunk_rows`` nodes, and a tile is one chunk or a pair of
    chunks. Any two members of a cell therefore share a tile, regardless of cell size. Most cells fit in one tile.
    """
    sizes = members.groupBy(*cell_cols).agg(
        F.ceil(F.count("*") / chunk_rows).cast("int").alias("chunks")
    )
    skewed_cells = stage(sizes.filter(F.col("chunks") > 1), staging_dir / "crowded")
    n_chunks = F.coalesce("chunks", F.lit(1))
    chunk = F.col("chunk")
    other_chunk = F.col("other")
    chunked = lookup_join(members, skewed_cells, cell_cols).withColumn(
        "chunk", F.pmod(F.hash("node"), n_chunks)
    )
    replicated = chunked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    tile = F.struct(
        F.least(chunk, other_chunk).alias("low"),
        F.greatest(chunk, other_chunk).alias("high"),
    )
    return replicated.withColumn("tile", tile).drop("chunks", "other")


def union_edges(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. ``root`` maps each element to the smallest member of its set."""
    while len(unmerged := np.flatnonzero(root[left] != root[right])):
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, staging_dir: Location
) -> DataFrame:
    """Return each ``node`` and its ``component_id``, the smallest ``id`` reachable via the two-column ``edges``."""
    node_roots = nodes.join(
        connected_components(edges, staging_dir / "components"), "node", "left"
    )
    node_roots = stage(
        node_roots.select("node", "id", F.coalesce("root", "node").alias("root")),
        staging_dir / "rooted",
    )
    component_ids = node_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return lookup_join(node_roots, component_ids, ["root"]).select(
        "node", "component_id"
    )
