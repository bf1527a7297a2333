"""Connected components for graphs with integer node IDs, including those with long paths or high-degree nodes.

In each iteration, every task contracts the components within its own block of edges. Leaves are then pruned, since
a leaf inherits its neighbour's component. On real identity graphs, mostly pairs and stars, few edges remain. If
more than half remain, the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), shorten the remaining paths geometrically. No step increases the edge count.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.skew import lookup_join, semi_join
from musterbook.storage import Location, scratch, stage, stage_with_count

# Pickle the mapInArrow function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 400


def connected_components(edges: DataFrame, target: Location | None = None) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes and nodes with only self-loops are omitted. The result is materialized
    at ``target`` using ``stage``.
    """
    with scratch(edges.sparkSession) as scratch_dir:
        return stage(
            _compute_components(edges.toDF("node", "root"), scratch_dir), target
        )


def _compute_components(input_edges: DataFrame, scratch_dir: Location) -> DataFrame:
    edges, edge_count = stage_with_count(
        _compact_edges(input_edges), scratch_dir / "edges"
    )
    degrees = (
        edges.select(F.explode(F.array("node", "root")).alias("node"))
        .groupBy("node")
        .count()
    )
    inner_edges, inner_count = stage_with_count(
        semi_join(edges, degrees.filter(F.col("count") > 1), ["node"]),
        scratch_dir / "inner",
    )
    if not inner_count:
        return edges
    leaf_edges = edges.join(inner_edges, ["node", "root"], "left_anti")
    if 2 * inner_count > edge_count:
        inner_edges = _small_star(
            stage(_compact_edges(_large_star(inner_edges)), scratch_dir / "stars")
        )

    components = stage(
        _compute_components(inner_edges, scratch_dir / "next"), scratch_dir / "solved"
    )
    leaf_components = lookup_join(
        leaf_edges, components.toDF("root", "smallest"), ["root"]
    )
    return components.union(
        leaf_components.select("node", F.coalesce("smallest", "root"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges["root"]).alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, min_neighbours, ["node"]).select(
        child_node.alias("node"), F.col("smallest").alias("root")
    )


def _compact_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node, drop self-loops and duplicates, and contract each block."""
    oriented = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    deduplicated = oriented.filter(F.col("node") != F.col("root")).distinct()
    return deduplicated.mapInArrow(_collapse_blocks, deduplicated.schema)


def _collapse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each block of edges and emit one star graph per local component."""
    batches = iter(batches)
    while block := list(itertools.islice(batches, _BATCHES_PER_BLOCK)):
        endpoints = np.stack(
            [values.to_numpy() for values in pa.Table.from_batches(block).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(endpoints.shape)
        parent = np.arange(len(nodes))
        while not np.array_equal(parent[src], parent[dst]):
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]
        is_non_root = nodes[parent] != nodes
        yield pa.record_batch(
            [nodes[is_non_root], nodes[parent][is_non_root]], schema=block[0].schema
        )
