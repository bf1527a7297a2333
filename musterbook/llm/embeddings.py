"""Near copies among embedding vectors: binary codes rule pairs out, and only the rest are computed exactly.

1. Equal vectors become one node, which gets a code (see ``binary_codes``).
2. Random hyperplanes deal each label's nodes into small cells, in as many independent tables as it takes for a pair
   at the threshold to share a cell almost surely. A label that is small already is one cell.
3. Only codes travel to the cells. Their confidence bounds clear most nodes of having any partner there.
4. The remaining nodes fetch their vectors. Each pair that the bounds leave open is recomputed in double precision,
   in the first table where it meets. Tasks hand on link counts and a spanning forest, never the pairs.

Larger labels need more tables, so steps 3 and 4 take a few tables at a time. Shuffle space per vector stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import make_list_array, make_struct_array
from musterbook.llm.binary_codes import (
    CODE_TYPE,
    QuantizedVectors,
    encode,
    random_rotation,
)
from musterbook.llm.blocks import iter_blocks
from musterbook.llm.linking import assign_tiles, assign_component_ids, union_edges
from musterbook.operators.skew import lookup_join
from musterbook.storage import Location, prompt_shuffle_cleanup, scratch, stage

_TILE_KEYS = ["table", "cell", "tile"]
_VALUES_PER_BATCH = 500_000


@dataclass(frozen=True)
class CosineSearchConfig:
    """What counts as a link, and how the search for links is cut up.

    Attributes:
        threshold: the least cosine of a link, above 0 and at most 1.
        risk: for a pair right at the threshold, the chance of sharing no cell, and again that of falling outside its
            confidence bound. Closer pairs are missed far less often.
        cell_rows: the intended size of a cell.
        chunk_rows: a cell beyond this size is compared in tiles by many tasks, with the same result.
        tables_per_pass: fewer need less shuffle space at a time and read the codes more often, with the same result.
    """

    threshold: float = 0.93
    risk: float = 1e-5
    cell_rows: int = 256
    chunk_rows: int = 1024
    seed: int = 0
    tables_per_pass: int = 8

    def planes(self, nodes: int) -> int:
        """Hyperplanes per table for a label of this size."""
        return max(math.ceil(math.log2(nodes / self.cell_rows)), 0)

    def tables(self, planes: int) -> int:
        """The number of tables that keeps the chance of sharing no cell within ``risk``."""
        apart = 1 - (1 - math.acos(self.threshold) / math.pi) ** planes
        return math.ceil(math.log(self.risk, apart)) if apart else 1


def cluster_similar_vectors(
    vectors: DataFrame,
    search: CosineSearchConfig = CosineSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Per row: ``vec_id``, the ``n_links`` to other rows, and the smallest id reachable by links as ``component_id``.

    Rows are linked if their labels and lengths are equal and their cosine reaches the threshold; a tie is a link.
    No link is false. The work is close to linear, except that distinct vectors which are all near each other are
    compared pair by pair, spread over tasks, because each one's links are counted.

    A row links with nothing if its label is null, or its vector is null, empty or zero or has a null or non-finite
    component. Repeated rows are linked to each other. Ids may be null or repeated and link nothing; a component
    without any id has a null ``component_id``. Other columns are ignored. An empty table gives no rows.
    """
    rows = vectors.select(*map(column, (id_col, vector_col, label_col))).toDF(
        "vec_id", "vector", "label"
    )
    rows = rows.withColumn("digest", _vector_digest(F.col("vector"), F.col("label")))
    with scratch(vectors.sparkSession) as folder, prompt_shuffle_cleanup(
        vectors.sparkSession
    ):
        coded = _build_quantized_nodes(rows, search, folder / "coded")
        firsts = range(
            0, coded.agg(F.max(F.size("cells"))).first()[0] or 1, search.tables_per_pass
        )
        links = reduce(
            DataFrame.union,
            (
                _find_edges(coded, first, search, folder / f"pass-{first}")
                for first in firsts
            ),
        )

        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = coded.join(counts, "node", "left")
        nodes = nodes.join(
            assign_component_ids(coded, links.select("node", "root"), folder), "node"
        )
        nodes = nodes.select("digest", "links", "copies", "component_id")
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        results = n_links.alias("n_links"), F.coalesce("component_id", "vec_id").alias(
            "component_id"
        )
        return stage(
            lookup_join(rows.select("vec_id", "digest"), nodes, ["digest"]).select(
                "vec_id", *results
            )
        )


def _vector_digest(vector: Column, label: Column) -> Column:
    """128 bits that equal rows share; null for a row that links with nothing. NaN sorts above infinity."""
    finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    usable = label.isNotNull() & finite & F.exists(vector, lambda value: value != 0)
    return F.when(
        usable,
        F.struct(
            F.xxhash64(label, vector).alias("high"),
            F.xxhash64(vector, label).alias("low"),
        ),
    )


def _build_quantized_nodes(
    rows: DataFrame, search: CosineSearchConfig, target: Location
) -> DataFrame:
    """Store each distinct usable vector as a ``node``, with its smallest ``id``, its ``copies`` and its code."""
    distinct = rows.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "label", F.size("vector").alias("length")
    )
    distinct = distinct.agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    with scratch(rows.sparkSession) as folder:
        distinct = stage(
            distinct.withColumn("node", F.monotonically_increasing_id()),
            folder / "distinct",
        )
        sizes = stage(
            distinct.groupBy("label", "length").agg(F.count("*").alias("label_nodes")),
            folder / "sizes",
        )
        return stage(
            _add_codes_and_buckets(
                lookup_join(distinct, sizes, ["label", "length"]), search
            ),
            target,
        )


def _find_edges(
    coded: DataFrame, first: int, search: CosineSearchConfig, folder: Location
) -> DataFrame:
    """The verified links of the pass that begins with table ``first``."""
    sides = F.posexplode(F.slice("cells", first + 1, search.tables_per_pass)).alias(
        "step", "side"
    )
    table = (F.col("step") + first).alias("table")
    cell = F.struct("label", "length", "side").alias("cell")
    members = coded.select("node", "code", "label", "length", sides).select(
        "node", "code", table, cell
    )
    tiled = assign_tiles(members, ["table", "cell"], search.chunk_rows, folder)
    suspects = stage(_find_candidates(tiled, search), folder / "suspects")
    return stage(
        _verify_candidates(suspects.join(coded, "node"), search), folder / "links"
    )


def _add_codes_and_buckets(
    distinct: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Add each node's ``code``, and its ``cells``: for every table, the sides of the hyperplanes that it lies on."""

    def code_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rotation = cache(random_rotation)
        for block in iter_blocks(batches, _VALUES_PER_BATCH):
            vectors = block.field("vector")
            planes = [
                search.planes(nodes) for nodes in block.field("label_nodes").to_pylist()
            ]
            shapes, shape = np.unique(
                [vectors.value_lengths().to_numpy(), planes],
                axis=1,
                return_inverse=True,
            )
            parts = []
            for number, (length, per_table) in enumerate(shapes.T.tolist()):
                units = _units(vectors.filter(shape.ravel() == number))
                code = encode(units @ rotation(length, search.seed), search.seed)
                parts.append(
                    make_struct_array(
                        code=code, cells=_lsh_buckets(units, per_table, search)
                    )
                )
            yield pa.concat_arrays(parts).take(
                np.argsort(np.argsort(shape.ravel(), kind="stable"))
            )

    coder = F.arrow_udf(
        code_batches, f"code {CODE_TYPE}, cells array<long>"
    ).asNondeterministic()
    coded = distinct.withColumn("coded", coder(F.struct("vector", "label_nodes")))
    return coded.select(
        "node", "id", "digest", "label", "length", "copies", "vector", "coded.*"
    )


def _lsh_buckets(
    units: np.ndarray, planes: int, search: CosineSearchConfig
) -> pa.ListArray:
    random = np.random.default_rng([search.seed, 2])
    tables = search.tables(planes)
    sides = (
        units @ random.standard_normal((units.shape[1], planes)) > 0
        for _ in range(tables)
    )
    cells = np.column_stack([side @ (1 << np.arange(planes)) for side in sides])
    return make_list_array(cells.ravel(), np.full(len(units), tables))


def _scale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Equally long vectors in double precision, each scaled by a power of two so that its square cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])


def _units(vectors: pa.ListArray) -> np.ndarray:
    rows = _scale_vectors(vectors)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _candidate_pairs(
    tile: dict, members: pa.StructArray, search: CosineSearchConfig
) -> tuple[np.ndarray, ...]:
    """The members on the tile's two sides, and which of their pairs the codes cannot rule out.

    Either member's signs can rule a pair out, so the verdict does not depend on the order of the rows.
    """
    chunk = members.field("chunk").to_numpy()
    codes = QuantizedVectors.open(members.field("code"))
    left = np.flatnonzero(chunk == tile["low"])
    right = np.flatnonzero(chunk == tile["high"])
    forward = codes.may_reach(left, right, search.threshold, search.risk / 2)
    if tile["low"] == tile["high"]:
        return left, right, np.triu(forward & forward.T, 1)
    return (
        left,
        right,
        forward & codes.may_reach(right, left, search.threshold, search.risk / 2).T,
    )


def _find_candidates(members: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """The members of each tile that may have a partner in it."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, flags = batch["members"], []
            for tile, members in zip(batch["tile"].to_pylist(), lists):
                left, right, open_pairs = _candidate_pairs(tile, members.values, search)
                flags.append(np.zeros(len(members), bool))
                flags[-1][
                    np.append(
                        left[open_pairs.any(axis=1)], right[open_pairs.any(axis=0)]
                    )
                ] = True
            suspect = np.concatenate(flags)
            chosen = lists.flatten().filter(suspect)
            tiles = lists.value_parent_indices().filter(suspect)
            keys = batch.select(_TILE_KEYS).take(tiles)
            yield keys.append_column("node", chosen.field("node")).append_column(
                "chunk", chosen.field("chunk")
            )

    tiles = members.groupBy(*_TILE_KEYS).agg(
        F.collect_list(F.struct("node", "chunk", "code")).alias("members")
    )
    return tiles.filter(F.size("members") > 1).mapInArrow(
        screen, members.select(*_TILE_KEYS, "node", "chunk").schema
    )


def _verify_candidates(suspects: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Per tile, each linked ``node`` with the rows it ``links`` to there and the ``root`` of its tree."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                batch["table"].to_pylist(), batch["tile"].to_pylist(), batch["members"]
            )
            found = [
                _compute_exact_edges(table, tile, members.values, search)
                for table, tile, members in tiles
            ]
            yield pa.record_batch(
                list(np.concatenate(found, axis=1)), ["node", "links", "root"]
            )

    member = F.struct("node", "chunk", "code", "cells", "copies", "vector")
    tiles = suspects.groupBy(*_TILE_KEYS).agg(F.collect_list(member).alias("members"))
    return tiles.drop("cell").mapInArrow(verify, "node long, links long, root long")


def _compute_exact_edges(
    table: int, tile: dict, members: pa.StructArray, search: CosineSearchConfig
) -> np.ndarray:
    left, right, open_pairs = _candidate_pairs(tile, members, search)
    for earlier in (
        members.field("cells").flatten().to_numpy().reshape(len(members), -1).T[:table]
    ):
        open_pairs &= earlier[left, None] != earlier[right]

    vectors = _scale_vectors(members.field("vector"))
    squares = np.einsum("ij,ij->i", vectors, vectors)
    for row in np.flatnonzero(open_pairs.any(axis=1)):
        one, others = left[row], right[open_pairs[row]]
        cosines = (
            vectors[others] @ vectors[one] / np.sqrt(squares[others] * squares[one])
        )
        open_pairs[row, np.flatnonzero(open_pairs[row])] = cosines >= search.threshold

    rows, columns = np.nonzero(open_pairs)
    ones, others = left[rows], right[columns]
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    root = np.arange(len(members))
    union_edges(root, ones, others)
    links = np.bincount(ones, copies[others], len(nodes)) + np.bincount(
        others, copies[ones], len(nodes)
    )
    return np.stack((nodes, links.astype(np.int64), nodes[root]))[:, links > 0]
