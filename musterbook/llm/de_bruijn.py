"""The compacted De Bruijn graph of a corpus's word sequences.

Each word k-gram is an edge from the vertex of its first k - 1 words to that of its last k - 1, and a document is a
walk. A vertex is a junction if walks enter it or leave it in more than one way, counting the start and end of a walk.
Paths between junctions do not branch, so a walk that traverses one edge of such a path traverses all of it.
Compaction therefore needs no iteration: find the junctions, join them to the walks, and split the walks there
(Minkin, Pham and Medvedev, "TwoPaCo", 2017).

Each block of documents sends one 12-byte record per distinct vertex to the shard that owns it. This pre-aggregation
limits skew: a passage found in a third of all documents still costs only one record per vertex and block. A hash
collision between two vertices only adds a false junction, which splits all their walks consistently and does not
affect the results.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    get_string_buffers,
    make_binary_array,
    make_list_array,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    concat_ranges,
)
from musterbook.llm.blocks import get_block_bytes
from musterbook.llm.hashtable import FIBONACCI_MULTIPLIER, HashTable
from musterbook.llm.words import split_words
from musterbook.storage import Location, stage

# A block's record for one vertex: 32 bits of its hash, and a hash of its transition (the previous and next word).
_VISIT_DTYPE = np.dtype([("tag", "<u4"), ("way", "<u8")])
_BRANCHING_SENTINEL = 0
_BLOCKS_PER_SHARD = 2


class _Walks:
    """The vertices visited by one block's documents, in order. A vertex id packs its shard and 32-bit hash tag."""

    def __init__(self, texts: pa.Array, k: int, n_shards: int):
        self._words, self._k = split_words(texts), k
        self._hashes, self._first_words = (
            self._words.hashes(),
            sizes_to_offsets(self._words.per_text)[:-1],
        )
        lengths = np.where(self._words.per_text >= k, self._words.per_text - k + 2, 0)
        self._text, self._word = parent_indices(lengths), concat_ranges(
            self._first_words, lengths
        )
        self._firsts = sizes_to_offsets(lengths)[:-1][lengths > 0]
        self._lasts = np.cumsum(lengths)[lengths > 0] - 1

        hashes = np.zeros(max(len(self._hashes) - k + 2, 0), np.uint64)
        for offset in range(k - 1):
            hashes *= FIBONACCI_MULTIPLIER
            hashes += self._hashes[offset : offset + len(hashes)]
        hashes = hashes[self._word]
        self._vertices = (
            (hashes >> 32) * n_shards >> 32 << 32 | (hashes ^ hashes >> 32) & 0xFFFFFFFF
        ).view(np.int64)

    def visits(self, shard_range: range) -> tuple[np.ndarray, pa.Array]:
        """Return the shards in ``shard_range`` that own a vertex of this block, and the packed visits for each."""
        padded = np.append(self._hashes, np.uint64(0))
        prev_hashes = padded[self._word - 1]
        next_hashes = padded[self._word + self._k - 1]
        prev_hashes[self._firsts], next_hashes[self._lasts] = 0, 0
        idx = np.flatnonzero(
            (self._vertices >= shard_range.start << 32)
            & (self._vertices < shard_range.stop << 32)
        )
        idx = idx[np.argsort(self._vertices[idx])]
        vertices = self._vertices[idx]
        transitions = prev_hashes[idx] * FIBONACCI_MULTIPLIER + next_hashes[idx]

        starts = run_starts(vertices)
        visits = np.empty(len(starts), _VISIT_DTYPE)
        visits["tag"], visits["way"] = vertices[
            starts
        ] & 0xFFFFFFFF, _common_transition(transitions, starts)
        shards = vertices[starts] >> 32
        offsets = run_starts(shards)
        return shards[offsets], make_binary_array(
            visits.tobytes(), np.append(offsets, len(visits)) * _VISIT_DTYPE.itemsize
        )

    def paths(self, junctions: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Split the walks at the junctions and return each path's document index, word span and content digest."""
        is_boundary = HashTable(junctions).find(self._vertices) >= 0
        is_boundary[self._firsts], is_boundary[self._lasts] = True, True
        text_idx = self._text[is_boundary]
        word_idx = self._word[is_boundary]
        path_starts = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        doc_idx = text_idx[path_starts]
        start = word_idx[path_starts]
        end = word_idx[path_starts + 1] + self._k - 1

        joined_words, offsets = get_string_buffers(
            pc.binary_join_element_wise(self._words.values, b"", b" ")
        )
        spans = zip(offsets[start].tolist(), offsets[end].tolist())
        digests = [
            hashlib.blake2b(joined_words[lo:hi], digest_size=16).digest()
            for lo, hi in spans
        ]
        return {
            "place": doc_idx.astype(np.int32),
            "start": start - self._first_words[doc_idx],
            "end": end - self._first_words[doc_idx],
            "digest": pa.array(digests, pa.binary()),
        }


def compacted_paths(
    blocks: DataFrame, k: int, total_bytes: int, passes: int, staging_dir: Location
) -> DataFrame:
    """Return every traversal of a nonbranching path in the staged blocks (``block``, ``doc_ids``, ``texts``).

    Each row has the source coordinates ``block``, ``place``, ``doc_id``, ``start`` and ``end`` (word offsets, end
    exclusive), and a 128-bit BLAKE2 ``digest`` of the words in that span, which is independent of the graph's hashes.

    Args:
        passes: number of sequential passes used to find junctions. Peak shuffle space is divided by this number.
    """
    spark = blocks.sparkSession
    shards_by_size = math.ceil(
        total_bytes / passes / (_BLOCKS_PER_SHARD * get_block_bytes(spark))
    )
    shards_per_pass = max(
        shards_by_size, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_shards = shards_per_pass * passes
    pass_results = []
    for first_shard in range(0, n_shards, shards_per_pass):
        pass_junctions = _find_junctions(
            blocks, k, n_shards, range(first_shard, first_shard + shards_per_pass)
        )
        pass_results.append(
            stage(pass_junctions, staging_dir / f"junctions-{first_shard}")
        )
    junctions = reduce(DataFrame.union, pass_results).groupBy("block")
    junctions = junctions.agg(F.flatten(F.collect_list("junctions")).alias("junctions"))

    def split_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            paths = _Walks(row["texts"].values, k, n_shards).paths(
                row["junctions"].values.to_numpy()
            )
            block = np.full(len(paths["place"]), row["block"].as_py())
            doc_ids = row["doc_ids"].values
            yield pa.record_batch(
                {"block": block, "doc_id": doc_ids.take(paths["place"]), **paths}
            )

    walks = blocks.join(junctions, "block", "left").withColumn(
        "junctions", F.coalesce("junctions", F.array())
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return walks.mapInArrow(
        split_walks,
        f"block long, doc_id {id_type}, place int, start long, end long, digest binary",
    )


def _find_junctions(
    blocks: DataFrame, k: int, n_shards: int, shard_range: range
) -> DataFrame:
    """Return the ``junctions`` that each ``block`` visits, with one row per shard and block."""

    def emit_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shard, visits = _Walks(row["texts"].values, k, n_shards).visits(shard_range)
            block = np.full(len(shard), row["block"].as_py())
            yield pa.record_batch(
                {"shard": shard.astype(np.int32), "block": block, "visits": visits}
            )

    block_visits = blocks.select("block", "texts").mapInArrow(
        emit_visits, "shard int, block long, visits binary"
    )
    one_shard_per_task = block_visits.repartitionById(
        len(shard_range), "shard"
    ).groupBy("shard")
    return one_shard_per_task.applyInArrow(
        _find_branching_vertices, "block long, junctions array<long>"
    )


def _find_branching_vertices(reports: pa.Table) -> pa.Table:
    data, offsets = get_string_buffers(reports["visits"].combine_chunks())
    visits = np.frombuffer(data, _VISIT_DTYPE)
    sorted_keys = np.sort(
        visits["tag"].astype(np.uint64) << 32 | np.arange(len(visits), dtype=np.uint64)
    )
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    starts = run_starts(sorted_keys >> 32)
    is_junction = (
        _common_transition(visits["way"][order], starts) == _BRANCHING_SENTINEL
    )

    visit_idx = np.sort(
        order[np.repeat(is_junction, np.diff(starts, append=len(order)))]
    )
    counts = np.diff(np.searchsorted(visit_idx, offsets // _VISIT_DTYPE.itemsize))
    junctions = make_list_array(
        reports["shard"][0].as_py() << 32 | visits["tag"][visit_idx].astype(np.int64),
        counts,
    )
    return pa.table({"block": reports["block"], "junctions": junctions}).filter(
        counts > 0
    )


def _common_transition(transitions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the transition shared by each run of visits to a vertex, or ``_BRANCHING_SENTINEL`` if they differ."""
    common = transitions[starts]
    changed = np.concatenate(([False], transitions[1:] != transitions[:-1]))
    changed[starts] = False
    common[np.searchsorted(starts, np.flatnonzero(changed), side="right") - 1] = (
        _BRANCHING_SENTINEL
    )
    return common
