"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each stored row is a segment: the term dictionary of one block of documents and
the sorted positions of every term. The postings of a frequent term are therefore spread across all segments, and
neither indexing nor searching requires a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import (
    sizes_to_offsets,
    make_single_list_array,
    parent_indices,
    slice_by_budget,
    concat_ranges,
)
from musterbook.llm.blocks import (
    BLOCK_FILE_LAYOUT,
    get_block_bytes,
    map_blocks,
    broadcast_object,
    sanitize_text,
)
from musterbook.llm.frames import column_type_ddl
from musterbook.llm.words import LOWER_CASE_OR_DIGIT, split_words
from musterbook.storage import Location

# Phrases are broadcast in batches of about this many blocks of text. Each batch scans the index once.
BLOCKS_PER_BATCH = 16

_CANDIDATES_PER_BATCH = 500_000
_NO_POSITION = 1 << 31


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms: runs of letters and digits, with ASCII letters lowercased."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"{LOWER_CASE_OR_DIGIT}+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. ``segment`` and ``place`` identify an input row, even if its id is null or duplicated."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        target: Location,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> PositionalIndex:
        """Index every word of every text and write the postings to ``target``, which must be an unused location."""
        texts = docs.select(
            sanitize_text(text_col).alias("text"), column(id_col).alias("doc_id")
        )
        schema = (
            f"doc_ids array<{column_type_ddl(texts, 'doc_id')}>, n_words array<long>, "
            "terms array<string>, frequencies array<int>, positions binary"
        )
        segments = map_blocks(texts, _build_index_segment, schema).withColumn(
            "segment", F.monotonically_increasing_id()
        )
        BLOCK_FILE_LAYOUT.write(segments, target)
        return cls(BLOCK_FILE_LAYOUT.read(target, segments.schema))

    @classmethod
    def open(cls, source: Location) -> PositionalIndex:
        """Load an index previously written by ``build``."""
        return cls(source.spark.read.parquet(source.uri))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``place``, ``doc_id`` and ``n_words`` for every indexed row."""
        rows = self.segments.select(
            "segment",
            F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"),
        )
        return rows.select(
            "segment", "place", F.col("doc.doc_ids").alias("doc_id"), "doc.n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Match the ``terms`` of each of the distinct ``phrases`` in order, allowing up to ``slop`` intervening words.

        Returns one row per passage: ``segment``, ``place``, ``doc_id``, the phrase's ``item_id``, the word offsets
        ``start`` and ``end`` (exclusive), and ``exact`` (true if there are no intervening words). Overlapping matches
        with the same ``item_id`` and ``exact`` are merged into one passage. A match runs from an occurrence of the
        first term to its earliest possible end.
        """
        phrase_bytes = F.octet_length(
            F.concat_ws(" ", F.col("item_id").cast("string"), "terms")
        )
        total_bytes = phrases.agg(F.sum(phrase_bytes)).first()[0] or 1
        n_batches = math.ceil(
            total_bytes / (BLOCKS_PER_BATCH * get_block_bytes(phrases.sparkSession))
        )
        batch_id = F.pmod(F.xxhash64("item_id", "terms"), n_batches)
        return reduce(
            DataFrame.union,
            (
                self._search_lot(phrases.filter(batch_id == i), slop)
                for i in range(n_batches)
            ),
        )

    def _search_lot(self, phrases: DataFrame, slop: int) -> DataFrame:
        broadcast_phrases = broadcast_object(_Phrases(phrases.toArrow()))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield _Segment(row).passages(broadcast_phrases.value, slop)

        id_fields = f"doc_id {column_type_ddl(self.documents(), 'doc_id')}, item_id {column_type_ddl(phrases, 'item_id')}"
        return self.segments.mapInArrow(
            search_partition,
            f"segment long, place int, {id_fields}, start long, end long, exact boolean",
        )


def _build_index_segment(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index segment. Positions are delta-encoded and split into byte planes to improve compression."""
    words = split_words(block["text"], LOWER_CASE_OR_DIGIT, lower=True)
    encoded = words.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    byte_planes = (
        np.diff(positions, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T
    )
    segment = {
        "doc_ids": make_single_list_array(block["doc_id"]),
        "n_words": make_single_list_array(words.per_text),
        "terms": make_single_list_array(encoded.dictionary.cast(pa.string())),
        "frequencies": make_single_list_array(np.bincount(term_ids).astype(np.int32)),
        "positions": pa.array([byte_planes.tobytes()]),
    }
    return pa.record_batch(segment)


class _Phrases:
    """Dictionary-encoded phrases, stored as right-padded rows of vocabulary indices."""

    def __init__(self, table: pa.Table):
        terms = table["terms"].combine_chunks()
        item_ids = table["item_id"].combine_chunks()
        words = terms.flatten().dictionary_encode()
        items = item_ids.dictionary_encode(null_encoding="encode")
        self.vocabulary = words.dictionary
        self.item_ids = items.dictionary
        self.items = items.indices.to_numpy()
        self.lengths = pc.list_value_length(terms).to_numpy()
        self.filled = np.arange(self.lengths.max(initial=1)) < self.lengths[:, None]
        self.words = np.zeros(self.filled.shape, np.int32)
        self.words[self.filled] = words.indices.to_numpy()


class _Segment:
    """An index segment decoded for searching. Positions are word offsets from the start of its first document."""

    def __init__(self, row: pa.StructScalar):
        self._number = row["segment"].as_py()
        self._doc_ids = row["doc_ids"].values
        self._terms = row["terms"].values
        self._doc_starts = sizes_to_offsets(row["n_words"].values.to_numpy())
        self._frequencies = np.append(row["frequencies"].values.to_numpy(), 0)
        byte_planes = np.frombuffer(row["positions"].as_buffer(), np.uint8).reshape(
            4, -1
        )
        self._positions = np.cumsum(byte_planes.T.copy().view("<i4"), dtype=np.int64)
        self._postings = np.append(
            parent_indices(self._frequencies) << 32 | self._positions, 1 << 62
        )

    def passages(self, phrases: _Phrases, slop: int) -> pa.RecordBatch:
        """Return the matches of all phrases, merging overlaps that share an item and exact-match flag."""
        phrase, start, end = np.concatenate(
            [np.empty((3, 0), np.int64), *self._matches(phrases, slop)], axis=1
        )
        group_key = 2 * phrases.items[phrase].astype(np.int64) + (
            end - start == phrases.lengths[phrase]
        )
        starts = np.sort(group_key << 32 | start)
        ends = np.sort(group_key << 32 | end)
        is_first = starts >= np.concatenate(([0], ends))[:-1]
        group_key = starts[is_first] >> 32
        start = starts[is_first] & 0xFFFFFFFF
        end = ends[np.roll(is_first, -1)] & 0xFFFFFFFF

        doc_index = self._document_at(start)
        columns = {
            "segment": np.full(len(doc_index), self._number),
            "place": doc_index.astype(np.int32),
            "doc_id": self._doc_ids.take(doc_index),
            "item_id": phrases.item_ids.take(group_key // 2),
            "start": start - self._doc_starts[doc_index],
            "end": end - self._doc_starts[doc_index],
            "exact": group_key % 2 == 1,
        }
        return pa.record_batch(columns)

    def _matches(self, phrases: _Phrases, slop: int) -> Iterator[np.ndarray]:
        """Intersect each phrase's posting lists, rarest term first, with positions aligned to the phrase start."""
        term_ids = (
            pc.index_in(phrases.vocabulary, self._terms)
            .fill_null(-1)
            .to_numpy()[phrases.words]
        )
        frequencies = np.where(
            phrases.filled, self._frequencies[term_ids], _NO_POSITION
        )
        min_frequency = frequencies.min(axis=1)
        eligible = np.flatnonzero(min_frequency > 0)
        posting_offsets = sizes_to_offsets(self._frequencies)
        for batch_slice in slice_by_budget(
            min_frequency[eligible] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            batch = eligible[batch_slice]
            term_order = np.argsort(frequencies[batch], axis=1)
            anchors = term_ids[batch, term_order[:, 0]]
            candidate = parent_indices(min_frequency[batch])
            start = (
                self._positions[
                    concat_ranges(posting_offsets[anchors], min_frequency[batch])
                ]
                - term_order[candidate, 0]
            )
            for offsets in term_order.T[1:]:
                phrase = batch[candidate]
                offset = offsets[candidate]
                within_slop = (
                    self._next(term_ids[phrase, offset], start + offset - slop)
                    <= start + offset + slop
                )
                keep_mask = within_slop | ~phrases.filled[phrase, offset]
                candidate = candidate[keep_mask]
                start = start[keep_mask]
            yield self._in_order(
                batch[candidate], start, term_ids, phrases.lengths, slop
            )

    def _in_order(
        self,
        phrase: np.ndarray,
        start: np.ndarray,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Return (phrase, start, end) for candidates whose terms occur in order, within ``slop``, in one document."""
        candidate_starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        candidate_keys = np.unique(phrase[:, None] << 32 | candidate_starts)
        phrase = candidate_keys >> 32
        start = candidate_keys & 0xFFFFFFFF
        end = start
        for offset in range(term_ids.shape[1]):
            end = np.where(
                offset < lengths[phrase],
                self._next(term_ids[phrase, offset], end) + 1,
                end,
            )
        max_end = np.minimum(
            start + lengths[phrase] + slop,
            self._doc_starts[self._document_at(start) + 1],
        )
        return np.stack((phrase, start, end))[
            :, (self._next(term_ids[phrase, 0], start) == start) & (end <= max_end)
        ]

    def _next(self, term_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``, or ``_NO_POSITION`` if there is none."""
        base = term_id.astype(np.int64) << 32
        posting = self._postings[
            np.searchsorted(self._postings, base + np.maximum(position, 0))
        ]
        return np.minimum(posting - base, _NO_POSITION)

    def _document_at(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, position, side="right") - 1
