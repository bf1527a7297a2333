"""Exact SentencePiece token counts from a two-tier lookup of pre-token lengths.

Tokens never span a newline or extend from a word into its trailing spaces. A text can therefore be split into
pre-tokens whose token counts are additive, and nearly all of which recur. The first tier is a broadcast hash table of
the corpus's frequent pre-tokens. The second is a per-worker cache that runs the tokenizer on a miss. Counting is
map-side: neither texts nor their pre-tokens are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame

from musterbook.llm.arrays import (
    get_string_buffers,
    make_binary_array,
    to_python_list,
    sizes_to_offsets,
)
from musterbook.llm.blocks import (
    get_block_bytes,
    iter_blocks,
    apply_block_udf,
    broadcast_object,
    sanitize_text,
)
from musterbook.llm.hashtable import HashTable
from musterbook.llm.tokenizer_files import read_tokenizer_file
from musterbook.llm.words import xxh64

# These limits bound the memory used by the two tiers. They affect performance only, never the counts.
MAX_CACHED_PRETOKEN_LENGTH = 64
CACHE_ENTRIES = 500_000

_SPACE_MARK = "▁"


class TokenCounter:
    """Token counter for a SentencePiece BPE model, with precomputed lengths for frequent pre-tokens.

    Raises:
        ValueError: if the model normalizes text or has tokens that span pre-tokens.
    """

    def __init__(self, model_proto: bytes, frequent: pa.Array):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._frequent = frequent
        self._table = HashTable(xxh64(frequent))
        self._lengths = self._encode(to_python_list(frequent)).astype(np.int32)
        self._cache: dict[bytes, int] = {}
        self._require_additive_lengths()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pretokens, offsets = _pretokenize(texts)
        encoded = pretokens.dictionary_encode()
        indices = self._table.find(xxh64(encoded.dictionary))
        candidates = self._frequent.take(pa.array(indices, mask=indices < 0))
        is_hit = (
            pc.equal(candidates, encoded.dictionary)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

        lengths = np.empty(len(is_hit), np.int64)
        lengths[is_hit] = self._lengths[indices[is_hit]]
        lengths[~is_hit] = self._through_cache(
            to_python_list(encoded.dictionary.filter(~is_hit))
        )
        return pa.array(
            np.diff(sizes_to_offsets(lengths[encoded.indices.to_numpy()])[offsets])
        )

    def _through_cache(self, pretokens: list[bytes]) -> np.ndarray:
        if len(self._cache) > CACHE_ENTRIES:
            self._cache.clear()
        lengths = np.array(
            [self._cache.get(pretoken, 0) for pretoken in pretokens], np.int64
        )
        miss_indices = np.flatnonzero(lengths == 0)
        uncached = [pretokens[i] for i in miss_indices.tolist()]
        lengths[miss_indices] = self._encode(uncached)
        self._cache.update(
            entry
            for entry in zip(uncached, lengths[miss_indices].tolist())
            if len(entry[0]) <= MAX_CACHED_PRETOKEN_LENGTH
        )
        return lengths

    def _encode(self, pretokens: list[bytes]) -> np.ndarray:
        """Return each pre-token's token count. A leading newline isolates it from the model's dummy prefix space."""
        token_ids = self._model.encode(
            [b"\n" + pretoken for pretoken in (b"", *pretokens)], num_threads=1
        )
        lengths = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
        return lengths[1:] - lengths[0]

    def _require_additive_lengths(self) -> None:
        boundary_pattern = re.compile(f"\n|[^{_SPACE_MARK}]{_SPACE_MARK}")
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        samples = ["word", "  two  spaces ", "line\n\n next\tﬁeld"]
        expected = [len(self._model.encode(sample)) for sample in samples]
        if (
            any(map(boundary_pattern.search, pieces))
            or self.count(pa.array(samples)).to_pylist() != expected
        ):
            raise ValueError(
                "this model's token counts are not the sum of those of its pre-tokens"
            )


def count_tokens(
    docs: DataFrame,
    model_file: str,
    text_col: str = "text",
    frequent: pa.Array | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and nothing is truncated. All rows, including duplicates, are kept with
    their other columns unchanged. An existing ``n_tokens`` column is overwritten. Empty input returns no rows.

    Args:
        frequent: a precomputed ``find_frequent_pretokens`` result, which saves a scan. It never affects the counts.
    """
    frequent = find_frequent_pretokens(docs, text_col) if frequent is None else frequent
    counter_bc = broadcast_object(
        TokenCounter(read_tokenizer_file(model_file), frequent)
    )
    counts = apply_block_udf(
        lambda texts: counter_bc.value.count(texts), "long", sanitize_text(text_col)
    )
    return docs.withColumn("n_tokens", counts)


def find_frequent_pretokens(
    docs: DataFrame, text_col: str = "text", size: int = 100_000
) -> pa.Array:
    """Return up to ``size`` heavy hitters among the pre-tokens of all texts.

    Each task summarizes its partition in bounded memory. Globally frequent pre-tokens are frequent in most
    partitions, so the summaries are merged without a shuffle: each task emits only those that hash to its partition id.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    block_bytes = get_block_bytes(docs.sparkSession)
    n_partitions = max(texts.rdd.getNumPartitions(), 1)

    def emit_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pretokens, counts = _find_heavy_hitters(
            (
                _count_pretokens(block["text"])
                for block in iter_blocks(batches, block_bytes)
            ),
            size,
        )
        partition_id = TaskContext.get().partitionId()
        assigned_indices = np.flatnonzero(
            xxh64(pretokens) % n_partitions == partition_id
        )
        quota = len(range(partition_id, size, n_partitions))
        yield pa.record_batch(
            {
                "pretoken": pretokens.take(
                    assigned_indices[np.argsort(-counts[assigned_indices])[:quota]]
                )
            }
        )

    return (
        texts.mapInArrow(emit_heavy_hitters, "pretoken binary")
        .toArrow()["pretoken"]
        .combine_chunks()
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pre-tokens and per-text offsets. Non-empty texts get a leading space to match the model."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
    data, offsets = get_string_buffers(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    byte_values = np.frombuffer(data, np.uint8)
    is_space = byte_values == ord(" ")
    is_boundary = np.append(byte_values == ord("\n"), True)
    is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return make_binary_array(data, starts), np.searchsorted(starts, offsets)


def _count_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    value_counts = _pretokenize(texts)[0].value_counts()
    value_counts = value_counts.filter(
        pc.less_equal(
            pc.binary_length(value_counts.field("values")), MAX_CACHED_PRETOKEN_LENGTH
        )
    )
    return value_counts.field("values"), value_counts.field("counts").to_numpy()


def _find_heavy_hitters(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], size: int
) -> tuple[pa.Array, np.ndarray]:
    """Build a Misra-Gries summary, which retains every pre-token with a relative frequency above ``1 / size``."""
    candidates = pa.array([], pa.binary())
    counts = np.empty(0, np.int64)
    for pretokens, block_counts in partial_counts:
        encoded = pa.concat_arrays(
            [candidates, pretokens.cast(pa.binary())]
        ).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.concatenate((counts, block_counts))
        ).astype(np.int64)
        if len(counts) > size:
            counts -= np.partition(counts, -size - 1)[-size - 1]
        candidates = encoded.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    return candidates, counts
