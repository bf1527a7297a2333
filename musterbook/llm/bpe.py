"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` file.

Both run in a single pass without a shuffle. Each block of texts is pre-tokenized into pieces, each distinct piece is
encoded once (see ``merge_trees``), and its token ids are mapped back to every occurrence.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import (
    get_string_buffers,
    make_binary_array,
    make_list_array,
    to_python_list,
    sizes_to_offsets,
)
from musterbook.llm.blocks import apply_block_udf, broadcast_object, sanitize_text
from musterbook.llm.merge_trees import PairRanks, merge_pieces
from musterbook.llm.tokenizer_files import read_tokenizer_file

# Pre-tokenization pattern used by GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"

# Fast path: most segments are a single word, which the default pattern matches as one piece.
_SINGLE_WORD_PATTERN = r"^ ?\p{L}+$"


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id. All 256 single bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = PairRanks(ranks)
        self._pattern = pattern

    @classmethod
    def load(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, read_tokenizer_file(rank_file).strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a block."""
        segments, text_offsets = self._stretches(texts)
        segments = segments.dictionary_encode()
        matches = self._matches(segments.dictionary.cast(pa.string()))
        pieces = matches.flatten().cast(pa.binary()).dictionary_encode()

        ids_per_segment = _concat_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), matches.offsets
        )
        return _concat_lists(ids_per_segment.take(segments.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            make_list_array(tokens, ids.value_lengths().to_numpy()), b""
        )

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments at guaranteed piece boundaries, so the regex only scans distinct segments.

        The default pattern always starts a piece at a space followed by non-whitespace, and always ends one at a
        letter that is not followed by another letter.
        """
        data, offsets = get_string_buffers(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern == SPLIT_PATTERN:
            spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
            is_boundary[spaces] = ~np.isin(
                byte_values[spaces + 1], list(_WHITESPACE_LEAD_BYTES)
            )
            lower = np.frombuffer(data.lower(), np.uint8)
            is_letter = (lower >= ord("a")) & (lower <= ord("z"))
            is_boundary[1:-1] |= (
                is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 0x80)
            )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return make_binary_array(data, starts), np.searchsorted(starts, offsets)

    def _matches(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into pieces. Single words take a vectorized fast path; the rest use ``findall``."""
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & (self._pattern == SPLIT_PATTERN)
        words = segments.filter(is_word)
        rest = segments.filter(~is_word)
        matches = pa.array(
            list(map(regex.compile(self._pattern).findall, to_python_list(rest))),
            pa.list_(pa.string()),
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays(
            [make_list_array(words, np.ones(len(words), np.int64)), matches]
        ).take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a single token if it is in the vocabulary, otherwise apply BPE merges to its bytes."""
        data, offsets = get_string_buffers(pieces)
        ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        sizes = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        keep_mask = np.repeat(vocab_ids < 0, sizes)
        token_starts = offsets[:-1][vocab_ids >= 0]
        ids[token_starts], keep_mask[token_starts] = vocab_ids[vocab_ids >= 0], True
        merged, counts = merge_pieces(
            ids[keep_mask], np.diff(sizes_to_offsets(keep_mask)[offsets]), self._pairs
        )
        return make_list_array(merged.astype(np.int32), counts)


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids. The column must not contain nulls."""
    broadcast_vocab = broadcast_object(vocabulary)
    return apply_block_udf(
        lambda texts: broadcast_vocab.value.encode(texts), "array<int>", text
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column. There are no special tokens, and the leftmost pair merges first when ranks tie.

    Null or empty text yields an empty array, and nothing is truncated. All rows are preserved, including duplicates,
    and other columns are unchanged; an existing ``token_ids`` is replaced. Empty input yields empty output.
    """
    return docs.withColumn("token_ids", token_ids(sanitize_text(text_col), vocabulary))


def decode_ids(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. It is binary because a token sequence may end mid-character.

    A null or empty list yields empty bytes, and a list with a null or unknown id yields null. Rows and other columns
    are preserved as in ``encode_texts``.
    """
    broadcast_vocab = broadcast_object(vocabulary)
    ids = F.coalesce(column(ids_col), F.array())
    return docs.withColumn(
        "decoded",
        apply_block_udf(
            lambda block: broadcast_vocab.value.decode(block), "binary", ids
        ),
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
