"""Word splitting and hashing for blocks of UTF-8 texts."""

from __future__ import annotations

import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from musterbook.llm.arrays import get_string_buffers, make_binary_array, to_python_list

# Regex classes for word characters. Both match every non-ASCII character, so they can be applied byte by byte.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LOWER_CASE_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

HASH_SEED = 42


class Words(NamedTuple):
    """The words of all texts in a block, flattened in order."""

    values: pa.Array
    per_text: np.ndarray
    byte_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, hashing each distinct word only once."""
        encoded = self.values.dictionary_encode()
        return xxh64(encoded.dictionary)[encoded.indices.to_numpy()]


def split_words(
    texts: pa.Array, char_class: str = NOT_SPACE, lower: bool = False
) -> Words:
    """Split each text into maximal runs of ``char_class``, lowercasing A-Z first if ``lower`` is set."""
    data, offsets = get_string_buffers(texts)
    data = data.lower() if lower else data
    word_byte_table = bytes(
        re.match(char_class, chr(byte)) is not None for byte in range(256)
    )
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    follows_word_byte = np.concatenate(([False], is_word_byte))
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]

    word_bytes = np.frombuffer(data, np.uint8)[is_word_byte]
    byte_starts = np.flatnonzero(is_word_start)
    values = make_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return Words(values, np.diff(np.searchsorted(byte_starts, offsets)), byte_starts)


def xxh64(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string, using the same seed as Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest, to_python_list(strings), itertools.repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(strings))
