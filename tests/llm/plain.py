"""Helpers for the brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import numpy as np
import xxhash


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def connected_components(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum ID in each node's connected component, given a symmetric adjacency matrix."""
    component_ids = {}
    for start in range(len(ids)):
        visited, frontier = {start}, [] if start in component_ids else [start]
        while frontier:
            new_neighbors = (
                set(np.flatnonzero(adjacency[frontier.pop()]).tolist()) - visited
            )
            visited |= new_neighbors
            frontier += new_neighbors
        non_null_ids = [ids[node] for node in visited if ids[node] is not None]
        component_ids = (
            dict.fromkeys(visited, min(non_null_ids, default=None)) | component_ids
        )
    return [component_ids[node] for node in range(len(ids))]


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = word_ngrams(words, min(len(words), 4)) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash_components(ids: list, fingerprints: list[int], max_distance: int) -> list:
    fingerprints = np.array(fingerprints, np.uint64)
    return connected_components(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
