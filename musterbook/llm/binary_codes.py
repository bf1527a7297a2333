"""Binary quantization for estimating cosine similarity with an error bound.

A unit vector is randomly rotated and encoded as the sign of each coordinate. Dividing the code's inner product with
another vector by a stored correction factor (the code's inner product with its own vector) gives an unbiased estimate
of the cosine similarity (Gao and Long, "RaBitQ", 2024). The other vector is quantized to four bits per coordinate,
with stochastic rounding to keep the estimate unbiased.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from musterbook.llm.arrays import (
    get_string_buffers,
    make_binary_array,
    make_struct_array,
)

CODE_TYPE = "struct<signs: binary, factor: float, levels: binary, step: float>"

_MAX_QUANTIZATION_LEVEL = 7


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation with orthonormal rows, padding the output dimension to a multiple of 64."""
    padded_dim = 64 * math.ceil(dimensions / 64)
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).standard_normal((padded_dim, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, seed: int) -> pa.StructArray:
    """Quantize rotated unit vectors into ``CODE_TYPE`` structs."""
    dim = rotated.shape[1]
    step = np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
    rounded = np.floor(
        rotated / step[:, None] + np.random.default_rng([seed, 1]).random(dim)
    )
    levels = (
        np.clip(rounded, -_MAX_QUANTIZATION_LEVEL, _MAX_QUANTIZATION_LEVEL)
        + _MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    return make_struct_array(
        signs=_matrix_to_binary(np.packbits(rotated > 0, axis=1)),
        factor=(np.abs(rotated).sum(axis=1) / math.sqrt(dim)).astype(np.float32),
        levels=_matrix_to_binary(levels[:, : dim // 2] << 4 | levels[:, dim // 2 :]),
        step=step.astype(np.float32),
    )


class QuantizedVectors(NamedTuple):
    """Quantized vectors of equal dimension, unpacked for similarity estimation."""

    corrected: np.ndarray
    factor: np.ndarray
    rounded: np.ndarray
    step: np.ndarray

    @classmethod
    def open(cls, codes: pa.StructArray) -> QuantizedVectors:
        """Unpack the codes produced by ``encode``."""
        factor = codes.field("factor").to_numpy()
        step = codes.field("step").to_numpy()
        signs = (
            2
            * np.unpackbits(_binary_to_matrix(codes.field("signs")), axis=1).astype(
                np.float32
            )
            - 1
        )
        packed = _binary_to_matrix(codes.field("levels"))
        levels = (
            np.hstack((packed >> 4, packed & 15)).astype(np.float32)
            - _MAX_QUANTIZATION_LEVEL
        )
        return cls(
            signs / (math.sqrt(signs.shape[1]) * factor[:, None]),
            factor,
            levels * step[:, None],
            step,
        )

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return unbiased pairwise cosine similarity estimates between the ``left`` and ``right`` rows."""
        return self.corrected[left] @ self.rounded[right].T

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float, miss_rate: float
    ) -> np.ndarray:
        """Flag pairs whose upper confidence bound reaches ``threshold``; ``miss_rate`` bounds the false negative rate.

        Both error terms are sub-Gaussian: sign quantization error, which shrinks with the angle, and rounding error.
        """
        factor = self.factor[left]
        dim = self.corrected.shape[1]
        sign_variance = np.maximum(1 - factor**2, 0) * (1 - threshold**2) / (dim - 1)
        sigma = (
            np.sqrt(sign_variance + self.step[right].max(initial=0) ** 2 / 4) / factor
        )
        return (
            self.estimates(left, right)
            >= (threshold - math.sqrt(-2 * math.log(miss_rate)) * sigma)[:, None]
        )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return make_binary_array(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _binary_to_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(get_string_buffers(values)[0], np.uint8).reshape(
        len(values), -1
    )
