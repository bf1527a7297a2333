"""Test SimHash and embedding clustering against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from musterbook.llm import queries, simhash
from musterbook.llm.binary_codes import QuantizedVectors, encode, random_rotation
from musterbook.llm.embeddings import CosineSearchConfig, cluster_similar_vectors
from tests.llm import made_up, plain
from tests.support import assert_same_rows


def reference_vector_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    adjacency = np.zeros((len(rows), len(rows)), bool)
    groups = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), []).append(index)
    for indices in groups.values():
        unit_vectors = np.array(
            [
                np.array(rows[index][1]) / np.linalg.norm(rows[index][1])
                for index in indices
            ]
        )
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    return list(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            plain.connected_components(ids, adjacency),
        )
    )


def test_simhash_groups_match_brute_force(spark, corpus):
    docs = made_up.read(corpus, "documents", "doc_id", "text")
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [plain.fingerprint(text) for _, text in docs]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        plain.simhash_components(ids, fingerprints, 4),
    )
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_some_grid_mask_excludes_all_differing_segments(max_distance):
    masks = simhash.grid_masks(max_distance)
    for shifts in itertools.combinations(
        range(0, 64, simhash.SEGMENT_BITS), max_distance
    ):
        assert any(not mask & sum(1 << shift for shift in shifts) for mask in masks)


def test_clustering_handles_skewed_buckets_and_long_chains(spark, every_key_heavy):
    rng = random.Random(2)

    def flip_random_bits(bits: int, count: int, width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(flip_random_bits(chain[-1], rng.choices((4, 5), (12, 1))[0]))
    fingerprints = chain + [
        flip_random_bits(center, rng.randint(0, 7), width=24) for _ in range(300)
    ]
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(zip(ids, signed_fingerprints)), "doc_id long, fingerprint long"
    )
    clusters_df = simhash.cluster_fingerprints(df, chunk_rows=16)
    assert_same_rows(
        clusters_df,
        zip(ids, signed_fingerprints, plain.simhash_components(ids, fingerprints, 4)),
    )


def test_embedding_groups_match_brute_force(spark, corpus):
    groups = reference_vector_groups(made_up.read(corpus, "embeddings"), 0.93)
    expected = [(*row, None if row[0] is None else row[0] == row[2]) for row in groups]
    assert_same_rows(queries.embedding_groups(spark, corpus), expected)


def test_edges_are_counted_once_across_passes_tables_and_tiles(spark, every_key_heavy):
    rows = made_up.embeddings(count=450, length=80)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    expected = reference_vector_groups(rows, 0.93)
    assert sum(row[1] for row in expected) > 5000
    assert_same_rows(
        cluster_similar_vectors(
            df, CosineSearchConfig(cell_rows=16, chunk_rows=32, tables_per_pass=6)
        ),
        expected,
    )


def test_estimates_are_unbiased_and_bounds_prune_only_dissimilar_vectors():
    rng = np.random.default_rng(0)
    query, orthogonal, unrelated = np.linalg.qr(rng.standard_normal((64, 3)))[0].T
    unit_vectors = np.stack(
        (query, 0.93 * query + np.sqrt(1 - 0.93**2) * orthogonal, unrelated)
    )
    query_idx = np.array([0])
    other_idx = np.array([1, 2])
    trials = [
        QuantizedVectors.open(encode(unit_vectors @ random_rotation(64, seed), seed))
        for seed in range(400)
    ]
    assert np.mean(
        [codes.estimates(query_idx, other_idx)[0] for codes in trials], axis=0
    ) == pytest.approx([0.93, 0], abs=0.015)
    assert all(
        codes.may_reach(query_idx, other_idx, 0.93, 1e-5).tolist() == [[True, False]]
        for codes in trials
    )
