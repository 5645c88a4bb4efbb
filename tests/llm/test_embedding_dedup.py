"""Tests for lattice LSH deduplication against a brute-force baseline on synthetic vectors."""

import numpy as np
import pytest

from clickmill.llm.embedding_dedup import find_near_duplicate_vectors
from clickmill.llm.lattice import ROOTS, design_index, nearest_e8
from tests.builders import make_df, values
from tests.llm.corpus import components, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    nearest = nearest_e8(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert len(ROOTS) == 240 and ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("count", [10**3, 10**7, 10**10])
def test_recall_at_threshold_holds_across_corpus_sizes(count):
    rng = np.random.default_rng(1)
    index = design_index(count, threshold=0.95, recall=0.99)
    vectors = normalize_vectors(rng.normal(size=(1500, 64)))
    cells = index.cells(vectors)
    rotated_cells = index.cells(rotate_vectors(rng, vectors, 0.95))
    assert (cells[:, :, None] == rotated_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.97
    assert (cells[1:, :, None] == cells[:-1, None, :]).any(axis=(1, 2)).mean() <= 0.02


def test_matches_brute_force_with_skewed_cells(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    groups = [
        base_vectors,
        rotate_vectors(rng, base_vectors, rng.uniform(0.93, 0.97, 200)),
        rotate_vectors(rng, base_vectors[[0] * 300], rng.uniform(0.96, 1, 300)),
        rotate_vectors(rng, base_vectors[[1] * 100], 0.999) * 7,
        base_vectors[[0, 2] * 30],
    ]
    vectors = rng.permutation(np.vstack(groups)).astype(np.float32)
    normalized = normalize_vectors(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = components(range(len(normalized)), np.argwhere(adjacency).tolist())

    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(vectors_df, "cell", "node", "kept"),
        recall=0.99999,
        block_rows=40,
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (n, adjacency[n].sum(), c, n == c) for n, c in component_ids.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 2.0]), (20, [1.0, 2.0, 0.0])]
    rows += [(21, [1.0, 2.0]), (21, [1.0, 2.0]), (22, [1e38, 2e38])]
    assert values(
        find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA)),
        *RESULT_COLUMNS
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in [*range(12), 20]),
        *[(21, 2, 21, True)] * 2,
        (22, 2, 21, False),
    ]


def test_empty_input(spark):
    assert (
        values(
            find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)),
            *RESULT_COLUMNS
        )
        == []
    )
