"""Test that binary-code estimates are unbiased and that similarity edges match an all-pairs comparison."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from onefold.functions.frames import create_literal_df
from onefold.llm import binary_codes, embedding_dedup, group_similar_embeddings, queries
from onefold.llm.cells import assign_cells
from tests.helpers import row_multiset
from tests.llm import brute_force

SCHEMA = "vec_id bigint, embedding array<double>, label int, kept string, node string, vector string"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def make_embeddings_df(spark, rows):
    return create_literal_df(
        spark, [(*row, "clash", "kept", "kept") for row in rows], SCHEMA
    ).coalesce(2)


def vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_estimates_are_unbiased_and_match_reported_standard_error():
    stored = np.eye(48)[0]
    pair = np.array([stored, vector_at_cosine(np.random.default_rng(5), stored, 0.9)])
    z_scores = []
    for seed in range(400):
        rotated = binary_codes.rotate_vectors(pair, seed)
        codes, factors = binary_codes.quantize(rotated[:1])
        error = binary_codes.estimate_inner_products(rotated[1:], codes, factors) - 0.9
        z_scores.append(
            error.item() / binary_codes.standard_errors(factors, 64, 0.9).item()
        )
    assert abs(np.mean(z_scores)) < 0.15 and np.std(z_scores) == pytest.approx(
        1, abs=0.12
    )


def correlated_unit_vectors(rng, count):
    """Generate unit vectors with a mean pairwise cosine similarity of 0.7."""
    vectors = 0.7**0.5 * np.eye(64)[0] + (0.3 / 64) ** 0.5 * rng.normal(
        size=(count, 64)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_grouping_correlated_vectors_matches_brute_force(spark):
    rng = np.random.default_rng(15)
    vectors = list(correlated_unit_vectors(rng, 600))
    vectors += [
        vector_at_cosine(rng, vector, rng.uniform(0.925, 0.94)) for vector in vectors
    ]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    rows += [(2000, [1.0, 2.0], 2), (2001, [2.0, 4.0], 2)]
    grouped_df = group_similar_embeddings(make_embeddings_df(spark, rows), cell_rows=20)
    assert row_multiset(grouped_df.select(*RESULT_COLUMNS)) == row_multiset(
        brute_force.similar_embeddings(rows)
    )


@pytest.mark.parametrize("cells", [256, 65_536])
def test_candidate_pairs_grow_subquadratically(cells):
    vectors = correlated_unit_vectors(np.random.default_rng(16), 300)
    radius = embedding_dedup._SimilaritySearch(0.93, 5, 0).reach(64)
    probe_counts = [
        len(assign_cells(vectors - vectors.mean(0), n, radius, 0)[1].flatten())
        for n in (cells, 4 * cells)
    ]
    assert 4 * probe_counts[1] / probe_counts[0] < 12


def test_empty_table(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_sample_table(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    assert row_multiset(queries.similar_embeddings(spark, data_dir)) == row_multiset(
        brute_force.similar_embeddings(rows)
    )
