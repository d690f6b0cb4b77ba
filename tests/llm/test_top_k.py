"""Tests for pruned top-k inner product search against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import top_k
from casemart.llm.queries import nearest_embeddings
from casemart.llm.sql import NEAREST_EMBEDDINGS
from casemart.llm.top_k import (
    search_block,
    compute_segment_statistics,
    top_k_inner_products,
)
from tests.llm.support import run_duckdb_query, table, with_conflicting_columns
from tests.support.comparing import assert_same_rows
from tests.support.rows import bag

WHOLE, REAL = (
    f"vec_id bigint, embedding array<{element_type}>"
    for element_type in ("bigint", "float")
)


def brute_force_top_k(queries, candidates, k: int) -> Counter:
    neighbors = Counter()
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        neighbors.update(
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(scored[:k], 1)
        )
    return neighbors


def test_upper_bounds_tighten_with_shorter_segments():
    vectors = np.random.default_rng(0).normal(size=(50, 32))
    statistics = [compute_segment_statistics(vectors, length) for length in (32, 8, 2)]
    bounds = [matrix @ matrix.T for matrix in (*statistics, vectors)]
    assert (np.diff(bounds, axis=0) < 1e-9).all()


def test_prunes_most_pairs_of_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(0).normal(size=(8000, 64)).cumsum(axis=1)
    vectors = pa.table({"vec_id": range(8000), "embedding": list(random_walks)})
    original_exact_scores = top_k._exact_scores
    pair_counts = []

    def count_and_score(queries, query_indices, *args):
        pair_counts.append(len(query_indices))
        return original_exact_scores(queries, query_indices, *args)

    monkeypatch.setattr(top_k, "_exact_scores", count_and_score)
    actual = search_block(vectors[:20], vectors, 3, (16, 4, 2))
    scores = random_walks[:20] @ random_walks.T
    np.fill_diagonal(scores, -np.inf)
    assert actual["vec_id"].to_pylist() == np.argsort(-scores)[:, :3].ravel().tolist()
    assert sum(pair_counts) < 0.05 * scores.size


def test_blocked_search_handles_ties_duplicates_and_ragged_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.integers(-3, 4, 13).tolist() for _ in range(900)]
    vectors += [vectors[0]] * 400 + [
        [0] * 13,
        [],
        [5, -5],
        [2**29 + 1] * 20,
        [2**29 + 3] * 20,
    ]
    rows = [*enumerate(vectors), (7, vectors[7])]
    queries = rows[::60] + rows[-6:]
    result_df = top_k_inner_products(
        table(spark, WHOLE, queries + queries[:2]),
        with_conflicting_columns(table(spark, WHOLE, rows)),
        k=5,
        query_block=10,
        candidate_block=600,
    )
    assert bag(result_df) == brute_force_top_k(queries, rows, 5)


def test_ignores_invalid_rows(spark, tmp_path):
    valid_rows = [(0, [1.0, -0.25]), (20, [0.5, 0.5]), (3, [-0.0078125, 2.0])]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 0.0],
    ]
    rows = [*valid_rows, *zip(range(40, 200, 20), invalid_vectors), (None, [9.0, 9.0])]
    vectors_df = table(spark, REAL, rows)
    assert bag(top_k_inner_products(vectors_df, vectors_df, k=20)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )

    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 20, 1536), (0, 2, 3, -2112), (20, 1, 3, 4064), (20, 2, 0, 1536)]
    assert bag(nearest_embeddings(spark, str(tmp_path))) == Counter(expected)


@pytest.mark.parametrize(
    "queries, candidates", [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_empty_tables(spark, queries, candidates):
    input_dfs = table(spark, WHOLE, queries), table(spark, WHOLE, candidates)
    assert top_k_inner_products(*input_dfs, k=3).isEmpty()


def test_query_matches_reference_sql(spark, data_dirs):
    actual = nearest_embeddings(spark, data_dirs["large"]).toArrow()
    expected = run_duckdb_query(data_dirs["large"], NEAREST_EMBEDDINGS)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
