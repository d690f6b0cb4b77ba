"""Exact top-k search by inner product, pruned with segment statistics (Hwang et al., CVPR 2012).

Split two vectors into segments of n components. Their squared distance is at least the sum over
segments of ``n * ((difference of means)**2 + (difference of standard deviations)**2)``. Given their
norms, this lower bound on the distance yields an upper bound on the inner product: the sum of
``n * (product of means + product of standard deviations)``. Shorter segments give tighter but more
expensive bounds, so they are evaluated only while a pair could still beat its query's k-th best
score. Only pairs that pass the bound at every resolution are scored exactly.

Queries and candidates are hash-partitioned into blocks by id, and each task searches one pair of
blocks. This bounds task memory and avoids skew from duplicate vectors.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1024

# Pad bounds by this fraction of the product of the norms, well above any rounding error.
_EPSILON = 1e-9


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 32_768,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Ties are
    broken by ascending ``vec_id``, and a query never matches its own id. If both inputs have
    integer embeddings, the scores are also integers and must fit in 64 bits.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated by id, keeping the lexicographically smallest vector. Empty input returns no rows.
    """
    if (
        min(k, query_block, candidate_block, *segment_lengths) < 1
        or not segment_lengths
    ):
        raise ValueError(
            "k, the block sizes and at least one segment length must be positive"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries = (
        _filter_valid_vectors(queries, dtype)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates, dtype)
    grid_rows = math.ceil(queries.count() / query_block) or 1
    grid_cols = math.ceil(candidates.count() / candidate_block) or 1

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search_block(query_table, candidate_table, k, segment_lengths)

    query_groups = _replicate_across_blocks(
        queries, "row", grid_rows, "column", grid_cols
    ).groupBy("row", "column")
    candidate_groups = _replicate_across_blocks(
        candidates, "column", grid_cols, "row", grid_rows
    ).groupBy("row", "column")
    scored = query_groups.cogroup(candidate_groups).applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {dtype}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute the mean and standard deviation of each segment.

    Values are scaled so that the inner product of two rows is an upper bound on their exact score.
    """
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
    )
    segments = padded.reshape(len(vectors), -1, length)
    statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        length
    )
    return np.column_stack(
        [statistics, np.linalg.norm(padded, axis=1) * math.sqrt(_EPSILON)]
    )


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block."""
    candidates = candidates.sort_by("vec_id")
    dim = max(
        _max_vector_length(queries["embedding"]),
        _max_vector_length(candidates["embedding"]),
    )
    candidate_batches = list(
        _iter_vector_batches(candidates, _CANDIDATE_BATCH_SIZE, dim, segment_lengths)
    )
    score_type = queries["embedding"].type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    results = []
    for query_batch in _iter_vector_batches(
        queries, _QUERY_BATCH_SIZE, dim, segment_lengths
    ):
        top_k = _TopKAccumulator(len(query_batch.ids), k, query_batch.vectors.dtype)
        for candidate_batch in candidate_batches:
            query_idx, candidate_idx = _prune_candidate_pairs(
                query_batch, candidate_batch, top_k.to_beat
            )
            scores = _exact_scores(
                query_batch.vectors, query_idx, candidate_batch.vectors, candidate_idx
            )
            top_k.offer(query_idx, candidate_batch.ids[candidate_idx], scores)
        results.append(
            pa.record_batch(
                [query_batch.ids[top_k.query], top_k.candidate, top_k.score], schema
            )
        )
    return pa.Table.from_batches(results, schema)


class _VectorBatch(NamedTuple):
    """A batch of vectors from one block, with segment ``statistics`` at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    statistics: list[np.ndarray]


class _TopKAccumulator:
    """Running top ``k`` per query. ``to_beat`` is a query's k-th best score once it has ``k``."""

    def __init__(self, num_queries: int, k: int, dtype: np.dtype):
        self._k = k
        self.query, self.candidate = np.empty((2, 0), np.int64)
        self.score = np.empty(0, dtype)
        self.to_beat = np.full(num_queries, -np.inf)

    def offer(
        self, query: np.ndarray, candidate: np.ndarray, score: np.ndarray
    ) -> None:
        """Merge scored pairs into the top ``k`` and update the pruning thresholds."""
        meets_threshold = score >= self.to_beat[query]
        query = np.concatenate([self.query, query[meets_threshold]])
        candidate = np.concatenate([self.candidate, candidate[meets_threshold]])
        score = np.concatenate([self.score, score[meets_threshold]])
        order = np.lexsort((candidate, -score, query))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            query[order], query[order]
        )
        top_idx = order[rank <= self._k]
        kth_idx = order[rank == self._k]
        self.query, self.candidate, self.score = (
            query[top_idx],
            candidate[top_idx],
            score[top_idx],
        )
        self.to_beat[query[kth_idx]] = score[kth_idx]


def _prune_candidate_pairs(
    queries: _VectorBatch, candidates: _VectorBatch, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose upper bound meets the threshold at every resolution.

    Vectors with no remaining pairs are skipped at finer resolutions.
    """
    query_idx = np.arange(len(queries.ids))
    candidate_idx = np.arange(len(candidates.ids))
    pair_mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        upper_bounds = query_stats[query_idx] @ candidate_stats[candidate_idx].T
        pair_mask &= upper_bounds >= thresholds[query_idx, None]
        query_mask = pair_mask.any(axis=1)
        candidate_mask = pair_mask.any(axis=0)
        query_idx = query_idx[query_mask]
        candidate_idx = candidate_idx[candidate_mask]
        pair_mask = pair_mask[query_mask].compress(candidate_mask, axis=1)
    rows, columns = np.nonzero(pair_mask)
    return query_idx[rows], candidate_idx[columns]


def _exact_scores(
    queries: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query), queries.dtype)
    for start in range(0, len(query), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        pairs = queries.take(query[batch], axis=0), candidates.take(
            candidate[batch], axis=0
        )
        scores[batch] = np.einsum("ij,ij->i", *pairs)
    return scores


def _iter_vector_batches(
    block: pa.Table, size: int, dim: int, segment_lengths: Sequence[int]
) -> Iterator[_VectorBatch]:
    for start in range(0, len(block), size):
        rows = block[start : start + size]
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        values = pc.list_flatten(rows["embedding"]).to_numpy()
        vectors = np.zeros((len(rows), dim), values.dtype)
        vectors[np.arange(dim) < lengths[:, None]] = values
        statistics = [
            compute_segment_statistics(vectors, length) for length in segment_lengths
        ]
        yield _VectorBatch(rows["vec_id"].to_numpy(), vectors, statistics)


def _max_vector_length(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def _filter_valid_vectors(vectors: DataFrame, dtype: str) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    cast_columns = col("vec_id").cast("bigint"), col("embedding").cast(
        f"array<{dtype}>"
    )
    return vectors.where(isnotnull("vec_id") & is_finite).select(*cast_columns)


def _replicate_across_blocks(
    vectors: DataFrame, own: str, num_blocks: int, other: str, num_other_blocks: int
) -> DataFrame:
    """Hash each vector's id into an ``own`` block and replicate it across all ``other`` blocks."""
    own_block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias(own)
    other_block = explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other)
    return vectors.select(
        own_block, other_block, *(col(c).alias(c) for c in vectors.columns)
    )
