"""Exact maximum inner product search using Fagin's threshold algorithm.

Candidates and queries are partitioned into blocks, and each task searches one candidate
block for one query block. It scans the candidates' per-dimension sorted lists from both
ends, scores each candidate when it first appears, and stops early for a query once no
unseen candidate can reach its k-th score (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2003). Each task emits at most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.operators.ranking import top_k
from footfall.storage.scratch import materialize

_MASKED_SCORE = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 128
# Inner products of vectors below this squared norm cannot overflow int64.
_MAX_SQUARED_NORM = 2.0**62
# float64 is exact for integers up to twice this limit, and its matmul is much faster than int64's.
_FLOAT64_EXACT_LIMIT = 2.0**52


def search_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component x is quantized to the integer ``floor(scale * x)``, so scores are exact.
    Ranks start at 1, and ties go to the smaller id. Candidates with the query's own id are
    excluded, and a query with fewer than ``k`` candidates returns all of them.

    Rows are dropped if the id or vector is null, or if the vector has a null or non-finite
    component or a norm large enough to overflow a score. Shorter vectors, including empty
    ones, are zero-padded. Duplicate candidates are ranked once per row. Duplicate queries
    are deduplicated, and different queries with the same id share one ranking. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and the block size must be positive")
    queries = materialize(
        _quantize_vectors(queries, vec_id, vector, scale).distinct(), "queries"
    )
    candidates = materialize(
        _quantize_vectors(candidates, vec_id, vector, scale), "candidates"
    )
    num_query_blocks, num_candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        keys = query_block.alias("query_block"), candidate_block.alias("block")
        return df.select("id", "vector", *keys).groupBy("query_block", "block")

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k)

    block_top_k = (
        group_by_block_pair(
            queries,
            hash_to_block(num_query_blocks),
            explode_blocks(num_candidate_blocks),
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                explode_blocks(num_query_blocks),
                hash_to_block(num_candidate_blocks),
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    ranked = top_k(block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _quantize_vectors(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    scaled_df = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(vector, lambda x: x.cast("double") * scale).alias("vector"),
    )
    # Null, infinity and NaN all propagate through the sum and fail the comparison.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    if len(query_ids) and len(candidate_ids):
        vectors = _to_matrix(
            pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
        )
        index = SortedListIndex(vectors[len(query_ids) :], candidate_ids)
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, min(start + _QUERY_BATCH_SIZE, len(query_ids)))
            query_idx, candidate_idx, scores = _select_top_k(
                index.scores(vectors[batch], query_ids[batch], k), k
            )
            results.append(
                np.stack(
                    [query_ids[batch][query_idx], candidate_ids[candidate_idx], scores]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, offsets = arrays.flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


class SortedListIndex:
    """An index over a block of candidate vectors, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self._vectors, self._ids = vectors, ids
        self._order = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._order, axis=0).astype(float)

    def scores(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
        """Return a query-by-candidate score matrix, filled only as needed to find the top ``k``."""
        num_candidates = len(self._ids)
        scores = np.full((len(queries), num_candidates), _MASKED_SCORE)
        top_scores = np.full((len(queries), k), _MASKED_SCORE)
        seen = np.zeros(num_candidates, bool)
        abs_score_bounds = np.abs(queries) @ np.abs(self._values[[0, -1]]).max(axis=0)
        query_matrix = (
            queries.astype(float)
            if abs_score_bounds.max() < _FLOAT64_EXACT_LIMIT
            else queries
        )
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            scan_range = slice(
                depth, depth := min(depth + 1 + depth // 2, num_candidates)
            )
            new_idx = np.unique(
                [self._order[scan_range], self._order[::-1][scan_range]]
            )
            new_idx = new_idx[~seen[new_idx]]
            seen[new_idx] = True
            new_scores = (
                query_matrix[active]
                @ self._vectors[new_idx].astype(query_matrix.dtype).T
            )
            new_scores = new_scores.astype(np.int64)
            new_scores[query_ids[active, None] == self._ids[new_idx]] = _MASKED_SCORE
            scores[np.ix_(active, new_idx)] = new_scores
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], new_scores]), -k
            )[:, -k:]
            kth_score = top_scores[active].min(axis=1)
            active = active[
                (kth_score == _MASKED_SCORE)
                | (kth_score <= self._bound(queries[active], depth))
            ]
        return scores

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on the score of any unseen candidate, padded for rounding error.

        A candidate that only ties the k-th score may still win on id.
        """
        terms = np.maximum(
            queries * self._values[depth - 1], queries * self._values[-depth]
        )
        return terms.sum(axis=1) + np.abs(terms).sum(axis=1) * 1e-12


def _select_top_k(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of each query's top ``k``.

    Ties go to the lower candidate index.
    """
    kth_idx = -min(k, scores.shape[1])
    kth_score = np.maximum(np.partition(scores, kth_idx)[:, kth_idx], _MASKED_SCORE + 1)
    query_idx, candidate_idx = np.nonzero(scores >= kth_score[:, None])
    top_scores = scores[query_idx, candidate_idx]
    order = np.lexsort((candidate_idx, -top_scores, query_idx))
    selected = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return query_idx[selected], candidate_idx[selected], top_scores[selected]
