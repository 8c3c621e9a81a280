"""Tests that the threshold algorithm returns exact top-k results and terminates early when possible."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from footfall.llm.search import SortedListIndex, search_inner_products
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(spark, block_rows):
    rng = Random(1)
    vectors = [(n, rng.choices([-1.0, -0.001, 0.0, 0.5], k=4)) for n in range(-20, 130)]
    edge_cases = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [-math.inf],
        [2.0],
        [0.25] * 3000,
        [0.0] * 4,
    ]
    vectors += [(None, [9.0]), *zip(range(200, 300, 5), edge_cases)]
    queries = [row for row in vectors if (row[0] or 0) % 5 == 0]
    candidates = vectors + vectors[:30]
    input_dfs = [
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "id", "vector", "score"
        )
        for rows in (queries + queries[:3], candidates)
    ]
    result = search_inner_products(*input_dfs, block_rows=block_rows).collect()
    assert sorted(result) == brute_force.top_k_inner_products(queries, candidates, 5)


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    large_value = 2.0**22
    vectors = [
        (1, [large_value, 1 / 256]),
        (2, [large_value, 0.0]),
        (3, [large_value, 1 / 256]),
        (4, [1e300, 0.0]),
    ]
    vectors_df = spark.createDataFrame(vectors, SCHEMA)
    result = search_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df
    ).collect()
    assert sorted(result) == [(1, 1, 3, 2**60 + 1), (1, 2, 2, 2**60)]


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(1).normal(0, 1000, (5000, 2)).astype(np.int64)
    query = np.array([[3, -2]])
    (scores,) = SortedListIndex(vectors, np.arange(5000)).scores(
        query, np.array([-1]), 5
    )
    assert sorted(scores)[-5:] == sorted(vectors @ query[0])[-5:]
    assert np.count_nonzero(scores > scores.min()) < 1000
