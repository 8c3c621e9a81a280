"""Compare every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from footfall.plans.catalog import get_all_queries
from tests.comparing import REFERENCE_QUERIES, assert_matches_sql

DATASETS = ["sf0.01", "odd", "empty"]


@pytest.fixture(scope="module", params=REFERENCE_QUERIES)
def comparisons(request, spark, data_dirs) -> dict[str, Future]:
    """Compare one query to its reference SQL on each dataset, concurrently to save time."""
    query = get_all_queries()[request.param]
    reference_sql = REFERENCE_QUERIES[request.param]

    def compare(data_dir: str) -> None:
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, reference_sql)

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(compare, data_dirs[dataset]) for dataset in DATASETS
        }


@pytest.mark.parametrize("data", DATASETS)
def test_query_matches_reference_sql(comparisons, data):
    comparisons[data].result()
