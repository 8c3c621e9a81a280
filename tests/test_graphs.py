"""Test the graph algorithms on topologies that are rare in the stored history."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest

from footfall.operators.co_views import find_co_viewed_products
from footfall.operators.graphs import page_rank
from footfall.operators.identity import resolve_identities
from tests.builders import make_envelope, make_df
from tests.comparing import collect_multiset


def test_long_login_chain_and_shared_login_each_resolve_to_one_identity(spark):
    chain = [(f"c{n + step:04}", f"user {n}") for n in range(1500) for step in (0, 1)]
    star = [(f"s{n:04}", "kiosk") for n in range(500)]
    isolated = [("alone", None), ("alone", ""), ("kiosk", "c0000")]
    history = [
        make_envelope(n, 0, visitorId=visitor, userId=user)
        for n, (visitor, user) in enumerate([*chain, *star, *isolated])
    ]
    identities_df = resolve_identities(make_df(spark, "envelope_history", history))
    expected = [
        ("c0000", 1501, 1500),
        ("s0000", 500, 1),
        ("alone", 1, 0),
        ("kiosk", 1, 1),
    ]
    assert collect_multiset(identities_df.drop("visitor_id")) == Counter(
        {identity: identity[1] for identity in expected}
    )


@pytest.mark.parametrize("light_limit", [1, 6, 1000])
def test_co_views_are_exact_for_any_heavy_visitor_threshold(spark, light_limit):
    rng = Random(5)
    products = [f"p{n}" for n in range(150)]
    baskets = [rng.sample(products[:40], rng.randint(1, 5)) for _ in range(150)]
    baskets += [
        rng.sample(products, size) for size in (8, 10, 12, 30, 30, 100, 140, 150)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    neighbors = defaultdict(list)
    for (product, other), count in pair_counts.items():
        if count >= 2:
            neighbors[product].append((-count, other))
    expected = [
        (product, rank, other, -count)
        for product, others in neighbors.items()
        for rank, (count, other) in enumerate(sorted(others)[:4], start=1)
    ]

    views = [
        (f"v{n}", product) for n, basket in enumerate(baskets) for product in basket * 2
    ]
    views_df = spark.createDataFrame(views, "visitor_id string, products string")
    result_df = find_co_viewed_products(
        views_df, k=4, light_limit=light_limit, block_products=16
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_page_rank_task_count_depends_on_graph_not_shuffle_partitions(spark):
    rng, num_nodes = Random(7), 300
    # Node 0 is a hub. The last 20 nodes are dangling (no outgoing edges), and the final one is isolated.
    edges = [
        (source, target, rng.randint(1, 9))
        for source in range(num_nodes - 20)
        for target in [0, *rng.sample(range(1, num_nodes - 1), 5)]
    ]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.ones(num_nodes)
    )

    def run_and_count_tasks(num_partitions: int) -> int:
        session = spark.newSession()
        sc = spark.sparkContext
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        edges_df = session.createDataFrame(
            edges, "source long, target long, weight long"
        )
        job_group = f"page rank with {num_partitions} partitions"
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            scores = page_rank(
                session.range(num_nodes).toDF("node"), edges_df
            ).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert dict(scores) == pytest.approx(
            dict(enumerate(exact_scores / exact_scores.sum())), rel=0.001
        )
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = map(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return sum(stage.numCompletedTasks for stage in stages if stage)

    assert 0 < run_and_count_tasks(256) < 1.5 * run_and_count_tasks(8)
