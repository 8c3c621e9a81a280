"""Test that approximate queries stay within their error bounds of the brute-force results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.audiences import (
    compute_daily_reach,
    find_overlapping_genres,
    compute_trailing_reach,
)
from footfall.operators.demand import find_heavy_hitters
from footfall.plans import audits, demand, period_streams, visitors
from footfall.plans import sql_terms as sql
from tests.comparing import fetch_rows

parametrize_datasets = pytest.mark.parametrize("data", ["sf0.1", "odd", "empty"])


def assert_close_counts(estimates, exact_rows):
    """Assert that view counts match and distinct counts are within 5% or 3, whichever is larger.

    Each row holds two key columns, a view count and a distinct visitor count.
    """
    expected = {row[:2]: row[2:] for row in exact_rows}
    assert sorted(row[:2] for row in estimates) == sorted(expected)
    for *key, views, estimate in estimates:
        expected_views, expected_visitors = expected[tuple(key)]
        assert views == expected_views
        assert abs(estimate - expected_visitors) <= max(3, 0.05 * expected_visitors)


def to_envelopes(df):
    """Build a synthetic single-view envelope from each row's ``visitor``, ``genre`` and ``product``."""
    return df.selectExpr(
        "timestamp_seconds(visitor % 3 * 86400) AS arrived_at",
        "map('visitorId', string(visitor)) AS context",
        """array(named_struct('properties', map(
            'core:productView', '1', 'genreId', string(genre), 'products', string(product)
        ))) AS events""",
    )


@parametrize_datasets
def test_unique_visitors_per_location(spark, data_dirs, data):
    result_df = period_streams.approx_unique_visitors_stream(spark, data_dirs[data])
    exact_sql = f"""
        WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}
        SELECT epoch(time_bucket(INTERVAL 10 MINUTE, arrived_at))::BIGINT + 600 * later, location,
               count(*), count(DISTINCT nullif(visitor_id, ''))
        FROM product_views JOIN places ON products = product, range(1, 7) AS slides(later)
        GROUP BY ALL"""
    estimates = result_df.withColumn(
        "window_end", F.unix_seconds("window_end")
    ).collect()
    assert_close_counts(estimates, fetch_rows(data_dirs[data], exact_sql))


@parametrize_datasets
def test_weekly_reach(spark, data_dirs, data):
    exact_sql = f"""
        WITH {sql.HISTORY_CTES}
        SELECT arrived_at::DATE + later::INT AS end_date, genre_id,
               count(*), count(DISTINCT visitor_id)
        FROM product_views, range(7) AS days(later)
        WHERE visitor_id <> '' AND genre_id <> ''
          AND end_date <= (SELECT max(arrived_at) FROM decoded)
        GROUP BY ALL"""
    estimates = visitors.approx_weekly_reach(spark, data_dirs[data]).collect()
    assert_close_counts(estimates, fetch_rows(data_dirs[data], exact_sql))


def test_reach_of_large_audience(spark):
    views_df = spark.range(300_000).selectExpr(
        "id AS visitor", "1 AS genre", "1 AS product"
    )
    reach = (
        compute_trailing_reach(compute_daily_reach(to_envelopes(views_df)))
        .orderBy("end_date")
        .collect()
    )
    assert [row.visitors_estimate for row in reach] == pytest.approx(
        [1e5, 2e5, 3e5], rel=0.03
    )


@parametrize_datasets
def test_heavy_hitters(spark, data_dirs, data):
    result_rows = demand.heavy_hitters(spark, data_dirs[data]).collect()
    assert len({(row.field, row.value) for row in result_rows}) == len(result_rows)
    columns = {
        "products": "products",
        "visitorId": "visitor_id",
        "ipaddress": "ipaddress",
    }
    for field, column in columns.items():
        values_sql = f"WITH {sql.HISTORY_CTES} SELECT {column} FROM product_views WHERE {column} <> ''"
        counts = Counter(value for (value,) in fetch_rows(data_dirs[data], values_sql))
        total = counts.total()
        rows_by_value = {row.value: row for row in result_rows if row.field == field}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert row.total == total
            assert counts[value] >= 0.005 * total
            assert abs(row.views_estimate - counts[value]) <= 0.005 * total


def test_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    views_df = spark.range(400_000).selectExpr(
        "id AS visitor",
        "1 AS genre",
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS product",
    )
    (row,) = find_heavy_hitters(to_envelopes(views_df)).collect()
    assert (row.field, row.value, row.total) == ("products", "-1", 400_000)
    assert row.views_estimate == pytest.approx(4000, abs=400)


@parametrize_datasets
def test_lag_quantiles(spark, data_dirs, data):
    exact_sql = f"""
        WITH {sql.TOPIC_CTES}
        SELECT account, clock, list_sort(list(epoch_us(arrived_at) // 1000 - declared::BIGINT))
        FROM (SELECT account, 'collector' AS clock, arrived_at, collector_time AS declared
              FROM envelopes
              UNION ALL SELECT account, 'device', arrived_at, device_time FROM flat)
        WHERE regexp_full_match(declared, '[0-9]{{13}}') GROUP BY ALL"""
    exact_lags = {
        (account, clock): lags
        for account, clock, lags in fetch_rows(data_dirs[data], exact_sql)
    }
    result_rows = audits.arrival_lag_quantiles(spark, data_dirs[data]).collect()
    assert Counter(row[:2] for row in result_rows) == Counter(list(exact_lags))
    for account, clock, count, *quantiles in result_rows:
        lags = exact_lags[account, clock]
        assert count == len(lags)
        assert quantiles == sorted(quantiles)
        for fraction, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= fraction * count <= max_rank + tolerance


def assert_overlaps(result_rows, audiences):
    eligible_genres = sorted(
        genre for genre, audience in audiences.items() if len(audience) >= 5
    )
    exact_jaccard = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(eligible_genres, 2)
    }
    estimates = {(a, b): estimate for a, b, estimate in result_rows}
    assert len(estimates) == len(result_rows)
    assert {pair for pair, overlap in exact_jaccard.items() if overlap >= 0.2} <= set(
        estimates
    )
    for pair, estimate in estimates.items():
        assert exact_jaccard[pair] >= 0.1
        assert 0 <= estimate <= 1
        assert abs(estimate - exact_jaccard[pair]) <= 0.05


@parametrize_datasets
def test_audience_overlap(spark, data_dirs, data):
    audiences_sql = f"""
        WITH {sql.HISTORY_CTES}
        SELECT genre_id, list(visitor_id) FROM product_views
        WHERE genre_id <> '' AND visitor_id <> '' GROUP BY ALL"""
    audiences = {
        genre: set(ids) for genre, ids in fetch_rows(data_dirs[data], audiences_sql)
    }
    assert_overlaps(
        visitors.genre_audience_overlap(spark, data_dirs[data]).collect(), audiences
    )


def test_audience_overlap_at_threshold_across_audience_sizes(spark):
    id_ranges = {}
    for i, size in enumerate([5, 50, 250, 1000, 20_000]):
        start = i * 1_000_000
        id_ranges[f"{size} inside"] = (start, start + size)
        id_ranges[f"{size} around"] = (start, start + 5 * size)
        id_ranges[f"{size} beside"] = (start + 3 * size, start + 10 * size)
    views_df = spark.createDataFrame(
        [(genre, *bounds) for genre, bounds in id_ranges.items()]
    ).selectExpr(
        "_1 AS genre", "explode(sequence(_2, _3 - 1)) AS visitor", "1 AS product"
    )
    result_rows = find_overlapping_genres(to_envelopes(views_df)).collect()
    assert len(result_rows) == 10
    assert_overlaps(
        result_rows, {genre: set(range(*bounds)) for genre, bounds in id_ranges.items()}
    )


@parametrize_datasets
def test_product_rank(spark, data_dirs, data):
    ordered_views_sql = f"""
        WITH {sql.HISTORY_CTES}
        SELECT visitor_id, products, epoch_us(arrived_at) FROM product_views WHERE products <> ''
        ORDER BY arrived_at, envelope_id, event_index"""
    timelines, node_ids = defaultdict(list), {}
    for visitor, product, time in fetch_rows(data_dirs[data], ordered_views_sql):
        node = node_ids.setdefault(product, len(node_ids))
        if visitor:
            timelines[visitor].append((node, time))
    weights = np.zeros((len(node_ids), len(node_ids)))
    for timeline in timelines.values():
        for (source, source_time), (target, target_time) in pairwise(timeline):
            weights[source, target] += (
                source != target and target_time - source_time <= 1800e6
            )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(len(node_ids)) - 0.85 * transition_matrix.T, np.ones(len(node_ids))
    )

    scores = visitors.product_rank(spark, data_dirs[data]).collect()
    assert len(scores) == len(node_ids)
    assert dict(scores) == pytest.approx(
        dict(zip(node_ids, exact_scores / exact_scores.sum())), rel=0.001
    )
    assert not scores or sum(score for _, score in scores) == pytest.approx(1)
