"""Test model coverage, absence of holdout leakage and accuracy on holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from footfall.models.recommendations import recommend_products
from footfall.plans import predictions
from footfall.plans import sql_terms as sql
from tests.builders import (
    timestamp_at,
    make_envelope,
    make_event,
    make_df,
    view,
    write_tables,
)
from tests.comparing import fetch_rows
from tests.odd_tables import generate_edge_case_tables

DAY_SECONDS = 86_400
HISTORY_WITH_CUTOFF_CTES = f"""{sql.HISTORY_CTES},
cutoff AS (SELECT max(arrived_at)::DATE - 6 AS day FROM decoded)"""

parametrize_datasets = pytest.mark.parametrize(
    "data", ["sf0.1", "sf0.01", "odd", "empty"]
)


def compute_auc(positives, negatives) -> float:
    """Return the ROC AUC: the fraction of pairs where the positive scores higher (ties count half)."""
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def assert_valid_probabilities(scores, expected_visitors):
    assert sorted(row.visitor_id for row in scores) == sorted(expected_visitors)
    assert all(0 <= row.score <= 1 for row in scores)


@parametrize_datasets
def test_bots_score_higher_than_humans_on_holdout_labels(spark, data_dirs, data):
    result = predictions.bot_scores(spark, data_dirs[data]).collect()
    visitors_sql = f"WITH {HISTORY_WITH_CUTOFF_CTES} SELECT DISTINCT visitor_id FROM envelopes WHERE visitor_id <> ''"
    assert_valid_probabilities(
        result, [visitor for (visitor,) in fetch_rows(data_dirs[data], visitors_sql)]
    )
    if data == "sf0.1":
        holdout_sql = "SELECT visitor_id, is_bot FROM visitor_labels WHERE reviewed_at >= '2025-03-21'"
        labels = dict(fetch_rows(data_dirs[data], holdout_sql))
        bot_scores = [score for visitor, score in result if labels.get(visitor) is True]
        human_scores = [
            score for visitor, score in result if labels.get(visitor) is False
        ]
        assert compute_auc(bot_scores, human_scores) >= 0.8


def test_bot_scores_are_constant_without_positive_training_examples(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        envelope_history=generate_edge_case_tables()["envelope_history"],
        visitor_labels=[
            ("v1", False, timestamp_at(-20 * DAY_SECONDS)),
            ("without traffic", True, timestamp_at(-20 * DAY_SECONDS)),
            ("crawler", True, predictions.LABEL_HOLDOUT_START),
        ],
    )
    assert (
        len({row.score for row in predictions.bot_scores(spark, data_dir).collect()})
        == 1
    )


@parametrize_datasets
def test_buyers_score_higher_than_non_buyers(spark, data_dirs, data):
    labels_sql = f"""
        WITH {HISTORY_WITH_CUTOFF_CTES}
        SELECT visitor_id, visitor_id IN (
            SELECT visitor_id FROM flat, cutoff
            WHERE event_name = 'purchase' AND arrived_at >= day AND visitor_id <> '')
        FROM envelopes, cutoff WHERE visitor_id <> '' AND arrived_at < day"""
    labels = dict(fetch_rows(data_dirs[data], labels_sql))
    result = predictions.purchase_propensity(spark, data_dirs[data]).collect()
    assert_valid_probabilities(result, labels)
    assert {row.visitor_id: row.bought for row in result} == labels
    if data == "sf0.1":
        buyer_scores = [row.score for row in result if row.bought]
        assert (
            compute_auc(buyer_scores, [row.score for row in result if not row.bought])
            >= 0.65
        )


def test_purchase_scores_are_constant_without_training_purchases(spark, tmp_path):
    history = [
        make_envelope(n, n * DAY_SECONDS, view("p1"), visitorId=f"v{n % 3}")
        for n in range(20)
    ]
    history.append(
        make_envelope(
            20, 20 * DAY_SECONDS, make_event("purchase", "p1"), visitorId="v1"
        )
    )
    data_dir = write_tables(tmp_path, envelope_history=history)
    result = predictions.purchase_propensity(spark, data_dir)
    assert len({row.score for row in result.collect()}) == 1


@pytest.mark.parametrize(
    "query",
    [
        predictions.purchase_propensity,
        predictions.product_recommendations,
        predictions.hourly_views_forecast,
    ],
)
def test_holdout_week_does_not_leak_into_predictions(spark, data_dirs, tmp_path, query):
    history = generate_edge_case_tables()["envelope_history"]
    masked_history = [
        row if row[1] < timestamp_at(-5 * DAY_SECONDS) else (*row[:3], [], {})
        for row in history
    ]

    def collect_predictions(data_dir):
        rows = query(spark, data_dir).drop("bought", "actual").collect()
        return {row[:-1]: row[-1] for row in rows}

    masked_predictions = collect_predictions(
        write_tables(tmp_path, envelope_history=masked_history)
    )
    assert masked_predictions and masked_predictions == {
        key: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
        for key, value in collect_predictions(data_dirs["odd"]).items()
    }


@parametrize_datasets
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dirs, data
):
    views_sql = f"""
        WITH {HISTORY_WITH_CUTOFF_CTES}
        SELECT DISTINCT visitor_id, products, arrived_at < day FROM product_views, cutoff
        WHERE visitor_id <> '' AND products <> ''"""
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for visitor, product, is_train in fetch_rows(data_dirs[data], views_sql):
        (train_views if is_train else holdout_views)[visitor].add(product)
    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    popular_products = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for row in predictions.product_recommendations(spark, data_dirs[data]).collect():
        assert (
            recommendations[row.visitor_id].setdefault(row.products, row.rank)
            == row.rank
        )
    assert set(recommendations) <= set(train_views)
    hits = baseline_hits = 0
    for visitor, products in train_views.items():
        unseen = [product for product in popular_products if product not in products]
        assert sorted(recommendations[visitor].values()) == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert set(recommendations[visitor]) <= set(unseen)
        hits += len(holdout_views[visitor].intersection(recommendations[visitor]))
        baseline_hits += len(holdout_views[visitor].intersection(unseen[:10]))
    assert hits >= {"sf0.1": 1.2, "sf0.01": 0.7}.get(data, 0) * baseline_hits


@pytest.mark.parametrize("block_rows", [12, 10_000])
def test_recommendations_match_reference_for_any_block_size(spark, block_rows):
    rng = Random(3)
    visitors = [f"v{n}" for n in range(70)]
    # Viewer counts have no ties within a product group. The crawler views p0 under a second genre.
    views = [
        (
            visitor,
            f"p{n}",
            f"g{(n + ((n, visitor) == (0, 'crawler'))) % 5}",
            f"s{n % 3}",
        )
        for n in range(24)
        for visitor in rng.sample(visitors, 2 * n + 2) + ["crawler"] * (n % 6 < 5)
    ]
    seen = defaultdict(set)
    affinities = defaultdict(Counter)
    group_viewer_counts = defaultdict(Counter)
    for visitor, product, *groups in views:
        seen[visitor].add(product)
        for group in [*groups, "shop"]:
            affinities[visitor][group] += 1
            group_viewer_counts[group][product] += 1
    expected = []
    for visitor, visitor_affinities in affinities.items():
        candidates, scores = set(), Counter()
        for group, affinity in visitor_affinities.items():
            weight, viewer_counts = (
                0.2 if group == "shop" else 0.4
            ), group_viewer_counts[group]
            candidates.update(
                product for product, _ in viewer_counts.most_common(affinity + 3)
            )
            for product, count in viewer_counts.items():
                scores[product] += int(
                    weight * affinity * (count / viewer_counts.total()) * 1e9
                )
        top_k = sorted(
            (-scores[product], product) for product in candidates - seen[visitor]
        )[:3]
        expected += [
            (visitor, rank, product) for rank, (_, product) in enumerate(top_k, start=1)
        ]

    history = [
        make_envelope(
            n,
            0,
            view(product, genreId=genre, subCategory=sub_category),
            visitorId=visitor,
        )
        for n, (visitor, product, genre, sub_category) in enumerate(views)
    ]
    result = recommend_products(
        make_df(spark, "envelope_history", history), k=3, block_rows=block_rows
    )
    assert sorted(result.collect()) == sorted(expected)


@parametrize_datasets
def test_segments_are_compact_clusters(spark, data_dirs, data):
    views_sql = f"""
        WITH {HISTORY_WITH_CUTOFF_CTES}
        SELECT visitor_id, list(sub_category) FROM product_views
        WHERE visitor_id <> '' AND sub_category <> '' GROUP BY ALL"""
    counts = {
        visitor: Counter(viewed)
        for visitor, viewed in fetch_rows(data_dirs[data], views_sql)
    }
    result = predictions.visitor_segments(spark, data_dirs[data]).collect()
    assert sorted((row.visitor_id, row.views) for row in result) == sorted(
        (visitor, viewed.total()) for visitor, viewed in counts.items()
    )
    if not result:
        return
    features = sorted(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[row.visitor_id][feature] / row.views for feature in features]
            for row in result
        ]
    )
    segments = np.array([row.segment for row in result])
    num_distinct_profiles = len(np.unique(profiles, axis=0))
    assert set(segments) == set(range(min(8, num_distinct_profiles)))
    assert (
        len(np.unique(np.column_stack([profiles, segments]), axis=0))
        == num_distinct_profiles
    )
    centroids = np.array(
        [profiles[segments == n].mean(axis=0) for n in range(segments.max() + 1)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), segments]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert (
        assigned_distances.sum()
        <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_no_segment_is_empty_with_near_duplicate_profiles(spark, tmp_path):
    visitor_views = [["Club"] * (150 + n) + ["Opera"] for n in range(7)] + [
        ["Derby"],
        ["Circus"],
    ] * 40
    history = [
        make_envelope(
            n, 0, *[view("p1", subCategory=name) for name in viewed], visitorId=f"v{n}"
        )
        for n, viewed in enumerate(visitor_views)
    ]
    result = predictions.visitor_segments(
        spark, write_tables(tmp_path, envelope_history=history)
    )
    assert {row.segment for row in result.collect()} == set(range(8))


def test_segments_keep_thousands_of_rare_subcategories_as_features(spark, tmp_path):
    visitor_views = [
        [f"Stage {n % 8}"] * 5 + [f"Rare {n}", f"Rarer {n}"] for n in range(2000)
    ]
    history = [
        make_envelope(
            n, 0, *[view("p1", subCategory=name) for name in viewed], visitorId=str(n)
        )
        for n, viewed in enumerate(visitor_views)
    ]
    result = predictions.visitor_segments(
        spark, write_tables(tmp_path, envelope_history=history)
    )
    assignments_df = result.selectExpr(
        "int(visitor_id) % 8 AS stage", "segment", "views"
    ).distinct()
    assert sorted(assignments_df.drop("stage").collect()) == [(n, 7) for n in range(8)]


@parametrize_datasets
def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, data_dirs, data):
    baseline_sql = f"""
        WITH {HISTORY_WITH_CUTOFF_CTES},
        grid AS (
            SELECT DISTINCT category, day, day + to_hours(later) AS hour_start
            FROM product_views, cutoff, range(168) AS hours(later)
            WHERE category <> '' AND arrived_at < day)
        SELECT grid.category, epoch(hour_start)::BIGINT,
               count(*) FILTER (date_trunc('hour', arrived_at) = hour_start),
               count(*) FILTER (arrived_at < day)
               / (day - (SELECT min(arrived_at)::DATE FROM decoded))
        FROM grid LEFT JOIN product_views v
            ON v.category = grid.category AND hour(arrived_at) = hour(hour_start)
        GROUP BY grid.category, hour_start, day"""
    baseline_rows = sorted(fetch_rows(data_dirs[data], baseline_sql))
    result = predictions.hourly_views_forecast(spark, data_dirs[data])
    columns = ("category", "unix_seconds(hour_start)", "actual", "forecast")
    rows = sorted(result.selectExpr(*columns).collect())
    assert [row[:3] for row in rows] == [row[:3] for row in baseline_rows]
    assert all(0 <= row.forecast < float("inf") for row in rows)
    if data.startswith("sf"):
        errors = [
            np.linalg.norm([row[3] - row[2] for row in table])
            for table in (rows, baseline_rows)
        ]
        assert errors[0] <= 1.1 * errors[1]
