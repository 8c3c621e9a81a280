"""Recommend unseen products based on each visitor's facet affinities.

A *facet* (the ``kind`` and ``shelf`` columns) is a genre, a subcategory or the whole shop.
A visitor is modelled as choosing a facet in proportion to their affinity (``taste``, the
number of its products they have viewed), then a product by its popularity in that facet.
Candidates are the top unseen products in the visitor's facets, so the cost scales with
the number of views rather than with visitors times products. Each candidate is scored
across all the facets it shares with the visitor.

Candidates far outnumber views, so they are not shuffled. Visitors are hash-partitioned
into blocks, each block receives the subset of the facet rankings that its visitors need,
and a single task generates, scores and ranks a block's candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty
from footfall.operators.events import views
from footfall.operators.ranking import top_k, with_position
from footfall.session import estimate_num_partitions
from footfall.storage.scratch import materialize, temporary_tables

# Assumed probability that a visitor chooses a facet of each kind.
_FACET_WEIGHTS = {"genre_id": 0.4, "sub_category": 0.4, "shop": 0.2}
_FACET_KEYS = ["kind", "shelf"]


def recommend_products(
    envelopes: DataFrame, k: int = 10, block_rows: int = 32_768
) -> DataFrame:
    """Return the top ``k`` unseen products, among those viewed by others, per visitor with a view.

    Each block holds about ``block_rows`` (visitor, viewed product) pairs. A visitor who
    exceeds that on their own, such as a crawler, is scored across many tasks instead.
    The result does not depend on ``block_rows``.
    """
    if block_rows < 1:
        raise ValueError("a block must hold at least one row")
    with temporary_tables(envelopes.sparkSession) as materialize_temp:
        viewed_df = materialize_temp(_viewed_products_with_facets(envelopes))
        facet_views_df = viewed_df.withColumn("shop", F.lit("")).unpivot(
            ["visitor_id", "products"], list(_FACET_WEIGHTS), *_FACET_KEYS
        )
        rankings_df = materialize_temp(_rank_products_by_facet(facet_views_df))
        affinities_df = materialize_temp(
            facet_views_df.groupBy("visitor_id", *_FACET_KEYS).agg(
                F.count("*").alias("taste")
            )
        )
        heavy_visitors_df = materialize_temp(
            affinities_df.filter(F.col("taste") > block_rows)
            .select("visitor_id")
            .distinct()
        )

        def join_heavy_visitors(how: str) -> list[DataFrame]:
            return [
                df.join(heavy_visitors_df, "visitor_id", how)
                for df in (viewed_df, affinities_df)
            ]

        blocks = estimate_num_partitions(viewed_df, block_rows)
        top_k_df = _rank_candidates_in_blocks(
            *join_heavy_visitors("anti"), rankings_df, k, blocks, materialize_temp
        )
        if not heavy_visitors_df.isEmpty():
            top_k_df = top_k_df.union(
                _rank_candidates(*join_heavy_visitors("semi"), rankings_df, k)
            )
        return materialize(top_k_df, "recommendations")


def _rank_candidates_in_blocks(
    viewed_df: DataFrame,
    affinities_df: DataFrame,
    rankings_df: DataFrame,
    k: int,
    blocks: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Partition visitors into blocks, replicate the rankings each needs, and rank per block."""
    block_id = F.pmod(F.xxhash64("visitor_id"), F.lit(blocks)).cast("int")
    viewed_df, affinities_df = viewed_df.withColumn(
        "block", block_id
    ), affinities_df.withColumn("block", block_id)
    max_affinity_df = affinities_df.groupBy("block", *_FACET_KEYS).agg(
        F.max("taste").alias("taste")
    )
    block_rankings_df = materialize_temp(
        _add_candidate_limit(max_affinity_df, k)
        .join(rankings_df, [*_FACET_KEYS, "position"])
        .select("block", "products")
        .distinct()
        .join(rankings_df, "products")
        # Noisy labels accumulate with traffic, but only matter in blocks whose visitors saw them.
        .join(max_affinity_df, ["block", *_FACET_KEYS], "semi")
    )
    copartitioned_dfs = [
        df.repartitionById(blocks, "block")
        for df in (viewed_df, affinities_df, block_rankings_df)
    ]
    return _rank_candidates(*copartitioned_dfs, k, within=["block"])


def _rank_candidates(
    viewed_df: DataFrame,
    affinities_df: DataFrame,
    rankings_df: DataFrame,
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Generate, score and rank the candidates.

    Inputs that are co-partitioned into small partitions by the ``within`` columns are
    hash-joined locally, without a shuffle or a sort.
    """

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if within else df

    visitor_keys = [*within, "visitor_id"]
    weights = F.create_map(
        *[F.lit(part) for item in _FACET_WEIGHTS.items() for part in item]
    )
    # Sum integers so that scores, and therefore ranks, do not depend on row order.
    score = (weights[F.col("kind")] * F.col("taste") * F.col("share") * 1e9).cast(
        "bigint"
    )
    candidates_df = (
        _add_candidate_limit(affinities_df, k)
        .join(with_join_hint(rankings_df), [*within, *_FACET_KEYS, "position"])
        .join(with_join_hint(viewed_df), [*visitor_keys, "products"], "anti")
        .select(*visitor_keys, "products")
        .distinct()
    )
    scored_df = (
        candidates_df.join(with_join_hint(rankings_df), [*within, "products"])
        .join(with_join_hint(affinities_df), [*visitor_keys, *_FACET_KEYS])
        .groupBy(*visitor_keys, "products")
        .agg(F.sum(score).alias("score"))
    )
    top_k_df = top_k(scored_df, visitor_keys, [F.desc("score"), "products"], k)
    return top_k_df.select("visitor_id", "rank", "products")


def _add_candidate_limit(affinities_df: DataFrame, k: int) -> DataFrame:
    """Explode each row into the facet positions 1 to n + k.

    A visitor who has viewed n products in a facet has at least k unseen ones in its top n + k.
    """
    return affinities_df.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("taste") + k))
    )


def _viewed_products_with_facets(envelopes: DataFrame) -> DataFrame:
    """Return each visitor's distinct viewed products, each with one genre and subcategory seen."""
    facet_cols = ("genre_id", "sub_category")
    return (
        views(envelopes, "visitor_id", "products", *facet_cols)
        .filter(non_empty("visitor_id") & non_empty("products"))
        .groupBy("visitor_id", "products")
        .agg(*[F.coalesce(F.max(name), F.lit("")).alias(name) for name in facet_cols])
    )


def _rank_products_by_facet(facet_views_df: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``position``) and ``share`` of viewers per facet."""
    viewer_counts_df = facet_views_df.groupBy(*_FACET_KEYS, "products").agg(
        F.count("*").alias("viewers")
    )
    totals_df = viewer_counts_df.groupBy(*_FACET_KEYS).agg(
        F.sum("viewers").alias("total")
    )
    share = (F.col("viewers") / F.col("total")).alias("share")
    return (
        with_position(viewer_counts_df, _FACET_KEYS, "viewers", "products")
        .join(totals_df, _FACET_KEYS)
        .select(*_FACET_KEYS, "position", "products", share)
    )
