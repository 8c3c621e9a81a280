"""Compute each product's exact top-k co-viewed products (partners) by shared visitors.

Pairing all of a visitor's products is quadratic, and a crawler views the whole
catalogue. Pairs are therefore generated only for *light* visitors, who have a bounded
number of products. *Heavy* visitors are encoded in a bitmap per product, which is used to
add their contribution to any pair's count. Pairs shared only by heavy visitors are never
materialized as rows: each task counts them in memory for one tile (two blocks of products)
and emits only each product's top partners. Two lossless rules prune that search:

* A product is skipped if it has fewer heavy visitors than a new partner would need to
  enter its top k. A partner is skipped if it has fewer than the lowest such threshold.
* Products with the same heavy visitors are equivalent in the search. One representative
  is queried for all of them, and only the first few by name can enter a top-k list.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import stack_rows
from footfall.operators.ranking import top_k
from footfall.session import register_pickle_by_value
from footfall.storage.scratch import materialize, temporary_tables

register_pickle_by_value(__name__)

_PAIR_COLUMNS = ("products", "other_products")
_VIEWS_PER_BLOCK = 500_000


def find_co_viewed_products(
    product_views: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    light_limit: int = 512,
    block_products: int = 2048,
) -> DataFrame:
    """Return each product's top ``k`` partners with at least ``min_shared`` shared visitors.

    Ties are broken by name. ``product_views`` has a ``visitor_id`` and ``products`` per view.
    ``light_limit`` (the maximum number of products for a light visitor) and
    ``block_products`` only affect performance.
    """
    with temporary_tables(product_views.sparkSession) as to_temp_table:
        edges = to_temp_table(product_views.select("visitor_id", "products").distinct())
        heavy_degrees = (
            edges.groupBy("visitor_id").count().where(F.col("count") > light_limit)
        )
        heavy_visitors = to_temp_table(
            heavy_degrees.select(
                "visitor_id", F.monotonically_increasing_id().alias("bit")
            )
        )
        heavy_edges = to_temp_table(
            edges.join(heavy_visitors, "visitor_id").drop("visitor_id")
        )
        pairs = _add_heavy_visitor_counts(
            _count_light_visitor_pairs(
                edges.join(heavy_visitors, "visitor_id", "anti")
            ),
            heavy_edges,
        )
        symmetric_pairs = stack_rows(_PAIR_COLUMNS, _PAIR_COLUMNS[::-1]).alias(
            *_PAIR_COLUMNS
        )
        top_partners = to_temp_table(
            _top_k_partners(pairs.select(symmetric_pairs, "shared"), k, min_shared)
        )
        pruning_stats = to_temp_table(
            _compute_pruning_stats(heavy_edges, top_partners, k, min_shared)
        )
        candidates = top_partners.drop("rank").union(
            _search_heavy_visitor_partners(
                pruning_stats, heavy_edges, k, block_products, to_temp_table
            )
        )
        top_partners = _top_k_partners(
            candidates.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")),
            k,
            min_shared,
        )
        shared_visitors = F.col("shared").alias("shared_visitors")
        return materialize(
            top_partners.select("products", "rank", "other_products", shared_visitors),
            "co-views",
        )


def _count_light_visitor_pairs(light_edges: DataFrame) -> DataFrame:
    """Count the light visitors ``shared`` by each product pair, with each pair in sorted order."""
    subsequent_products = F.slice("basket", F.col("position") + 2, F.size("basket"))
    return (
        light_edges.groupBy("visitor_id")
        .agg(F.sort_array(F.collect_list("products")).alias("basket"))
        .select("basket", F.posexplode("basket").alias("position", "products"))
        .select("products", F.explode(subsequent_products).alias("other_products"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _add_heavy_visitor_counts(pairs: DataFrame, heavy_edges: DataFrame) -> DataFrame:
    """Add the number of heavy visitors who viewed both products to each pair's ``shared`` count."""
    bitmap_words = heavy_edges.groupBy(
        "products", F.shiftright("bit", 6).alias("word")
    ).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
    other_bitmap_words = bitmap_words.toDF("other_products", "word", "other_bits")
    shared_bit_count = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    return (
        pairs.join(bitmap_words, "products", "left")
        .join(other_bitmap_words, ["other_products", "word"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            (F.max("shared") + F.coalesce(F.sum(shared_bit_count), F.lit(0))).alias(
                "shared"
            )
        )
    )


def _top_k_partners(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    eligible_pairs = pairs.where(F.col("shared") >= max(min_shared, 1))
    return top_k(eligible_pairs, ["products"], [F.desc("shared"), "other_products"], k)


def _compute_pruning_stats(
    heavy_edges: DataFrame, top_partners: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Compute each product's heavy visitor count, their 128-bit fingerprint and its top-k threshold."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "bit")).alias(half)
        for half in ("low", "high")
    ]
    kth_partners = top_partners.where(F.col("rank") == k).select("products", "shared")
    threshold = F.coalesce("shared", F.lit(min_shared)).alias("needed")
    return (
        heavy_edges.groupBy("products")
        .agg(F.struct(*hash_halves).alias("audience"), F.count("*").alias("viewers"))
        .join(kth_partners, "products", "left")
        .select("products", "audience", "viewers", threshold)
    )


def _search_heavy_visitor_partners(
    pruning_stats: DataFrame,
    heavy_edges: DataFrame,
    k: int,
    block_products: int,
    to_temp_table: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the top partners of each unpruned product, counting heavy visitors only.

    Every step keeps ``k + 1`` partners, because a product also matches itself.
    """
    unpruned = pruning_stats.where("viewers >= needed")
    (min_threshold,) = unpruned.agg(F.min("needed")).first()
    representatives = to_temp_table(top_k(unpruned, ["audience"], ["products"], 1))
    eligible_partners = pruning_stats.where(F.col("viewers") >= F.lit(min_threshold))
    partners = to_temp_table(
        top_k(eligible_partners, ["audience"], ["products"], k + 1)
    )

    def count_blocks(products: DataFrame) -> int:
        num_products, num_views = products.agg(F.count("*"), F.sum("viewers")).first()
        return math.ceil(
            max(num_products / block_products, (num_views or 1) / _VIEWS_PER_BLOCK)
        )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("products"), F.lit(num_blocks)).cast("int")

    def replicate_to_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_tile(products: DataFrame, row_block: Column, col_block: Column):
        edges = heavy_edges.join(products, "products", "semi")
        tiled_edges = edges.select("products", "bit", row_block, col_block)
        return tiled_edges.toDF("products", "bit", "row", "column").groupBy(
            "row", "column"
        )

    def process_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _top_k_in_tile(left, right, k + 1)

    num_row_blocks = count_blocks(representatives)
    num_col_blocks = count_blocks(partners)
    tile_results = (
        group_by_tile(
            representatives,
            hash_to_block(num_row_blocks),
            replicate_to_blocks(num_col_blocks),
        )
        .cogroup(
            group_by_tile(
                partners,
                replicate_to_blocks(num_row_blocks),
                hash_to_block(num_col_blocks),
            )
        )
        .applyInPandas(
            process_tile, "products string, other_products string, shared bigint"
        )
    )
    audience_partners = _top_k_partners(tile_results, k + 1, 1).join(
        representatives.select("products", "audience"), "products"
    )
    product_partners = unpruned.join(audience_partners.drop("products"), "audience")
    return product_partners.where("products <> other_products").select(
        *_PAIR_COLUMNS, "shared"
    )


def _top_k_in_tile(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each product in ``left``, return the top ``k`` products in ``right`` by shared visitors."""
    (left_codes, left_products), (right_codes, right_products) = (
        pd.factorize(side.products, True) for side in (left, right)
    )
    shared_counts = np.zeros((len(left_products), len(right_products)), np.int32)
    right_rows_by_bit = right.groupby("bit").indices
    for bit, left_rows in left.groupby("bit").indices.items():
        if bit in right_rows_by_bit:
            shared_counts[
                np.ix_(left_codes[left_rows], right_codes[right_rows_by_bit[bit]])
            ] += 1
    top_indices = np.argsort(-shared_counts, axis=1, kind="stable")[:, :k]
    return pd.DataFrame(
        {
            "products": left_products.repeat(top_indices.shape[1]),
            "other_products": right_products[top_indices.ravel()],
            "shared": np.take_along_axis(shared_counts, top_indices, axis=1).ravel(),
        }
    )
