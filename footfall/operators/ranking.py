"""Rank rows within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TIE_BUCKETS = 64


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank``.

    Spark turns the filter into a limit before the shuffle, so each task sends at
    most ``k`` rows per key (for ``k`` up to ``windowGroupLimitThreshold``, 1000).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_position(
    df: DataFrame, keys: Sequence[str], count_col: str, item_col: str
) -> DataFrame:
    """Add each item's 1-based ``position`` within its key, by descending ``count_col``.

    Ties are broken by a hash of the item. Items are sorted only within one count and
    hash bucket; the bucket offsets come from a histogram, which stays small because
    counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    bucket_keys = [*keys, count_col, "bucket"]
    bucketed = df.withColumn(
        "bucket", F.pmod(F.xxhash64(item_col), F.lit(_TIE_BUCKETS))
    )
    count_window = Window.partitionBy(*keys).orderBy(F.desc(count_col), "bucket")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("items"))
        .select(
            *bucket_keys,
            (F.sum("items").over(count_window) - F.col("items")).alias("offset"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(item_col)
    )
    position = (F.col("offset") + rank_in_bucket).alias("position")
    return bucketed.join(offsets, bucket_keys).select(*df.columns, position)
