"""Partition documents into shards of nearly equal byte size using Karmarkar-Karp differencing.

Differencing is a sequential algorithm that processes the largest items first. To
parallelize it, groups are processed in tiers of decreasing size, and each tier is split
into blocks. Each block is balanced against its share of the shard loads from the larger
tiers, so the blocks jointly even out those loads. The driver only collects one load per
shard.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm.texts import fingerprint, to_utf8_bytes
from footfall.operators.skew import salted_join
from footfall.session import create_empty_df, get_shuffle_partitions
from footfall.storage.scratch import materialize, temporary_tables

_ASSIGNMENT_SCHEMA = "key binary, copies long, size long, shard int"
# Sizes within a tier differ by at most this factor, so each block can be balanced on its own.
_TIER_FACTOR = 32


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | str | None = None,
    row_bytes: int = 16,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    block_groups: int | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within the shard.

    A row's size is the UTF-8 byte length of its text plus ``row_bytes``. Rows with the same
    ``group`` (by default, the same text) go to the same shard; a group larger than the average
    shard size gets its own shard. Each task balances about ``block_groups`` groups at a time.

    A null text or group is treated as empty, and texts are never truncated. Ties are broken
    by a hash of the group, so the assignment does not depend on row order. Duplicate rows
    each get a slot. The ID is only used to order slots, so it may be null or non-unique.
    Other columns pass through, except that those named like an output column are overwritten.
    Empty input produces an empty result.
    """
    if shards < 1 or row_bytes < 0:
        raise ValueError("there must be a shard, and a row's size cannot be negative")
    key_col, copies_col, size_col, shard_col = (
        unique_column_name(n, docs) for n in ("key", "copies", "size", "shard")
    )
    group = F.col(group or text) if group is None or isinstance(group, str) else group
    keyed_df = docs.withColumns(
        {
            key_col: fingerprint(to_utf8_bytes(group.cast("string"))),
            size_col: F.octet_length(to_utf8_bytes(text)).cast("long") + row_bytes,
        }
    )
    groups_df = keyed_df.groupBy(F.col(key_col).alias("key")).agg(
        F.count("*").alias("copies"), F.sum(size_col).alias("size")
    )
    assignments_df = _assign_groups_to_shards(
        groups_df, shards, block_groups or max(4096, 4 * _TIER_FACTOR * shards)
    )
    sharded_df = salted_join(
        keyed_df,
        assignments_df.toDF(key_col, copies_col, shard_col),
        [key_col],
        copies_col,
        [doc_id],
    )
    slot_col = unique_column_name("slot", docs)
    output_cols = {
        "size": F.col(size_col),
        "shard": F.col(shard_col),
        "slot": F.col(slot_col),
    }
    numbered_df = _assign_slots(sharded_df, shard_col, [doc_id, key_col], slot_col)
    return numbered_df.withColumns(output_cols).drop(
        key_col, copies_col, size_col, shard_col, slot_col
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=<n>`` directories, sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return a shard index for each size, balancing the shards given their existing ``loads``.

    Each size starts as its own partial partition, and the loads form one more. The two
    partitions with the largest spread are repeatedly merged, pairing the heaviest subset of
    one with the lightest of the other, until one remains. Empty subsets are not stored.
    """
    num_items, num_shards = len(sizes), len(loads)
    parent = list(range(num_items + num_shards))

    def make_heap_entry(subsets: list[tuple[float, int]], tiebreaker: int) -> tuple:
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], tiebreaker, subsets

    heap = [make_heap_entry([(size, item)], item) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(
            [(load, num_items + shard) for shard, load in enumerate(loads)], num_items
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_unpaired = num_shards - len(right)
        right_unpaired = num_shards - len(left)
        subsets = left[:left_unpaired] + right[:right_unpaired]
        for (left_load, a), (right_load, b) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            parent[min(a, b)] = max(a, b)
            subsets.append((left_load + right_load, max(a, b)))
        heapq.heappush(heap, make_heap_entry(subsets, tiebreaker))
    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return [root - num_items for root in parent[:num_items]]


def _assign_groups_to_shards(
    groups_df: DataFrame, shards: int, block_groups: int
) -> DataFrame:
    """Return the ``key``, ``copies`` and assigned ``shard`` of each group."""
    spark = groups_df.sparkSession
    loads = np.zeros(shards)
    assignment_dfs = [create_empty_df(spark, _ASSIGNMENT_SCHEMA)]
    size_level = F.floor(F.log(float(_TIER_FACTOR), F.col("size") + 1))
    with temporary_tables(spark) as materialize_temp:
        groups_df = materialize_temp(groups_df.withColumn("level", size_level))
        for levels, num_groups in _build_size_tiers(groups_df, block_groups):
            tier_df = groups_df.filter(F.col("level").isin(levels)).drop("level")
            assignment_dfs.append(
                materialize_temp(
                    _balance_blocks(
                        tier_df, math.ceil(num_groups / block_groups), loads
                    )
                )
            )
            for shard, added_bytes in (
                assignment_dfs[-1].groupBy("shard").sum("size").collect()
            ):
                loads[shard] += added_bytes
        return materialize(
            reduce(DataFrame.union, assignment_dfs).drop("size"), "shards"
        )


def _build_size_tiers(
    groups_df: DataFrame, block_groups: int
) -> list[tuple[list[int], int]]:
    """Return each tier's size levels and group count, merging levels that fit in one block."""
    tiers = []
    for level, count in sorted(
        groups_df.groupBy("level").count().collect(), reverse=True
    ):
        if tiers and tiers[-1][1] + count <= block_groups:
            levels, tier_count = tiers.pop()
            tiers.append(([*levels, level], tier_count + count))
        else:
            tiers.append(([level], count))
    return tiers


def _balance_blocks(
    tier_df: DataFrame, num_blocks: int, loads: np.ndarray
) -> DataFrame:
    block_loads = (loads - loads.min()) / num_blocks

    def balance_block(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        # Permute the shards per block so that the blocks don't all overload the same shard.
        shard_order = np.random.default_rng(key[0].as_py()).permutation(
            len(block_loads)
        )
        block = block.drop_columns("block").sort_by("key")
        shard_ids = shard_order[
            partition_by_differencing(
                block["size"].to_pylist(), block_loads[shard_order].tolist()
            )
        ]
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    blocked_df = tier_df.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    )
    return blocked_df.groupBy("block").applyInArrow(balance_block, _ASSIGNMENT_SCHEMA)


def _assign_slots(
    df: DataFrame, shard_col: str, order_cols: Sequence[str], slot_col: str
) -> DataFrame:
    """Number each shard's rows in hash order, sorting only one hash range per task."""
    hash_col, bucket_col, offset_col = (
        unique_column_name(name, df) for name in ("hash", "part", "before")
    )
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    df = df.withColumn(hash_col, F.xxhash64(*order_cols))
    df = df.withColumn(bucket_col, F.shiftright(hash_col, 64 - bucket_bits))
    running_count = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(bucket_col)
    )
    counts_df = df.select(shard_col, bucket_col).groupBy(shard_col, bucket_col).count()
    offsets_df = materialize(
        counts_df.select(
            shard_col, bucket_col, (running_count - F.col("count")).alias(offset_col)
        ),
        "slots",
    )
    row_number = F.row_number().over(
        Window.partitionBy(shard_col, bucket_col).orderBy(hash_col, *order_cols)
    )
    numbered_df = df.join(offsets_df, [shard_col, bucket_col]).withColumn(
        slot_col, F.col(offset_col) + row_number - 1
    )
    return numbered_df.drop(hash_col, bucket_col, offset_col)
