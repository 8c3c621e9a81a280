"""Mix sources by target weight into shards that each resemble a random sample of the mix.

Each source's documents are put in a seeded random order and split into blocks of words.
The source's target is an exact quota of blocks: full epochs followed by a partial one.
A tree of multivariate hypergeometric draws splits the quotas across shards, which is
equivalent to a global shuffle of the blocks but moves no data. Each tree node has its
own seed, so tasks compute their subtrees independently. Each shard then takes a
disjoint range of blocks from a permutation of the quota and shuffles its rows
locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm import arrays
from footfall.llm.texts import NON_SPACE, SPACE, split_on_whitespace
from footfall.session import get_shuffle_partitions
from footfall.storage.scratch import materialize

WeightFn = Callable[[Sequence[str | None]], Sequence[float]]
"""Returns one weight per source. Sources are passed in code point order, with null last."""

_MAX_SOURCES = 1_000_000
_MAX_BLOCKS = 500_000_000
_MOST_RANGES_TO_BROADCAST = 1_000_000
_SHARDS_PER_SUBTREE = 256


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFn:
    """Return a weight function that looks up sources by name. Unlisted sources get weight 0."""
    return lambda sources: [weights.get(source, 0) for source in sources]


def cyclic_weights(*weights: float) -> WeightFn:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda sources: [weight for _, weight in zip(sources, cycle(weights))]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for ``mix_sources``."""

    weights: WeightFn
    share: float = 1.0
    """Size of the mix, as a multiple of the input's total word count."""
    max_epochs: int = 3
    """Maximum times a document is sampled. A source's shortfall is redistributed by weight."""
    whole_documents: bool = True
    """If false, each source's last document is truncated to meet its target word count exactly."""
    shards: int | None = None
    """Number of output shards. Defaults to the session's shuffle partition count."""
    block_words: int = 2048
    seed: int = 0


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    keep_unused: bool = False,
) -> DataFrame:
    """Return one row each time a document is sampled, with its ``shard`` and ``position`` in it.

    Also adds ``epoch``, ``taken`` (words sampled), ``size`` (the document's word count),
    ``serial`` (its index within its source), ``source_size`` and ``target``.
    With whole documents, each source is within half a document of its target.
    ``keep_unused`` adds a row with zero ``taken`` and a null shard for each unsampled document.
    Sampling is deterministic for a given seed, regardless of input partitioning. Sources are
    collected to the driver to compute weights, so more than a million raises an error.

    Null is treated as its own source. Null and empty texts have size 0 and are never sampled;
    there is no limit on text length. Duplicate rows are separate documents. The id is only used
    for ordering, so it may be null or non-unique. Other columns pass through, except that those
    named like an output column are overwritten. Empty input produces empty output.
    """
    spark = docs.sparkSession
    shards = get_shuffle_partitions(spark) if config.shards is None else config.shards
    if min(shards, config.block_words, config.max_epochs) < 1 or config.share < 0:
        raise ValueError(
            "shards, blocks and epochs must be positive, and the share not negative"
        )
    temp_cols = [
        unique_column_name(name, docs) for name in ("place", "quota", "draw", "range")
    ]
    placement, quota, sample, shard_range = map(F.col, temp_cols)
    indexed_docs, sizes = _assign_source_offsets(
        docs, source, text, doc_id, config.seed, temp_cols[0]
    )
    plan = _build_mix_plan(sizes, config, shards)
    quotas = F.broadcast(
        spark.createDataFrame(plan).select(F.struct("*").alias(temp_cols[1]))
    )
    ranges = _compute_shard_ranges(spark, plan, shards, config.seed).select(
        F.struct("*").alias(temp_cols[3])
    )
    if ranges.count() <= _MOST_RANGES_TO_BROADCAST:
        ranges = F.broadcast(ranges)
    # Give each unused document its own negative cell, which matches no range, to avoid join skew.
    cell = F.coalesce(
        F.floor(sample["block"] / quota["cell_blocks"]), -1 - placement["serial"]
    )
    in_range = (
        (shard_range["number"] == quota["number"])
        & (shard_range["cell"] == cell)
        & sample["block"].between(shard_range["first"], shard_range["last"])
    )
    explode = F.explode_outer if keep_unused else F.explode
    sampled_docs = (
        indexed_docs.join(quotas, placement["source"].eqNullSafe(quota["source"]))
        .withColumn(
            temp_cols[2],
            explode(_epoch_samples(placement, quota, config.whole_documents)),
        )
        .join(ranges, in_range, "left")
    )
    row_key = quota["number"], placement["serial"], sample["epoch"]
    shuffle_key = F.xxhash64(F.lit(config.seed), *row_key)
    shard_window = Window.partitionBy(
        shard_range["shard"], F.when(sample.isNull(), shuffle_key)
    )
    position = (
        F.row_number().over(shard_window.orderBy(shuffle_key, *row_key)).cast("long")
        - 1
    )
    truncated_text = F.when(
        sample["words"] < placement["size"], _truncate_to_words(text, sample["words"])
    )
    output_cols = {
        text: truncated_text.otherwise(F.col(text)),
        "shard": shard_range["shard"],
        "position": F.when(sample.isNotNull(), position),
        "epoch": sample["epoch"],
        "taken": F.coalesce(sample["words"], F.lit(0)),
        "size": placement["size"],
        "serial": placement["serial"],
        "source_size": quota["size"],
        "target": quota["target"],
    }
    return sampled_docs.withColumns(output_cols).drop(*temp_cols)


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        fair_share = remaining * weights[i] / remaining_weight
        targets[i] = min(fair_share, Fraction(max_epochs * sizes[i]))
        remaining -= targets[i]
        remaining_weight -= weights[i]
    return targets


class ShardAllocation(NamedTuple):
    """A shard's range of permuted blocks per source: start index ``first`` and count ``blocks``."""

    shard: int
    first: np.ndarray
    blocks: np.ndarray


def split_quotas(
    quotas: np.ndarray, shards: int, seed: int, shard_ids: range
) -> Iterator[ShardAllocation]:
    """Yield the allocation of each shard in ``shard_ids``.

    Across all shards, allocations sum exactly to the quotas and differ by at most one block.
    Each tree node samples its left child's blocks from its own, without replacement.
    Only the requested shards and their ancestors are visited.
    """

    def split(
        node: range, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[ShardAllocation]:
        if node.stop <= shard_ids.start or shard_ids.stop <= node.start:
            return
        if len(node) == 1:
            yield ShardAllocation(node.start, offsets, counts)
            return
        mid = len(node) // 2
        rng = np.random.default_rng([seed % 2**64, node.start, node.stop])
        left_counts = rng.multivariate_hypergeometric(
            counts, int(counts.sum()) * mid // len(node)
        )
        yield from split(node[:mid], offsets, left_counts)
        yield from split(node[mid:], offsets + left_counts, counts - left_counts)

    return split(range(shards), np.zeros_like(quotas), quotas)


def _assign_source_offsets(
    docs: DataFrame, source: str, text: str, doc_id: str, seed: int, output_col: str
) -> tuple[DataFrame, dict[str | None, int]]:
    """Add each row's offsets in its shuffled source as ``output_col``, and return source sizes too.

    Each source is sorted in hash-range buckets. Prefix sums over the small table of bucket
    totals convert offsets within a bucket to offsets within the source.
    """
    temp_cols = [
        unique_column_name(n, docs)
        for n in ("source", "part", "rows", "words", "hash", "size")
    ]
    source_col, bucket_col, row_offset_col, word_offset_col, hash_col, size_col = (
        temp_cols
    )
    bucket_bits = get_shuffle_partitions(docs.sparkSession).bit_length() + 1
    docs = docs.withColumns(
        {
            source_col: F.col(source).cast("string"),
            hash_col: F.xxhash64(F.lit(seed), doc_id, text),
            size_col: F.size(split_on_whitespace(text)).cast("long"),
        }
    ).withColumn(bucket_col, F.shiftright(hash_col, 64 - bucket_bits))
    bucket_totals = materialize(
        docs.groupBy(source_col, bucket_col).agg(
            F.count("*").alias("rows"), F.sum(size_col).alias("words")
        ),
        "mix",
    )
    sizes = dict(bucket_totals.groupBy(source_col).sum("words").take(_MAX_SOURCES + 1))
    if len(sizes) > _MAX_SOURCES:
        raise ValueError(f"there may be no more than {_MAX_SOURCES:,} sources")

    source_window = Window.partitionBy(source_col).orderBy(bucket_col)
    offsets = bucket_totals.select(
        F.struct(source_col, bucket_col).alias(bucket_col),
        (F.sum("rows").over(source_window) - F.col("rows")).alias(row_offset_col),
        (F.sum("words").over(source_window) - F.col("words")).alias(word_offset_col),
    )
    bucket_window = Window.partitionBy(bucket_col).orderBy(hash_col, doc_id)
    running_total = F.sum(size_col).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placement = F.struct(
        F.col(source_col).alias("source"),
        F.col(size_col).alias("size"),
        (F.col(row_offset_col) + F.row_number().over(bucket_window) - 1).alias(
            "serial"
        ),
        (F.col(word_offset_col) + running_total - F.col(size_col)).alias("start"),
    )
    joined = docs.withColumn(bucket_col, F.struct(source_col, bucket_col)).join(
        offsets, bucket_col
    )
    return joined.withColumn(output_col, placement).drop(*temp_cols), sizes


def _build_mix_plan(
    sizes: Mapping[str | None, int], config: MixConfig, shards: int
) -> pa.Table:
    """Compute each source's block quota and the affine permutation applied to its blocks."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_sizes = [sizes[source] for source in sources]
    total = Fraction(config.share) * sum(source_sizes)
    targets = compute_source_targets(
        source_sizes, config.weights(sources), total, config.max_epochs
    )
    source_sizes = np.array(source_sizes, np.int64)
    target_words = np.array([round(t) for t in targets], np.int64)
    block_words = max(config.block_words, math.ceil(target_words.sum() / _MAX_BLOCKS))
    full_epochs, remainder = np.divmod(target_words, np.maximum(source_sizes, 1))
    epoch_blocks = -(-source_sizes // block_words)
    blocks = full_epochs * epoch_blocks - (-remainder // block_words)
    cell_blocks = blocks // shards + 1
    rng = np.random.default_rng(config.seed % 2**64)
    quotas = {
        "source": pa.array(sources, pa.string()),
        "number": np.arange(len(sources)),
        "size": source_sizes,
        "target": np.array(targets, float),
        "words": target_words,
        "block_words": np.full(len(sources), block_words),
        "epoch_blocks": epoch_blocks,
        "blocks": blocks,
        "cell_blocks": cell_blocks,
        "factor": np.array([_random_coprime(count, rng) for count in blocks], np.int64),
        "shift": rng.integers(0, blocks + 1),
    }
    return pa.table(quotas)


def _random_coprime(modulus: int, rng: np.random.Generator) -> int:
    while True:
        factor = int(rng.integers(1, modulus + 2))
        if math.gcd(factor, modulus) == 1:
            return factor


def _compute_shard_ranges(
    spark: SparkSession, plan: pa.Table, shards: int, seed: int
) -> DataFrame:
    """Compute each shard's range of permuted blocks per source, one subtree at a time."""
    quotas = plan["blocks"].to_numpy()
    cell_blocks = plan["cell_blocks"].to_numpy()

    def split_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                subtree = range(start, start + _SHARDS_PER_SUBTREE)
                for allocation in split_quotas(quotas, shards, seed, subtree):
                    yield _split_ranges_by_cell(allocation, cell_blocks)

    num_partitions = min(
        math.ceil(shards / _SHARDS_PER_SUBTREE), get_shuffle_partitions(spark)
    )
    subtree_starts = spark.range(0, shards, _SHARDS_PER_SUBTREE, num_partitions)
    schema = "number long, cell long, shard int, first long, last long"
    return materialize(subtree_starts.mapInArrow(split_subtrees, schema), "ranges")


def _split_ranges_by_cell(
    allocation: ShardAllocation, cell_blocks: np.ndarray
) -> pa.RecordBatch:
    """Emit each range once per cell it overlaps, so an equi-join can look up a block's shard."""
    source_idx = np.flatnonzero(allocation.blocks)
    first = allocation.first[source_idx]
    last = first + allocation.blocks[source_idx] - 1
    range_idx, cells = arrays.expand_ranges(
        first // cell_blocks[source_idx], last // cell_blocks[source_idx] + 1
    )
    return pa.record_batch(
        {
            "number": source_idx[range_idx],
            "cell": cells,
            "shard": np.full(len(cells), allocation.shard, np.int32),
            "first": first[range_idx],
            "last": last[range_idx],
        }
    )


def _epoch_samples(placement: Column, quota: Column, whole_documents: bool) -> Column:
    """Return the epochs that sample the document, with the ``words`` count and permuted ``block``."""
    size = placement["size"]

    def build_sample(epoch: Column) -> Column:
        word_budget = F.least(
            size, quota["words"] - epoch * quota["size"] - placement["start"]
        )
        block = epoch * quota["epoch_blocks"] + F.floor(
            placement["start"] / quota["block_words"]
        )
        return F.struct(
            epoch.alias("epoch"),
            (
                F.when(2 * word_budget >= size, size)
                if whole_documents
                else word_budget
            ).alias("words"),
            F.pmod(block * quota["factor"] + quota["shift"], quota["blocks"]).alias(
                "block"
            ),
        )

    epochs = F.sequence(F.lit(0), F.floor(quota["words"] / quota["size"]).cast("int"))
    samples = F.filter(
        F.transform(epochs, build_sample), lambda sample: sample["words"] > 0
    )
    return F.when(quota["words"] > 0, samples)


def _truncate_to_words(text: str, count: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, f"(?<={NON_SPACE})(?={SPACE})"), 1, count), ""
    )
