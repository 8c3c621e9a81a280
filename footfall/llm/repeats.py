"""Find and remove a corpus's duplicate windows by co-locating them in shards of bounded size.

Shuffling every window would move many times the size of the corpus. Instead each window
is represented by an *anchor*, a substring it usually shares with its neighbors (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Identical windows have identical anchors, so text
whose anchors are unique is pruned. Each repeated anchor gets a partition key, ``home``,
derived from its first occurrence, and consecutive windows with the same key are shuffled
as one *segment*. All occurrences of a window land in the same partition, where an exact
matcher compares the text itself. Hashes are used only for partitioning, never for matching.

Identical texts and segments are deduplicated first. A partition that is still too large is
repartitioned on finer keys: by individual anchor, and then by whole window, which limits it
to substrings of one short piece of text. No data is dropped in the process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm import arrays, stretches
from footfall.llm.texts import deduplicate_texts, fingerprint, to_utf8_bytes
from footfall.operators.skew import salted_join
from footfall.storage.scratch import materialize, temporary_tables

_SPANS_SCHEMA = "text_id long, start int, stop int, owner long"
_MAX_SPAN_END = 2**31 - 1


class Matches(NamedTuple):
    """Ranges of units in one shard's segments where every window also occurs elsewhere."""

    stretch: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    owner: np.ndarray
    """The minimum owner id among the segments that contain those windows."""


@dataclass(frozen=True)
class Search:
    """Window settings, matcher and shard size for a duplicate span search."""

    units: stretches.Units
    length: int
    anchor_length: int
    matcher: Callable[[pa.Array, np.ndarray, int], Matches]
    """Called with a shard's segments, their owner ids and the window length."""
    shard_bytes: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length or self.shard_bytes < 1:
            raise ValueError("the window length and the shard size must be positive")


class _PartitionStrategy(NamedTuple):
    anchor_length: int
    place: Column
    """Candidate partition key for each occurrence of an anchor; the minimum becomes ``home``."""
    longest: int


def _build_partition_strategies(search: Search) -> list[_PartitionStrategy]:
    def block_index(block_size: int) -> Column:
        return F.floor(F.col("first") / max(block_size, 1))

    # The earliest document is usually the original, which shares long runs with each copy.
    doc_order_key = F.shiftleft(F.coalesce("owner", "text_id"), 12).bitwiseXOR(
        block_index(16 * search.length)
    )
    return [
        _PartitionStrategy(search.anchor_length, doc_order_key, 64 * search.length),
        _PartitionStrategy(search.anchor_length, F.col("anchor"), 64 * search.length),
        _PartitionStrategy(
            search.length,
            F.xxhash64("text_id", block_index(search.length // 4)),
            search.length,
        ),
    ]


def remove_duplicate_spans(
    docs: DataFrame,
    text: str,
    doc_id: str,
    search: Search,
    keep_earliest: bool,
    output: str,
) -> DataFrame:
    """Add an ``output`` column (``stretches.REMOVAL_SCHEMA``) with duplicate windows removed.

    With ``keep_earliest``, a window is removed only if it occurs in a document with a smaller id.
    """
    owner = F.col(doc_id).cast("long")
    with temporary_tables(docs.sparkSession) as temp_table:
        texts = temp_table(
            deduplicate_texts(
                docs.select(to_utf8_bytes(text).alias("data"), owner.alias("owner"))
            )
        )
        spans = _find_duplicate_spans(
            texts, search, _build_partition_strategies(search), temp_table
        )
        grouped_spans = materialize(
            _group_spans_by_fingerprint(texts, spans), "repeats"
        )

    key_col, copies_col, spans = (
        unique_column_name(name, docs) for name in grouped_spans.columns
    )
    keyed = docs.withColumn(key_col, fingerprint(to_utf8_bytes(text)))
    joined = salted_join(
        keyed,
        grouped_spans.toDF(key_col, copies_col, spans),
        [key_col],
        copies_col,
        [doc_id],
        "left",
    )
    spans_to_remove = (
        F.filter(spans, lambda span: span["owner"] < owner) if keep_earliest else spans
    )
    units, length = search.units, search.length

    @F.arrow_udf(stretches.REMOVAL_SCHEMA)
    def remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        return stretches.remove_spans(data, spans, units, length)

    return joined.withColumn(
        output, remove_spans(to_utf8_bytes(text), spans_to_remove)
    ).drop(key_col, copies_col, spans)


def _group_spans_by_fingerprint(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect ``spans`` for each text that has any. Exact duplicates get a full-text span."""
    full_text_spans = texts.filter("copies > 1").select(
        "text_id", F.lit(0), F.lit(_MAX_SPAN_END), "owner"
    )
    return (
        spans.union(full_text_spans)
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("start", "stop", "owner")).alias("spans"))
        .join(texts, "text_id")
        .select("fingerprint", "copies", "spans")
    )


def _find_duplicate_spans(
    texts: DataFrame,
    search: Search,
    strategies: Sequence[_PartitionStrategy],
    temp_table: Callable,
) -> DataFrame:
    """Return the spans (``_SPANS_SCHEMA``) of windows that are repeated among distinct texts."""
    strategy, *finer_strategies = strategies
    segments = temp_table(_find_candidate_segments(texts, search, strategy, temp_table))
    distinct_segments = temp_table(deduplicate_texts(segments, "home"))
    skewed_keys = temp_table(
        distinct_segments.groupBy("home")
        .agg(
            F.count("*").alias("members"), F.sum(F.octet_length("data")).alias("bytes")
        )
        .filter(F.col("bytes") > search.shard_bytes)
    )
    if finer_strategies and not skewed_keys.isEmpty():
        unskewed, skewed = (
            salted_join(
                distinct_segments, skewed_keys, ["home"], "members", ["text_id"], how
            )
            for how in ("anti", "semi")
        )
        spans = _match_segments(unskewed, search).union(
            _find_duplicate_spans(
                temp_table(skewed), search, finer_strategies, temp_table
            )
        )
    else:
        spans = _match_segments(distinct_segments, search)
    grouped_spans = temp_table(_group_spans_by_fingerprint(distinct_segments, spans))
    segment_offsets = segments.select(
        "text_id", "start", "size", fingerprint("data").alias("fingerprint")
    )
    return (
        salted_join(
            segment_offsets,
            grouped_spans,
            ["fingerprint"],
            "copies",
            ["text_id", "start"],
        )
        .select("text_id", "start", "size", F.explode("spans").alias("span"))
        .select(
            "text_id",
            (F.col("start") + F.col("span.start")).alias("start"),
            (F.col("start") + F.least("span.stop", "size")).alias("stop"),
            "span.owner",
        )
    )


def _find_candidate_segments(
    texts: DataFrame, search: Search, strategy: _PartitionStrategy, temp_table: Callable
) -> DataFrame:
    """Return the segments whose anchors occur more than once, with partition key ``home``."""
    units, length = search.units, search.length
    anchor_length, candidate_key, max_segment_length = strategy

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return stretches.find_anchors(batches, units, length, anchor_length)

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return stretches.extract_segments(batches, units, length, max_segment_length)

    texts = texts.select("text_id", "owner", "data")
    with temporary_tables(texts.sparkSession) as inner_temp_table:
        anchors = inner_temp_table(
            texts.mapInArrow(find_anchors, stretches.ANCHORS_SCHEMA)
        )
        repeated_anchors = inner_temp_table(
            anchors.groupBy("anchor")
            .agg(F.count("*").alias("uses"), F.min(candidate_key).alias("home"))
            .filter("uses > 1")
        )
        runs = temp_table(
            salted_join(
                anchors, repeated_anchors, ["anchor"], "uses", ["text_id", "first"]
            )
            .groupBy("text_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("first", "windows", "home"))
                ).alias("runs")
            )
        )
    return texts.join(runs, "text_id").mapInArrow(
        extract_segments, stretches.SEGMENTS_SCHEMA
    )


def _match_segments(distinct_segments: DataFrame, search: Search) -> DataFrame:
    """Run the matcher on each shard, keeping segments with the same ``home`` key together."""
    matcher = search.matcher
    length = search.length
    target_bytes = max(search.shard_bytes // 4, 1)

    def match_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.split_batches_by_key(batches, "home", "data", target_bytes):
            owners = shard["owner"].fill_null(np.iinfo(np.int64).max).to_numpy()
            matches = matcher(shard["data"], owners, length)
            yield pa.record_batch(
                {
                    "text_id": shard["text_id"].take(matches.stretch),
                    "start": matches.start.astype(np.int32),
                    "stop": matches.stop.astype(np.int32),
                    "owner": matches.owner,
                }
            )

    return (
        distinct_segments.select("home", "text_id", "owner", "data")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(match_shards, _SPANS_SCHEMA)
    )
