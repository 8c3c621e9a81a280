"""Remove long duplicate byte substrings using the Burrows-Wheeler transform (BWT).

Within each shard produced by ``repeats``, the longest common prefix (LCP) values of
adjacent suffixes are computed in increasing order by breadth-first backward extension of
intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform", 2013). The search stops at the minimum
length: adjacent suffixes that still match at that depth are duplicates, however long the
full match is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm import arrays
from footfall.llm.repeats import Matches, Search, remove_duplicate_spans
from footfall.llm.stretches import ByteUnits


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including the first, those within a single document and
    those that overlap. Substrings never cross document boundaries and are matched against
    the original input. Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed
    ranges, as ``start`` and ``stop`` UTF-8 byte offsets) and ``kept_bytes``, which is
    binary because a span may end inside a multi-byte character.

    A null text is treated as empty, and texts are never truncated. A duplicate row counts
    as a second occurrence. The ID is only used to distribute rows in the shuffle, so it may
    be null or non-unique. Other columns pass through, except that those named like an
    output column are overwritten. Empty input produces an empty result.
    """
    anchor_length = max(min_length // 3, 1)
    search = Search(ByteUnits, min_length, anchor_length, find_repeats, shard_bytes)
    removal_col = unique_column_name("removal", docs)
    removal = F.col(removal_col)
    output_cols = {
        "n_bytes": removal["size"],
        "n_removed": removal["removed"],
        "spans": removal["spans"],
        "kept_bytes": removal["kept"],
    }
    deduplicated_df = remove_duplicate_spans(
        docs, text, doc_id, search, keep_earliest=False, output=removal_col
    )
    return deduplicated_df.withColumns(output_cols).drop(removal_col)


def find_repeats(stretches: pa.Array, owners: np.ndarray, length: int) -> Matches:
    """Find runs of ``length``-byte windows that occur more than once in the given segments.

    The segments in ``stretches`` are concatenated into one circular text. Windows that cross
    a segment boundary are sorted with the rest but not counted, so no separator byte is needed.
    """
    data, offsets = arrays.flatten_binary(stretches)
    suffix_array = build_suffix_array(data, length)
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffix_array] = np.cumsum(
        build_lcp_array(data[suffix_array - 1], length) < length
    )
    segment_idx, positions = arrays.find_valid_windows(offsets, length)
    group_ids = group_ids[positions]
    is_duplicate = np.bincount(group_ids)[group_ids] > 1
    segment_idx = segment_idx[is_duplicate]
    positions = positions[is_duplicate]
    group_ids = group_ids[is_duplicate]
    min_owner_by_group = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_owner_by_group, group_ids, owners[segment_idx])
    window_owners = min_owner_by_group[group_ids]
    first_idx = arrays.find_run_starts(
        segment_idx, positions - np.arange(len(positions)), window_owners
    )
    segment_starts = offsets[segment_idx[first_idx]]
    stops = positions[arrays.find_run_ends(first_idx, len(positions))] + length
    return Matches(
        segment_idx[first_idx],
        positions[first_idx] - segment_starts,
        stops - segment_starts,
        window_owners[first_idx],
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a circular text, sorted by at least ``depth`` leading bytes.

    Each pass packs as many ranks from the previous pass as fit into a 64-bit sort key.
    """
    ranks = data.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        keys = ranks
        for i in range(1, 64 // rank_bits):
            keys = keys << np.uint64(rank_bits) | np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length *= 64 // rank_bits
        if prefix_length >= depth:
            return order
        keys = keys[order]
        ranks[order] = arrays.lengths_to_offsets(keys[1:] != keys[:-1])
        rank_bits = max(len(data).bit_length(), 8)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``max_lcp``.

    The intervals at each depth correspond to substrings of that length. Prepending a byte
    maps that byte's runs within an interval to a new interval. If no shorter substring's
    interval ended at the same position, the LCP there equals the current depth, and only
    those intervals are extended further. Operating on BWT runs makes an interval with many
    duplicates as cheap as one with two.
    """
    size = len(bwt)
    run_starts = arrays.find_run_starts(bwt)
    run_stops = np.append(run_starts[1:], size)
    run_ids = np.repeat(
        np.arange(len(run_starts), dtype=np.int32), run_stops - run_starts
    )
    lf_shift, prev_run, next_run = _link_runs(bwt[run_starts], run_starts, run_stops)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    left, right = np.array([0]), np.array([size])
    for depth in range(max_lcp):
        first_run = run_ids[left]
        last_run = run_ids[right - 1]
        interval_idx, run_idx = arrays.expand_ranges(first_run, last_run + 1)
        is_opening = prev_run[run_idx] < first_run[interval_idx]
        is_closing = next_run[run_idx] > last_run[interval_idx]
        opening_runs = run_idx[is_opening]
        closing_runs = run_idx[is_closing]
        # Intervals at the same depth are disjoint, so sorting pairs up their endpoints.
        left = np.sort(
            np.maximum(run_starts[opening_runs], left[interval_idx[is_opening]])
            + lf_shift[opening_runs]
        )
        right = np.sort(
            np.minimum(run_stops[closing_runs], right[interval_idx[is_closing]])
            + lf_shift[closing_runs]
        )
        is_unvisited = lcp[right] == max_lcp
        left = left[is_unvisited]
        right = right[is_unvisited]
        lcp[right] = depth
        if not len(right):
            break
    return lcp[:size]


def _link_runs(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each run's LF-mapping shift, and the previous and next run of the same byte."""
    num_runs = len(symbols)
    order = np.argsort(symbols, kind="stable")
    lf_shift = np.empty(num_runs, np.int32)
    lf_shift[order] = (
        arrays.lengths_to_offsets((stops - starts)[order])[:-1] - starts[order]
    )
    is_same_symbol = symbols[order[1:]] == symbols[order[:-1]]
    predecessors = order[:-1][is_same_symbol]
    successors = order[1:][is_same_symbol]
    prev_run = np.full(num_runs, -1, np.int32)
    next_run = np.full(num_runs, num_runs, np.int32)
    prev_run[successors], next_run[predecessors] = predecessors, successors
    return lf_shift, prev_run, next_run
