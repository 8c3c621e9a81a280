"""Executor-side steps of the duplicate window search; see ``repeats``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from footfall.llm import arrays

_SLICE_BYTES = 1 << 20
_CHUNK_SIZE = 1 << 15


class ByteUnits:
    """Texts represented as sequences of bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = arrays.flatten_binary(texts)

    def symbols(self) -> np.ndarray:
        """Return one integer per byte; equal bytes have equal values."""
        return self._data

    def in_bytes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges in the concatenated texts."""
        return starts, stops


class WordUnits:
    """Texts represented as sequences of words."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = arrays.split_words(texts)
        self.offsets = self._words.offsets

    def symbols(self) -> np.ndarray:
        """Return one integer per word; equal words have equal values."""
        return self._words.hashes()[self._words.ids]

    def in_bytes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges in the concatenated texts."""
        return self._words.starts[starts], self._words.stops[stops - 1]


Units = type[ByteUnits] | type[WordUnits]

ANCHORS_SCHEMA = "anchor long, text_id long, owner long, first int, windows int"


def find_anchors(
    batches: Iterable[pa.RecordBatch],
    units_cls: Units,
    window_length: int,
    anchor_length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the substring of ``anchor_length`` units with the
    smallest hash, taking the leftmost on ties. It depends only on the window's content.
    """
    for batch in arrays.split_batches(batches, "data", _SLICE_BYTES):
        texts = units_cls(batch["data"])
        symbols, offsets = texts.symbols(), texts.offsets
        boundaries = np.concatenate([offsets, offsets - window_length + 1])
        chunk_runs = [
            _find_minimizers(
                symbols, chunk_start, boundaries, window_length, anchor_length
            )
            for chunk_start in range(0, len(symbols) - window_length + 1, _CHUNK_SIZE)
        ]
        if not chunk_runs:
            continue
        anchors, run_starts, window_counts = map(np.concatenate, zip(*chunk_runs))
        text_idx = np.searchsorted(offsets, run_starts, "right") - 1
        in_bounds = run_starts + window_length <= offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        yield pa.record_batch(
            {
                "anchor": anchors[in_bounds].view(np.int64),
                "text_id": batch["text_id"].take(text_idx),
                "owner": batch["owner"].take(text_idx),
                "first": (run_starts[in_bounds] - offsets[text_idx]).astype(np.int32),
                "windows": window_counts[in_bounds].astype(np.int32),
            }
        )


def _find_minimizers(
    symbols: np.ndarray,
    chunk_start: int,
    boundaries: np.ndarray,
    window_length: int,
    anchor_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and window count of each run in a chunk, split at ``boundaries``."""
    hashes = arrays.window_hashes(
        symbols[chunk_start : chunk_start + _CHUNK_SIZE + window_length - 1],
        anchor_length,
    )
    minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    for step in arrays.doubling_steps(window_length - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    chunk_boundaries = (
        boundaries[
            (boundaries >= chunk_start) & (boundaries < chunk_start + len(minimizers))
        ]
        - chunk_start
    )
    run_starts = np.sort(
        np.concatenate([arrays.find_run_starts(minimizers), chunk_boundaries])
    )
    run_starts = run_starts[arrays.find_run_starts(run_starts)]
    anchors = hashes[minimizers[run_starts].astype(np.uint32)]
    return (
        anchors,
        run_starts + chunk_start,
        np.diff(run_starts, append=len(minimizers)),
    )


SEGMENTS_SCHEMA = (
    "text_id long, owner long, home long, start int, size int, data binary"
)


def extract_segments(
    batches: Iterable[pa.RecordBatch],
    units_cls: Units,
    window_length: int,
    max_windows: int,
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent ``runs`` with the same ``home`` and extract their bytes.

    Runs are merged into segments of up to ``max_windows`` windows.
    """
    for batch in arrays.split_batches(batches, "data", _SLICE_BYTES):
        texts = units_cls(batch["data"])
        runs, offsets = arrays.flatten_lists(batch["runs"])
        text_idx = arrays.offsets_to_parent_indices(offsets)
        run_starts, window_counts, home_shards = (
            column.to_numpy() for column in runs.flatten()
        )
        cumulative_gaps = run_starts - arrays.lengths_to_offsets(window_counts)[:-1]
        first_idx = arrays.find_run_starts(
            text_idx, home_shards, cumulative_gaps, run_starts // max_windows
        )
        last_idx = arrays.find_run_ends(first_idx, len(text_idx))
        text_idx = text_idx[first_idx]
        starts = run_starts[first_idx]
        sizes = (
            run_starts[last_idx] + window_counts[last_idx] + window_length - 1 - starts
        )
        batch_starts = texts.offsets[text_idx] + starts
        data = arrays.flatten_binary(batch["data"])[0].tobytes()
        byte_ranges = zip(
            *(
                bound.tolist()
                for bound in texts.in_bytes(batch_starts, batch_starts + sizes)
            )
        )
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(text_idx),
                "owner": batch["owner"].take(text_idx),
                "home": home_shards[first_idx],
                "start": starts,
                "size": sizes,
                "data": pa.array(
                    [data[start:stop] for start, stop in byte_ranges], pa.binary()
                ),
            }
        )


REMOVAL_SCHEMA = (
    "size long, removed long, spans array<struct<start int, stop int>>, kept binary"
)


def remove_spans(
    data: pa.Array, spans: pa.Array, units_cls: Units, window_length: int
) -> pa.Array:
    """Remove the given spans from each text. Spans may overlap or extend past the text's end."""
    batches = arrays.split_batches(
        [pa.record_batch({"data": data, "spans": spans})], "data", _SLICE_BYTES
    )
    return pa.concat_arrays(
        [_remove_spans_from_batch(batch, units_cls, window_length) for batch in batches]
    )


def _remove_spans_from_batch(
    batch: pa.RecordBatch, units_cls: Units, window_length: int
) -> pa.Array:
    texts = units_cls(batch["data"])
    text_idx, starts, stops = _merge_overlapping_spans(
        batch["spans"], texts.offsets, window_length
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    data, offsets = arrays.flatten_binary(batch["data"])
    byte_starts, byte_stops = texts.in_bytes(starts, stops)
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    bounds = [
        (bound - texts.offsets[text_idx]).astype(np.int32) for bound in (starts, stops)
    ]
    columns = {
        "size": np.diff(texts.offsets),
        "removed": np.diff(arrays.lengths_to_offsets(stops - starts)[span_offsets]),
        "spans": arrays.build_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), span_offsets
        ),
        "kept": arrays.build_binary_array(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_overlapping_spans(
    spans: pa.Array, offsets: np.ndarray, window_length: int
) -> tuple[np.ndarray, ...]:
    """Return each merged span's text index, and its start and stop as batch-wide unit offsets."""
    spans, span_offsets = arrays.flatten_lists(spans)
    text_idx = arrays.offsets_to_parent_indices(span_offsets)
    starts = offsets[text_idx] + spans.field("start").to_numpy()
    stops = np.minimum(
        offsets[text_idx] + spans.field("stop").to_numpy(), offsets[text_idx + 1]
    )
    order = np.flatnonzero(stops - starts >= window_length)
    order = order[np.argsort(starts[order])]
    text_idx = text_idx[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    first_idx = arrays.find_run_starts(
        text_idx, np.cumsum(starts > np.roll(max_stops, 1))
    )
    return (
        text_idx[first_idx],
        starts[first_idx],
        max_stops[arrays.find_run_ends(first_idx, len(text_idx))],
    )
