"""Executor-side NumPy and Arrow helpers for corpus operators: batching, tokenizing and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fixed overhead added to each row's text size, so empty texts also count towards the batch size.
ROW_OVERHEAD_BYTES = 256


def _estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``column``, which must be non-null."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(_estimate_row_sizes(batch[column]))[:-1] // target_bytes
        )
        for start, stop in pairwise([*find_run_starts(chunk_ids), len(chunk_ids)]):
            yield batch.slice(start, stop - start)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but keep each key's rows together. Sort by the integer key first."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        byte_offsets = lengths_to_offsets(_estimate_row_sizes(batch[column]))
        chunk_start = 0
        for run_start in find_run_starts(keys).tolist():
            if (
                buffered_bytes + byte_offsets[run_start] - byte_offsets[chunk_start]
                >= target_bytes
                and keys[run_start] != last_key
            ):
                yield pa.concat_batches(
                    [*buffered, batch.slice(chunk_start, run_start - chunk_start)]
                )
                buffered = []
                buffered_bytes = 0
                chunk_start = run_start
            last_key = keys[run_start]
        buffered.append(batch.slice(chunk_start))
        buffered_bytes += byte_offsets[-1] - byte_offsets[chunk_start]
    if buffered_bytes:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_run_ends(starts: np.ndarray, size: int) -> np.ndarray:
    """Return the inclusive end index of each run in an array of ``size`` elements."""
    return np.append(starts, size)[1:] - 1


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    offsets = lengths_to_offsets(stops - starts)
    range_indices = offsets_to_parent_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flat values and offsets, the inverse of ``build_list_array``. Nulls count as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, stored as flat arrays."""

    ids: np.ndarray
    """Each word's index in the vocabulary."""
    vocabulary: pa.Array
    offsets: np.ndarray
    """The index of each text's first word."""
    starts: np.ndarray
    """Each word's start offset in the concatenated bytes of all texts."""
    stops: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. If ``lower`` is set, also lowercase A-Z."""
    data, offsets = flatten_binary(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = data[in_word]
    if lower:
        word_bytes |= (word_bytes - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
            0x20
        )
    encoded = build_binary_array(
        word_bytes, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, word_offsets, starts, stops
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to ``length`` by prefix doubling."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``length`` symbols."""
    hashes = symbols.astype(np.uint64)
    multipliers = mix64(np.arange(64, dtype=np.uint64)) | np.uint64(1)
    for multiplier, step in zip(multipliers, doubling_steps(length)):
        shifted_hashes = hashes[step:]
        hashes = hashes[:-step] * multiplier
        hashes += shifted_hashes
    return mix64(hashes)


def window_ids(ids: np.ndarray, length: int) -> np.ndarray:
    """Return a compact id per sliding window of ``length`` ids, equal exactly when windows are."""
    for step in doubling_steps(length):
        packed_pairs = ids[:-step].astype(np.int64) << 32 | ids[step:]
        ids = pa.array(packed_pairs).dictionary_encode().indices.to_numpy()
    return ids


def find_valid_windows(
    offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start of each ``length``-symbol window within a single text."""
    return expand_ranges(
        offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)
    )
