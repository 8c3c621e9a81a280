"""HyperMinHash sketches of word shingles, and near-duplicate detection in a bounded set of texts.

Each shingle is hashed to a bucket, and each bucket stores its minimum hash as a 16-bit
register: the count of leading zeros and the ten bits after the leading one (Yu and
Weber, "HyperMinHash: MinHash in LogLog space", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm import arrays

_MANTISSA_BITS = 10
_VALUE_BITS = 48
_EMPTY_REGISTER = 0
_SLICE_BYTES = 1 << 20
# Skip exact verification if a pair's estimate is over this many standard errors below the threshold.
_STANDARD_ERRORS = 5

SKETCH_SCHEMA = (
    "text_id long, owner long, bytes long, n_shingles long, bands array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is about 1 in 50,000
    exactly at the threshold, and about 1 in 100 million at 85% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    """Minimum Jaccard similarity of the shingle sets, as a percentage."""
    bands: int = 64
    band_registers: int = 8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_registers) < 1:
            raise ValueError("shingles and bands cannot be empty")
        if not 0 < self.min_percent <= 100:
            raise ValueError("the similarity must lie in (0, 100] percent")

    @property
    def buckets(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_registers


class ShingleSets:
    """Exact shingle sets and their sketches for a batch of texts."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        width = config.shingle_words
        words = arrays.split_words(texts, lower=True)
        ids, offsets = _pad_short_texts(words, width)
        text_indices, window_starts = arrays.find_valid_windows(offsets, width)

        shingle_keys = np.sort(
            text_indices << 32 | arrays.window_ids(ids, width)[window_starts]
        )
        shingle_keys = shingle_keys[arrays.find_run_starts(shingle_keys)]
        self._offsets = np.searchsorted(shingle_keys, np.arange(len(offsets)) << 32)
        self._shingles = shingle_keys.astype(np.int32)
        self._marked = np.zeros(len(ids), bool)
        self.sizes = np.diff(self._offsets)

        token_hashes = np.append(words.hashes(), np.uint64(0))[ids]
        shingle_hashes = arrays.window_hashes(token_hashes, width)[window_starts]
        self.registers = _compute_registers(
            text_indices, shingle_hashes, len(texts), config.buckets
        )

    def shared(self, left: int, right: int) -> int:
        """Return the exact number of shingles that two texts have in common."""
        left_shingles, right_shingles = (
            self._shingles[slice(*self._offsets[i : i + 2])] for i in (left, right)
        )
        self._marked[left_shingles] = True
        count = np.count_nonzero(self._marked[right_shingles])
        self._marked[left_shingles] = False
        return count

    def estimates(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated Jaccard similarity to each candidate and the number of registers used.

        Different shingles can collide in a register. For sets of n and m shingles, estimates
        are corrected for a collision rate of about ``n m / (n + m)^2 / (2 ln 2) / 2^10``.
        """
        query_registers = self.registers[query]
        candidate_registers = self.registers[candidates]
        n_filled = np.count_nonzero(query_registers | candidate_registers, axis=1)
        n_matching = n_filled - np.count_nonzero(
            query_registers != candidate_registers, axis=1
        )
        n = float(self.sizes[query])
        m = self.sizes[candidates]
        collision_rate = n * m / (n + m) ** 2 / (2 * math.log(2)) / 2**_MANTISSA_BITS
        return (n_matching / n_filled - collision_rate) / (1 - collision_rate), n_filled


def _pad_short_texts(
    words: arrays.TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad non-empty texts to at least ``width`` tokens with an out-of-vocabulary ID."""
    lengths = np.diff(words.offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    ids = np.insert(
        words.ids, np.repeat(words.offsets[1:], pad_lengths), len(words.vocabulary)
    )
    return ids, arrays.lengths_to_offsets(lengths + pad_lengths)


def _compute_registers(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int, n_buckets: int
) -> np.ndarray:
    bucket_indices = (hashes % np.uint64(n_buckets)).view(np.int64)
    values = (hashes >> np.uint64(64 - _VALUE_BITS)).view(np.int64) | 1
    min_hashes = np.full(n_texts * n_buckets, 1 << _VALUE_BITS)
    np.minimum.at(min_hashes, text_indices * n_buckets + bucket_indices, values)
    fraction, bit_length = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    # Number of leading zeros plus one, which reserves 0 for empty buckets.
    rank = _VALUE_BITS + 1 - bit_length
    return (
        (rank << _MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(n_texts, n_buckets)
    )


class LshBands:
    """LSH band hashes over consecutive registers. Similar texts likely share at least one."""

    def __init__(self, config: SimilarityConfig) -> None:
        self._shape = (-1, config.bands, config.band_registers)
        random_keys = arrays.mix64(np.arange(config.buckets**2, dtype=np.uint64))
        self._lenders = random_keys.reshape(config.buckets, -1).argsort(axis=1).T

    def of(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per sketch."""
        banded = self._densified(registers).reshape(self._shape)
        hashes = arrays.mix64(np.arange(banded.shape[1], dtype=np.uint64))
        for register in np.moveaxis(banded, 2, 0):
            hashes = arrays.mix64(hashes ^ register)
        return hashes.view(np.int64)

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first non-empty one in its own random probe order.

        Otherwise short texts would match on their empty buckets (Shrivastava, "Optimal
        densification for fast and accurate minwise hashing", 2017).
        """
        dense = registers.copy()
        text_indices, bucket_indices = np.nonzero(
            (registers == _EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
        )
        for probe_buckets in self._lenders:
            if not len(text_indices):
                break
            dense[text_indices, bucket_indices] = fill_values = registers[
                text_indices, probe_buckets[bucket_indices]
            ]
            still_empty = np.flatnonzero(fill_values == _EMPTY_REGISTER)
            text_indices = text_indices[still_empty]
            bucket_indices = bucket_indices[still_empty]
        return dense


def compute_sketches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ``SKETCH_SCHEMA`` rows for deduplicated texts. A text without words has no bands."""
    lsh = LshBands(config)
    for batch in arrays.split_batches(batches, "data", _SLICE_BYTES):
        shingle_sets = ShingleSets(batch["data"], config)
        has_words = shingle_sets.sizes > 0
        band_hashes = lsh.of(shingle_sets.registers[has_words]).ravel()
        yield pa.record_batch(
            {
                "text_id": batch["text_id"],
                "owner": batch["owner"].fill_null(np.iinfo(np.int64).max),
                "bytes": np.diff(arrays.flatten_binary(batch["data"])[1])
                + arrays.ROW_OVERHEAD_BYTES,
                "n_shingles": shingle_sets.sizes,
                "bands": arrays.build_list_array(
                    band_hashes, arrays.lengths_to_offsets(has_words * config.bands)
                ),
            }
        )


def find_edges_in_tiles(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges ``(a, b)`` that connect all components with near duplicates in the same tile."""
    lsh = LshBands(config)
    for batch in arrays.split_batches_by_key(
        batches, "tile", "data", _SLICE_BYTES // 2
    ):
        batch = batch.take(np.unique(batch["text_id"].to_numpy(), return_index=True)[1])
        shingle_sets = ShingleSets(batch["data"], config)
        old_labels = batch["component"].to_numpy()
        new_labels = _merge_near_duplicates(
            shingle_sets,
            lsh.of(shingle_sets.registers),
            old_labels.copy(),
            config.min_percent,
        )
        yield pa.record_batch({"a": old_labels, "b": new_labels}).filter(
            old_labels != new_labels
        )


def _merge_near_duplicates(
    shingle_sets: ShingleSets,
    band_hashes: np.ndarray,
    labels: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Merge the component labels of near duplicates in place, skipping pairs already merged."""
    threshold = min_percent / 100
    for query in range(len(labels)):
        candidates = np.flatnonzero(labels[:query] != labels[query])
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[query]).any(axis=1)
        ]
        if not len(candidates):
            continue
        similarities, n_filled = shingle_sets.estimates(query, candidates)
        std_error = np.sqrt(threshold * (1 - threshold) / n_filled)
        for candidate in candidates[
            similarities >= threshold - _STANDARD_ERRORS * std_error
        ].tolist():
            if labels[candidate] == labels[query]:
                continue
            n_shared = shingle_sets.shared(query, candidate)
            if 100 * n_shared >= min_percent * (
                shingle_sets.sizes[query] + shingle_sets.sizes[candidate] - n_shared
            ):
                min_label, max_label = sorted((labels[query], labels[candidate]))
                labels[labels == max_label] = min_label
    return labels
