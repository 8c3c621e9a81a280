"""Executor-side Arrow batch functions for the class-based language model; see ``class_model``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm import arrays

# End-of-text token. It cannot collide with a word because words are never empty.
END_TOKEN = b""
_SLICE_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


class Classes(NamedTuple):
    """Class ID layout: ``of_words`` word classes followed by two reserved classes."""

    of_words: int

    @property
    def end(self) -> int:
        """Class ID of the end-of-text token, which is also the context for a text's first word."""
        return self.of_words

    @property
    def unknown(self) -> int:
        """Class ID for unknown words and words not yet assigned a class."""
        return self.of_words + 1

    @property
    def total(self) -> int:
        """Total number of classes, including the reserved ones."""
        return self.of_words + 2


class _TokenBatch(NamedTuple):
    batch: pa.RecordBatch
    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def index_in(self, words: pa.Array) -> np.ndarray:
        """Return each vocabulary entry's index in ``words``, or ``len(words)`` if absent."""
        return pc.index_in(self.vocabulary, words).fill_null(len(words)).to_numpy()


def _tokenize_batches(batches: Batches) -> Iterator[_TokenBatch]:
    """Tokenize each batch of texts into a flat array of token IDs.

    Every text ends with ``END_TOKEN``, so rolling the array by one gives each token's predecessor.
    """
    for batch in arrays.split_batches(batches, "data", _SLICE_BYTES):
        words = arrays.split_words(batch["data"], lower=True)
        ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
        yield _TokenBatch(
            batch, ids, vocabulary, words.offsets + np.arange(len(words.offsets))
        )


def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a partial ``count`` for each ``word``."""
    for tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.ids)}
        )


def count_word_pairs(batches: Batches, words: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram counts for ``words``, mapping all other words to one extra ID."""
    sequences = (
        tokens.index_in(words)[tokens.ids] for tokens in _tokenize_batches(batches)
    )
    yield _count_bigrams(sequences, len(words) + 1)


def count_class_pairs(batches: Batches, classes: Classes) -> Iterator[pa.RecordBatch]:
    """Yield partial class bigram counts for texts in ``ENCODED_SCHEMA``."""
    sequences = (
        _resolve_token_classes(batch)[0]
        for batch in arrays.split_batches(batches, "classes", 1 << 20)
    )
    yield _count_bigrams(sequences, classes.total)


def _count_bigrams(sequences: Iterable[np.ndarray], size: int) -> pa.RecordBatch:
    counts = np.zeros(size**2, np.int64)
    for ids in sequences:
        counts += np.bincount(
            np.roll(ids, 1).astype(np.int64) * size + ids, minlength=size**2
        )
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "count": counts[cells]})


NEIGHBOURS_SCHEMA = "word binary, neighbours binary"
_NEIGHBOUR_DTYPE = np.dtype([("cell", "u1"), ("count", "<u4")])


def count_neighbours(
    batches: Batches, words: pa.Array, assigned: np.ndarray, classes: Classes
) -> Iterator[pa.RecordBatch]:
    """Yield packed partial counts of the classes before and after each unassigned word."""
    for tokens in _tokenize_batches(batches):
        token_classes = assigned[tokens.index_in(words)].astype(np.uint8)[tokens.ids]
        positions = np.flatnonzero(token_classes == classes.unknown)
        word_keys = tokens.ids[positions].astype(np.int64) << 8
        keys = np.sort(
            np.append(
                word_keys | token_classes[positions - 1],
                word_keys | token_classes[positions + 1] + classes.total,
            )
        )
        key_starts = arrays.find_run_starts(keys)
        packed = np.empty(len(key_starts), _NEIGHBOUR_DTYPE)
        packed["cell"], packed["count"] = keys[key_starts] & 0xFF, np.diff(
            key_starts, append=len(keys)
        )
        word_keys = keys[key_starts] >> 8
        word_starts = arrays.find_run_starts(word_keys)
        offsets = np.append(word_starts, len(word_keys)) * _NEIGHBOUR_DTYPE.itemsize
        yield pa.record_batch(
            {
                "word": tokens.vocabulary.take(word_keys[word_starts]),
                "neighbours": arrays.build_binary_array(packed.view(np.uint8), offsets),
            }
        )


LEXICON_SCHEMA = "word binary, count long, class int"


def choose_classes(
    batches: Batches, gains: np.ndarray, prior: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each word its highest-scoring class and yield ``LEXICON_SCHEMA`` rows.

    Input must be ``NEIGHBOURS_SCHEMA`` rows sorted by word. A word's rows may span batches.
    """
    n_cells = len(gains)

    def build_lexicon_batch(words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        best_classes = (
            (np.einsum("wn,nc->wc", counts, gains) + prior)
            .argmax(axis=1)
            .astype(np.int32)
        )
        word_counts = counts.sum(axis=1).astype(np.int64) // 2
        return pa.record_batch(
            {"word": words, "count": word_counts, "class": best_classes}
        )

    pending_word, pending_counts = None, None
    for batch in filter(len, batches):
        encoded = batch["word"].dictionary_encode()
        words, (data, offsets) = encoded.dictionary, arrays.flatten_binary(
            batch["neighbours"]
        )
        packed = data.view(_NEIGHBOUR_DTYPE)
        word_ids = np.repeat(
            encoded.indices.to_numpy(), np.diff(offsets) // _NEIGHBOUR_DTYPE.itemsize
        )
        counts = np.bincount(
            word_ids * n_cells + packed["cell"], packed["count"], len(words) * n_cells
        )
        counts = counts.reshape(-1, n_cells)
        if pending_word == words[:1]:
            counts[:1] += pending_counts
        elif pending_word is not None:
            yield build_lexicon_batch(pending_word, pending_counts)
        yield build_lexicon_batch(words[:-1], counts[:-1])
        pending_word = words[-1:]
        pending_counts = counts[-1:]
    if pending_word is not None:
        yield build_lexicon_batch(pending_word, pending_counts)


# One class ID per token, plus partial sums over the tokens found in the broadcast lexicon.
ENCODED_SCHEMA = (
    "classes binary, n_known long, log_counts double, log_padded_counts double, "
    "missing array<binary>"
)
_UNRESOLVED_CLASS = 0xFF


def encode(batches: Batches, resident: pa.Table) -> Iterator[pa.RecordBatch]:
    """Encode texts as ``ENCODED_SCHEMA`` using ``resident``, the broadcast part of the lexicon.

    The ``carried`` column passes through unchanged.
    """
    words = resident["word"].combine_chunks()
    classes = np.append(resident["class"].to_numpy(), _UNRESOLVED_CLASS).astype(
        np.uint8
    )
    counts = np.append(resident["count"].to_numpy(), 0)
    for tokens in _tokenize_batches(batches):
        indices = tokens.index_in(words)[tokens.ids]
        missing = np.flatnonzero(indices == len(words))
        yield pa.record_batch(
            {
                "carried": tokens.batch["carried"],
                "classes": arrays.build_binary_array(classes[indices], tokens.offsets),
                **_sum_log_counts(counts[indices], tokens.offsets),
                "missing": arrays.build_list_array(
                    tokens.vocabulary.take(tokens.ids[missing]),
                    np.searchsorted(missing, tokens.offsets),
                ),
            }
        )


def _sum_log_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    is_known = counts > 0
    text_indices = arrays.offsets_to_parent_indices(offsets)[is_known]
    counts = counts[is_known]
    n_texts = len(offsets) - 1
    return {
        "n_known": np.bincount(text_indices, minlength=n_texts),
        "log_counts": np.bincount(text_indices, np.log10(counts), n_texts).astype(
            float
        ),
        "log_padded_counts": np.bincount(
            text_indices, np.log10(counts + 0.5), n_texts
        ).astype(float),
    }


def _resolve_token_classes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return token classes and text offsets, filling unresolved classes from ``found``."""
    classes, offsets = arrays.flatten_binary(batch["classes"])
    classes = classes.copy()
    classes[classes == _UNRESOLVED_CLASS] = (
        batch["found"].flatten().field("class").to_numpy()
    )
    return classes, offsets


SCORE_SUMS_SCHEMA = "n_tokens long, n_known long, log_counts double, log_padded_counts double, log_steps double"


def sum_logs(batches: Batches, log_steps: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compute the ``SCORE_SUMS_SCHEMA`` columns per row, given a log weight per class bigram.

    The ``carried`` column passes through unchanged.
    """
    for batch in arrays.split_batches(batches, "classes", 1 << 20):
        classes, offsets = _resolve_token_classes(batch)
        lookups, lookup_offsets = arrays.flatten_lists(batch["found"])
        lookup_sums = _sum_log_counts(lookups.field("count").to_numpy(), lookup_offsets)
        log_weights = log_steps[np.roll(classes, 1), classes]
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "n_tokens": np.diff(offsets),
                **{
                    name: batch[name].to_numpy() + sums
                    for name, sums in lookup_sums.items()
                },
                "log_steps": np.bincount(
                    arrays.offsets_to_parent_indices(offsets), log_weights
                ),
            }
        )
