"""Remove passages that already appear in an earlier document, using Aho-Corasick matching.

All documents are scanned, and ``repeats`` routes each candidate segment to the single
shard whose passages it could match. Within a shard, duplicate passages are verified by
exact word comparison and compiled into automata, which then scan the shard's text.
"""

from __future__ import annotations

from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm import arrays
from footfall.llm.repeats import Matches, Search, remove_duplicate_spans
from footfall.llm.stretches import WordUnits

_WORDS_PER_AUTOMATON = 100_000
_BITS_PER_LETTER = 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also appears in a document with a smaller id.

    Words must match exactly, the whitespace between them is ignored, and n-grams are matched
    against the original input. Adds ``n_words``, ``n_removed``, ``spans`` (the maximal removed
    spans, as ``start`` and ``stop`` word offsets) and ``kept_text``, which is unchanged
    outside those spans.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same
    id are not deduplicated against each other. Null ids are unordered, so those rows
    have nothing removed and cause no removals elsewhere. Other columns pass through,
    except that those named like an output column are overwritten. Empty input produces
    empty output.
    """
    search = Search(WordUnits, window, (window + 2) // 3, locate_passages, shard_bytes)
    removal_col = unique_column_name("removal", docs)
    removal = F.col(removal_col)
    output_cols = {
        "n_words": removal["size"],
        "n_removed": removal["removed"],
        "spans": removal["spans"],
        "kept_text": removal["kept"].cast("string"),
    }
    deduplicated = remove_duplicate_spans(
        docs, text, doc_id, search, keep_earliest=True, output=removal_col
    )
    return deduplicated.withColumns(output_cols).drop(removal_col)


def locate_passages(stretches: pa.Array, owners: np.ndarray, window: int) -> Matches:
    """Find every occurrence of a duplicate passage outside the earliest document containing it."""
    words = arrays.split_words(stretches)
    starts, stops, first_owners = find_duplicate_passages(words, owners, window)
    passage_idx, match_stops = _stream(words, starts, stops)
    match_starts = match_stops - (stops - starts)[passage_idx]
    segment_idx = np.searchsorted(words.offsets, match_starts, "right") - 1
    is_duplicate = (match_stops <= words.offsets[segment_idx + 1]) & (
        first_owners[passage_idx] < owners[segment_idx]
    )
    segment_starts = words.offsets[segment_idx]
    columns = (
        segment_idx,
        match_starts - segment_starts,
        match_stops - segment_starts,
        first_owners[passage_idx],
    )
    return Matches(*(column[is_duplicate] for column in columns))


def find_duplicate_passages(
    words: arrays.TokenizedTexts, owners: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the passages that appear in more than one document.

    Returns the start and stop of one occurrence of each passage, and its smallest owner id.
    A passage is a maximal chain of n-grams that always occur together. Each duplicate n-gram
    therefore belongs to one passage, and only occurs as part of that whole passage.
    """
    segment_idx, positions = arrays.find_valid_windows(words.offsets, window)
    ngram_ids, ngram_owners = (
        arrays.window_ids(words.ids, window)[positions],
        owners[segment_idx],
    )
    num_ids = len(words.ids)
    first_owners = np.full(num_ids, np.iinfo(np.int64).max)
    np.minimum.at(first_owners, ngram_ids, ngram_owners)
    is_duplicate = np.zeros(num_ids, bool)
    is_duplicate[ngram_ids[ngram_owners > first_owners[ngram_ids]]] = True
    segment_idx, positions, ngram_ids = (
        col[is_duplicate[ngram_ids]] for col in (segment_idx, positions, ngram_ids)
    )

    is_adjacent = (np.roll(positions, -1) == positions + 1) & (
        np.roll(segment_idx, -1) == segment_idx
    )
    next_ids = np.where(is_adjacent, np.roll(ngram_ids, -1), -1)
    successor = np.full(num_ids, -1)
    successor[ngram_ids] = next_ids
    counts = np.bincount(ngram_ids, minlength=num_ids)
    is_chained = (successor >= 0) & (counts[successor] == counts)
    is_chained[ngram_ids[next_ids != successor[ngram_ids]]] = False

    first_occurrences = np.sort(np.unique(ngram_ids, return_index=True)[1])
    positions, ngram_ids = positions[first_occurrences], ngram_ids[first_occurrences]
    is_end = ~is_chained[ngram_ids]
    return (
        positions[np.roll(is_end, 1)],
        positions[is_end] + window,
        first_owners[ngram_ids[is_end]],
    )


def _stream(
    words: arrays.TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each match's passage index and end offset, batching passages to bound automaton size."""
    encoded, width = _encode_fixed_width(words)
    matches = []
    batch_ids = arrays.lengths_to_offsets(stops - starts)[:-1] // _WORDS_PER_AUTOMATON
    for batch_start, batch_stop in pairwise(
        [*arrays.find_run_starts(batch_ids), len(batch_ids)]
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx in range(batch_start, batch_stop):
            automaton.add_word(
                encoded[starts[passage_idx] * width : stops[passage_idx] * width],
                passage_idx,
            )
        automaton.make_automaton()
        matches.extend(automaton.iter(encoded))
    last_char_idx, passage_idx = np.array(matches, np.int64).reshape(-1, 2).T
    return passage_idx, (last_char_idx + 1) // width


def _encode_fixed_width(words: arrays.TokenizedTexts) -> tuple[str, int]:
    """Encode words as fixed-width codes over a small alphabet, for fast automaton transitions.

    Only the first character of each code is uppercase, so matches align with word boundaries.
    """
    shifts = np.arange(0, max(len(words.vocabulary), 1).bit_length(), _BITS_PER_LETTER)
    codes = (words.ids[:, None] >> shifts & (1 << _BITS_PER_LETTER) - 1) + ord("a")
    codes[:, 0] += ord("A") - ord("a")
    return codes.astype(np.uint8).tobytes().decode(), len(shifts)
