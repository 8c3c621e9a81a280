"""Exchange clustering: greedily move each word to the class that maximizes corpus likelihood.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering", 1998.
"""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 20
_MIN_GAIN = 1e-6


def cluster_words(bigrams: np.ndarray, classes: int, fixed: int) -> np.ndarray:
    """Return a class ID for each word in a square bigram count matrix.

    The last ``fixed`` words are pinned to additional singleton classes. The others are
    reassigned until no move improves the likelihood of the class bigram model, for at
    most ``_MAX_ITERATIONS`` passes.
    """
    n_movable = len(bigrams) - fixed
    assignments = np.append(np.arange(n_movable) % classes, classes + np.arange(fixed))
    class_bigrams = count_class_bigrams(bigrams, assignments, classes + fixed)
    for _ in range(_MAX_ITERATIONS):
        if not sum(
            _reassign_word(word_id, bigrams, assignments, class_bigrams, classes)
            for word_id in range(n_movable)
        ):
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    cells = assignments[:, None] * classes + assignments
    return np.bincount(cells.ravel(), bigrams.ravel(), classes**2).reshape(
        classes, classes
    )


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the log-likelihood that depends on the class assignments."""
    return (
        _nlogn(class_bigrams).sum()
        - _nlogn(class_bigrams.sum(axis=0)).sum()
        - _nlogn(class_bigrams.sum(axis=1)).sum()
    )


def _nlogn(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _nlogn_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _nlogn(counts + increment) - _nlogn(counts)


def _reassign_word(
    word_id: int,
    bigrams: np.ndarray,
    assignments: np.ndarray,
    class_bigrams: np.ndarray,
    classes: int,
) -> bool:
    """Move a word to its best class, updating in place, and return whether its class changed."""
    old_class = assignments[word_id]
    self_count = bigrams[word_id, word_id]
    next_counts = np.bincount(assignments, bigrams[word_id], len(class_bigrams))
    prev_counts = np.bincount(assignments, bigrams[:, word_id], len(class_bigrams))
    next_counts[old_class] -= self_count
    prev_counts[old_class] -= self_count

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * self_count

    update_counts(old_class, -1)
    row_deltas = _nlogn_delta(class_bigrams, next_counts)
    col_deltas = _nlogn_delta(class_bigrams.T, prev_counts)
    gains = (
        (row_deltas + col_deltas).sum(axis=1)
        - (row_deltas + col_deltas).diagonal()
        + _nlogn_delta(class_bigrams.diagonal(), next_counts + prev_counts + self_count)
        - _nlogn_delta(class_bigrams.sum(axis=1), next_counts.sum() + self_count)
        - _nlogn_delta(class_bigrams.sum(axis=0), prev_counts.sum() + self_count)
    )
    best_class = gains[:classes].argmax()
    assignments[word_id] = (
        best_class if gains[best_class] > gains[old_class] + _MIN_GAIN else old_class
    )
    update_counts(assignments[word_id], 1)
    return assignments[word_id] != old_class


def rare_word_gains(class_bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Return the log-likelihood gain per neighbour of assigning a word to each class.

    Rows are the preceding classes, then the following classes. This approximates the
    exchange gain for a word that is too rare to change the class counts noticeably.
    """
    expected = np.outer(class_bigrams.sum(axis=1), class_bigrams.sum(axis=0)) / max(
        class_bigrams.sum(), 1
    )
    log_lift = np.log((class_bigrams + 1) / (expected + 1))
    return np.vstack([log_lift, log_lift.T])[:, :classes]
