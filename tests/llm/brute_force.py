"""Brute-force reference implementations for small inputs. Documents are (id, text) pairs."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def ngrams(items, length: int) -> list:
    return [items[i : i + length] for i in range(len(items) - length + 1)]


def _repeat_mask(items, length: int, is_repeat) -> list[bool]:
    mask = [False] * len(items)
    for i, ngram in enumerate(ngrams(items, length)):
        if is_repeat(ngram):
            mask[i : i + length] = [True] * length
    return mask


def repeated_bytes(docs, length: int) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, kept bytes) per document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(ngram for _, data in encoded for ngram in ngrams(data, length))
    results = []
    for doc_id, data in encoded:
        mask = _repeat_mask(data, length, lambda ngram: counts[ngram] > 1)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        span_count = sum(is_removed for is_removed, _ in groupby(mask))
        results.append((doc_id, len(data), sum(mask), span_count, kept_bytes))
    return results


def repeated_passages(docs, length: int) -> list[tuple]:
    """Return (id, word count, removed word count, space-joined kept words) per document."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    min_doc_id = defaultdict(lambda: math.inf)
    for doc_id, words in tokenized:
        for ngram in ngrams(words, length) if doc_id is not None else ():
            min_doc_id[ngram] = min(min_doc_id[ngram], doc_id)
    results = []
    for doc_id, words in tokenized:
        mask = _repeat_mask(
            words,
            length,
            lambda ngram: doc_id is not None and min_doc_id[ngram] < doc_id,
        )
        kept_text = " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        results.append((doc_id, len(words), sum(mask), kept_text))
    return results


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag failure."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams(words, 3))
    repeated_count = sum(_repeat_mask(words, 3, lambda ngram: counts[ngram] > 1))
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeated_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def find_near_duplicates(docs, length: int, threshold_percent: int = 80) -> list[tuple]:
    """Return (id, shingle count, smallest id in its connected component) per document."""
    shingle_sets = []
    for _, text in docs:
        words = tuple(split_lowercase_words(text))
        shingle_sets.append(
            set(ngrams(words, min(length, len(words)))) if words else set()
        )
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
    ]


def compute_unigram_scores(training_docs, docs) -> list[tuple]:
    """Return (id, token count, known token count, log10 probability) using add-0.5 smoothing."""
    counts = Counter(
        token
        for _, text in training_docs
        for token in [*split_lowercase_words(text), ""]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    results = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), ""]]
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        results.append(
            (doc_id, len(token_counts), sum(count > 0 for count in token_counts), score)
        )
    return results


def top_k_inner_products(queries, candidates, k: int) -> list[tuple]:
    """Return the top ``k`` (query id, rank, candidate id, score) rows for (id, vector) inputs."""

    def quantize(rows):
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            if all(x is not None and math.isfinite(x) for x in vector)
        ]

    results, candidates = [], quantize(candidates)
    for query_id, query in quantize(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results
