"""Tests that byte and passage deduplication match brute force, regardless of shard boundaries."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import arrays, passage_dedup
from footfall.llm.passage_dedup import locate_passages, remove_repeated_passages
from footfall.llm.suffix_dedup import (
    build_lcp_array,
    find_repeats,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def generate_repetitive_texts(
    rng: Random, num_docs: int, max_length: int, separator: str = ""
) -> list[tuple]:
    """Generate (doc_id, text) pairs from two or three symbols, so overlapping repeats are common."""
    symbols = rng.choice(["ab", "aaab", "abc"])
    texts = (
        rng.choices(symbols, k=rng.randint(1, max_length)) for _ in range(num_docs)
    )
    return [(rng.randrange(num_docs), separator.join(text)) for text in texts]


def count_covered_units(matches, num_docs: int) -> list[int]:
    covered_by_doc = [set() for _ in range(num_docs)]
    for doc_index, start, stop, _ in zip(*matches):
        covered_by_doc[doc_index].update(range(start, stop))
    return [len(positions) for positions in covered_by_doc]


def summarize_byte_results(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept_bytes))
        for r in rows
    )


def summarize_passage_results(rows) -> Counter:
    return Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            " ".join(brute_force.split_words(r.kept_text)),
        )
        for r in rows
    )


def test_lcp_array_matches_common_prefix_lengths_up_to_limit():
    for seed in range(300):
        rng = Random(seed)
        text, limit = generate_repetitive_texts(rng, 1, 90)[0][1].encode(), rng.randint(
            1, 20
        )
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data, limit)
        rotations = [
            (text * (limit + 1))[start : start + limit] for start in suffix_array
        ]
        assert rotations == sorted(rotations)
        expected = [
            0,
            *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
        ]
        assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_byte_and_passage_matchers_agree_with_brute_force(monkeypatch):
    monkeypatch.setattr(passage_dedup, "_WORDS_PER_AUTOMATON", 30)
    for seed in range(300):
        rng = Random(seed)
        docs, min_length = generate_repetitive_texts(rng, 6, 30, " "), rng.randint(
            1, 12
        )
        doc_ids, texts = zip(*docs)
        for matcher, reference in (
            (find_repeats, brute_force.repeated_bytes),
            (locate_passages, brute_force.repeated_passages),
        ):
            matches = matcher(
                pa.array(texts, pa.binary()), np.array(doc_ids), min_length
            )
            assert count_covered_units(matches, len(docs)) == [
                row[2] for row in reference(docs, min_length)
            ]


def test_rows_with_same_key_stay_in_one_shard():
    keys = sorted(Random(1).choices(range(40), k=300))
    table = pa.table({"key": keys, "data": [b"x"] * len(keys)})
    shards = list(
        arrays.split_batches_by_key(
            table.to_batches(7), "key", "data", 20 * arrays.ROW_OVERHEAD_BYTES
        )
    )
    assert [key for shard in shards for key in shard["key"].to_pylist()] == keys
    assert sum(len(shard["key"].unique()) for shard in shards) == len(set(keys))
    assert max(map(len, shards)) < 40


def test_removes_repeated_bytes_from_edge_case_documents(spark):
    docs = make_edge_case_documents()
    result = remove_repeated_bytes(
        with_conflicting_columns(make_documents_df(spark, docs), "spans")
    ).collect()
    assert summarize_byte_results(result) == Counter(
        brute_force.repeated_bytes(docs, 200)
    )
    assert_columns_preserved(result)


def test_removes_repeated_passages_from_edge_case_documents(spark):
    docs = make_edge_case_documents()
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, docs), "n_words")
    ).collect()
    assert summarize_passage_results(result) == Counter(
        brute_force.repeated_passages(docs, 13)
    )
    assert_columns_preserved(result)


def test_oversized_shards_are_repartitioned_without_missing_repeats(spark):
    char_docs = generate_repetitive_texts(Random(3), 150, 120)
    word_docs = generate_repetitive_texts(Random(4), 150, 120, " ")
    result = remove_repeated_bytes(
        make_documents_df(spark, char_docs), 16, shard_bytes=2500
    ).collect()
    assert summarize_byte_results(result) == Counter(
        brute_force.repeated_bytes(char_docs, 16)
    )
    result = remove_repeated_passages(
        make_documents_df(spark, word_docs), 15, shard_bytes=5000
    ).collect()
    assert summarize_passage_results(result) == Counter(
        brute_force.repeated_passages(word_docs, 15)
    )


def test_repeated_passage_is_removed_only_from_later_document(spark):
    docs = [(2, "x  a b\nc y\ta b"), (1, "a b c d")]
    result = remove_repeated_passages(make_documents_df(spark, docs), 3).select(
        "doc_id", "spans", "kept_text"
    )
    assert sorted(result.collect()) == [(1, [], "a b c d"), (2, [(1, 4)], "x   y\ta b")]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_rejects_zero_window_length(spark, remove):
    with pytest.raises(ValueError, match="positive"):
        remove(make_documents_df(spark, []), 0)
