"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import near_dedup
from footfall.llm.hyperminhash import LshBands, SimilarityConfig, ShingleSets
from footfall.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def to_component_multiset(rows) -> Counter:
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return Counter((row.doc_id, row.n_shingles, row.component_id) for row in rows)


def make_numbered_words(start: int, stop: int, prefix: object = "w") -> str:
    return " ".join(f"{prefix}-{n}" for n in range(start, stop))


def test_edge_case_documents_and_threshold_pairs_match_brute_force(spark):
    docs = make_edge_case_documents() + [
        (30, make_numbered_words(0, 103)),
        (31, make_numbered_words(0, 83)),
        (32, make_numbered_words(0, 103, "v")),
        (33, make_numbered_words(0, 82, "v")),
    ]
    result = group_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, docs), "kept"),
        SimilarityConfig(4),
    ).collect()
    assert to_component_multiset(result) == Counter(
        brute_force.find_near_duplicates(docs, 4)
    )
    assert {(31, 80, 30), (33, 79, 33), (5, 1, 4)} <= set(to_component_multiset(result))
    assert_columns_preserved(result)


def test_groups_spanning_many_tiles_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_PARTNERS_WORTH_A_PASS", 2)
    rng = Random(2)
    original = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    near_duplicates = [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 3, 4]))
        for _ in range(200)
    ]
    # The first text shares LSH bands with the group, but is too dissimilar to be a useful pivot.
    texts = [
        apply_random_edits(rng, original, 5),
        *rng.sample(near_duplicates + edit_chain, len(near_duplicates + edit_chain)),
    ]
    docs = list(enumerate(texts))
    result = group_near_duplicates(
        make_documents_df(spark, docs), block_bytes=10_000
    ).collect()
    assert to_component_multiset(result) == Counter(
        brute_force.find_near_duplicates(docs, 5)
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(Random(1), 100)
    docs_df = make_documents_df(
        spark,
        [(3, text), (2, f"{text} more"), (2, f"{text} more"), (4, None), (5, None)],
    )
    docs_df = with_conflicting_columns(docs_df, "kept")
    assert sorted(drop_near_duplicates(docs_df).collect()) == sorted(
        docs_df.filter("doc_id <> 3").distinct().collect()
    )


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_threshold_pairs_share_an_lsh_band_and_have_unbiased_estimates(size):
    config, num_pairs = SimilarityConfig(1), 200
    texts = [
        make_numbered_words(0, stop, pair)
        for pair in range(num_pairs)
        for stop in (size, size * 4 // 5)
    ]
    shingle_sets = ShingleSets(pa.array(texts, pa.binary()), config)
    bands = LshBands(config).of(shingle_sets.registers)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert not (bands[2::2] == bands[0]).any()
    estimates = [
        shingle_sets.estimates(2 * pair, np.array([2 * pair + 1]))[0]
        for pair in range(num_pairs)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_estimates_correct_for_random_register_collisions():
    texts = pa.array(
        [make_numbered_words(0, 3000, doc_id) for doc_id in range(120)], pa.binary()
    )
    shingle_sets = ShingleSets(texts, SimilarityConfig(1))
    raw = [
        shingle_sets.registers[:i] == shingle_sets.registers[i]
        for i in range(1, len(texts))
    ]
    corrected = [
        shingle_sets.estimates(i, np.arange(i))[0] for i in range(1, len(texts))
    ]
    assert abs(np.concatenate(corrected).mean()) < np.concatenate(raw).mean() / 5
