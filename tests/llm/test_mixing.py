"""Tests that source mixing meets its targets exactly, assigns each block once and shards randomly."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from footfall.llm import mixing
from footfall.llm.mixing import (
    MixConfig,
    weights_by_name,
    cyclic_weights,
    mix_sources,
    compute_source_targets,
    split_quotas,
)
from footfall.session import default_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def test_small_source_shortfall_is_redistributed_by_weight():
    assert compute_source_targets([100, 100, 200], [5, 2, 1], 400, 3) == [250, 100, 50]
    assert compute_source_targets([10, 60, 330, 0], [5, 2, 1, 5], 400, 3) == [
        30,
        180,
        190,
        0,
    ]
    assert compute_source_targets([10, 990], [1, 0], 1000, 3) == [30, 0]


def test_split_quotas_preserves_totals_and_matches_hypergeometric_distribution():
    quotas = np.array([60, 30, 0, 10])

    def split(num_shards: int, seed: int) -> np.ndarray:
        return np.array(
            [
                allocation.blocks
                for allocation in split_quotas(
                    quotas, num_shards, seed, range(num_shards)
                )
            ]
        )

    splits = np.array([split(5, seed) for seed in range(4000)])
    assert (splits.sum(axis=1) == quotas).all() and (splits.sum(axis=2) == 20).all()
    assert splits[:, :, 0].mean(axis=0) == pytest.approx([12] * 5, rel=0.02)
    assert splits[:, :, 0].var(axis=0) == pytest.approx(
        [20 * 0.6 * 0.4 * 80 / 99] * 5, rel=0.1
    )
    assert set(split(7, 1).sum(axis=1)) == {14, 15}


def test_independently_split_shard_ranges_assign_each_block_once():
    quotas, num_shards = np.arange(3000) % 50, 1000
    assigned = np.zeros_like(quotas)
    for start in range(0, num_shards, 37):
        for offset, allocation in enumerate(
            split_quotas(quotas, num_shards, -5, range(start, start + 37))
        ):
            assert (
                allocation.shard == start + offset
                and (allocation.first == assigned).all()
            )
            assigned += allocation.blocks
    assert (assigned == quotas).all()


def test_mix_of_many_sources_and_shards_is_unchanged_without_broadcast(
    spark, monkeypatch
):
    docs_df = make_documents_df(
        spark, [(n, "a b c", None, f"s{n % 1500:04}") for n in range(6000)]
    )
    config = MixConfig(cyclic_weights(3, 1), shards=1500, block_words=3)
    result = mix_sources(docs_df, config, keep_unused=True).collect()
    assert Counter(row.shard for row in result) == dict.fromkeys(range(1500), 4) | {
        None: 1500
    }

    monkeypatch.setattr(mixing, "_MOST_RANGES_TO_BROADCAST", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert set(mix_sources(docs_df, config, keep_unused=True).collect()) == set(
            result
        )


def test_edge_case_documents_meet_word_targets_exactly(spark):
    sources = ["b", None, "", "Z", "\U0001f3ab", "～"]
    docs = [
        (*doc, None, sources[n % 6]) for n, doc in enumerate(make_edge_case_documents())
    ]
    docs.append((99, None, None, "silent"))
    config = MixConfig(
        cyclic_weights(5, 2, 1), whole_documents=False, shards=3, block_words=64
    )
    conflicting_df = with_conflicting_columns(
        make_documents_df(spark, docs), "size", "shard"
    )
    result = mix_sources(conflicting_df, config, keep_unused=True).collect()

    source_sizes = Counter()
    sampled_words = Counter()
    epochs_by_doc = defaultdict(list)
    for _, text, _, source in docs:
        source_sizes[source] += len(brute_force.split_words(text))
    source_order = ["", "Z", "b", "silent", "～", "\U0001f3ab", None]
    targets = compute_source_targets(
        [source_sizes[s] for s in source_order],
        [5, 2, 1, 5, 2, 1, 5],
        source_sizes.total(),
        3,
    )
    for row in result:
        assert row.source_size == source_sizes[row.source]
        assert row.target == float(targets[source_order.index(row.source)])
        assert row.taken == (
            0 if row.shard is None else len(brute_force.split_words(row.text))
        )
        sampled_words[row.source] += row.taken
        epochs_by_doc[row.source, row.serial].append(row.epoch)
    assert [sampled_words[source] for source in source_order] == [
        round(target) for target in targets
    ]
    assert len(epochs_by_doc) == len(docs)
    assert all(
        epochs == [None] or sorted(epochs) == [0, 1, 2][: len(epochs)]
        for epochs in epochs_by_doc.values()
    )
    assert_columns_preserved(result)


def test_whole_document_mix_is_balanced_and_independent_of_partitioning(spark):
    rng = Random(2)
    sources = rng.choices(["web", "books", "ads"], [4, 1, 1], k=3000)
    docs = [
        (n, generate_text(rng, rng.randint(5, 35)), None, name)
        for n, name in enumerate(sources)
    ]
    config = MixConfig(
        weights_by_name({"web": 1, "books": 1}), share=0.5, shards=4, block_words=50
    )
    result = mix_sources(make_documents_df(spark, docs), config).collect()

    assert {tuple(row[:4]) for row in result} <= set(docs)
    assert {row.source for row in result} == {"web", "books"}
    for source in ("web", "books"):
        word_count = sum(row.taken for row in result if row.source == source)
        assert word_count == pytest.approx(result[0].target, abs=18)
    for shard in range(4):
        shard_rows = [row for row in result if row.shard == shard]
        assert sorted(row.position for row in shard_rows) == list(
            range(len(shard_rows))
        )
        assert sum(row.taken for row in shard_rows) == pytest.approx(
            result[0].target / 2, rel=0.1
        )
        assert np.mean([row.source == "web" for row in shard_rows]) == pytest.approx(
            0.5, abs=0.12
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert set(
        mix_sources(make_documents_df(other_session, docs[::-1]), config).collect()
    ) == set(result)
    assert set(
        mix_sources(make_documents_df(spark, docs), replace(config, seed=1)).collect()
    ) != set(result)
