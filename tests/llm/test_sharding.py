"""Tests that shards are balanced, identical texts share a shard and slots are contiguous."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from footfall.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def get_shard_sizes(assigned_rows) -> list[int]:
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        assert row.size == len((row.text or "").encode()) + 16
        rows_by_shard[row.shard].append(row)
        shards_by_text[row.text or ""].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return sorted(sum(row.size for row in rows) for rows in rows_by_shard.values())


def test_differencing_balances_better_than_greedy_largest_first():
    def compute_loads(sizes, initial_loads):
        assignments = partition_by_differencing(sizes, initial_loads)
        return [
            load + sum(size for size, shard in zip(sizes, assignments) if shard == i)
            for i, load in enumerate(initial_loads)
        ]

    # Greedily assigning each item to the least-loaded shard would give 17 and 13.
    assert sorted(compute_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert compute_loads([3, 3, 2, 2], [0, 10, 0]) == [5, 10, 5]
    assert compute_loads([4, 4], [0]) == [8]


def test_assigns_and_writes_shards_for_edge_case_documents(spark, tmp_path):
    docs = make_edge_case_documents()
    assigned_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, docs), "shard", "size"), 40
    )
    result = assigned_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(docs)
    assert len(get_shard_sizes(result)) == len({text or "" for _, text in docs})
    assert_columns_preserved(result)

    write_shards(
        assigned_df.select("text", "size", "shard", "slot"), str(tmp_path / "shards")
    )
    assert get_shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == get_shard_sizes(result)


def test_balances_shards_across_many_blocks_with_skewed_groups(spark):
    rng = Random(1)
    texts = [f"{n} " + "x" * int(rng.lognormvariate(5, 1.2)) for n in range(4000)]
    texts += ["a third of the rows " * 30] * 2000 + ["half a shard " * 30] * 200
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    *balanced_sizes, largest_size = get_shard_sizes(
        assign_shards(docs_df, 8, block_groups=500).collect()
    )
    assert largest_size == 2000 * 616
    assert len(balanced_sizes) == 7 and balanced_sizes[-1] <= 1.002 * balanced_sizes[0]
