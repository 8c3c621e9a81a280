"""Test idempotent writes, versioned tables and the shared scratch directory."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from footfall.operators.counts import sum_counts
from footfall.session import default_settings, get_shuffle_partitions
from footfall.storage import files
from footfall.storage.deltas import DeltaTable
from footfall.storage.scratch import materialize, get_checkpoint_dir, temporary_tables
from footfall.storage.versioned import VersionedTable
from tests.comparing import collect_multiset


def test_write_batch_is_idempotent_and_atomic(spark, tmp_path):
    root = str(tmp_path)
    failing_df = spark.range(10).selectExpr(
        "if(id = 9, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException):
        files.write_batch(failing_df, root, "a")
    assert files.read_batches(spark, root, "id bigint").isEmpty()

    files.write_batch(spark.range(2), root, "a")
    files.write_batch(spark.range(5), root, "a")
    files.write_batch(spark.range(1), root, "b")
    assert collect_multiset(files.read_batches(spark, root, "id bigint")) == Counter(
        {(0,): 2, (1,): 1}
    )


def test_replace_overwrites_only_affected_day_partitions(spark, tmp_path):
    schema = "day string, value int"
    table = VersionedTable(spark, str(tmp_path), schema, "day")
    table.replace(spark.createDataFrame([("01", 1), ("02", 2), ("03", 3)], schema))
    snapshot_df = table.read()
    table.replace(spark.createDataFrame([("02", 20)], schema), days=["03"])

    assert sorted(table.read().collect()) == [("01", 1), ("02", 20)]
    assert table.read(["02", "04"]).collect() == [("02", 20)]
    assert snapshot_df.count() == 3


def test_batches_write_only_deltas_and_restarts_leave_no_duplicates(spark, tmp_path):
    def write_batches(batch_ids: range) -> DeltaTable:
        merge_fn = partial(sum_counts, counters=["cnt"])
        table = DeltaTable(
            spark, str(tmp_path), "id bigint, cnt bigint", merge_fn, fan_in=3
        )
        for batch_id in batch_ids:
            changes_df = spark.range(0, 1 if batch_id else 1000, 1, 1).selectExpr(
                "id", "1L AS cnt"
            )
            table.add(changes_df, files.format_batch_name("job", batch_id))
        return table

    def count_stored_rows() -> int:
        return spark.read.parquet(str(tmp_path)).count()

    write_batches(range(13))
    count_before_restart = count_stored_rows()
    table = write_batches(range(12, 15))
    assert count_stored_rows() == count_before_restart + 2 < 1010
    assert table.read().filter("cnt <> 1").collect() == [(0, 15)]
    assert len(table.read().inputFiles()) == 5


def test_replace_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="named"):
        VersionedTable(spark, str(tmp_path), "id bigint").replace(
            spark.range(1), "../other"
        )


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with temporary_tables(session) as create_temp_table:
        materialized_df = materialize(create_temp_table(session.range(3)), "kept")
    assert materialized_df.count() == 3
    assert [name.split("-")[1] for name in os.listdir(tmp_path)] == ["kept"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_do_not_override_session_and_are_reverted_on_exit(spark):
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with default_settings(spark, {"spark.sql.shuffle.partitions": "3", unset_key: "7"}):
        assert (get_shuffle_partitions(spark), spark.conf.get(unset_key)) == (8, "7")
    assert spark.conf.get(unset_key, None) is None
