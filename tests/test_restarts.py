"""Test that streaming results are independent of batching, input order and restarts."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import local

import pytest

from footfall.plans import replay
from footfall.plans.catalog import get_all_queries
from footfall.sources.topic import ParquetMessageSource
from footfall.streaming.stream import Mode, Stream
from tests.builders import write_rows
from tests.comparing import REFERENCE_QUERIES, assert_matches_sql, collect_multiset
from tests.odd_tables import generate_edge_case_tables

STREAMING_QUERIES = {
    name: query for name, query in get_all_queries().items() if name.endswith("_stream")
}


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs, tmp_path_factory) -> dict[str, Future]:
    """Run the restart comparison for each selected streaming query, concurrently to save time."""
    thread_state, data_dir = local(), data_dirs["odd"]
    unsorted_messages = generate_edge_case_tables()["tracking_messages"]

    def compare(name: str, work_dir: Path) -> None:
        session = spark.newSession()
        source = ParquetMessageSource(str(work_dir / "topic"), files_per_batch=1)
        stream, thread_state.folder = Stream(
            session, source, str(work_dir / "checkpoint")
        ), str(work_dir)
        for mode, parts in ((Mode.CATCH_UP, (0, 1)), (Mode.FINAL, (2, 3))):
            for part in parts:
                write_rows(
                    work_dir / f"topic/{part}.parquet",
                    "tracking_messages",
                    unsorted_messages[part::4],
                )
            remove_last_commit(work_dir / "checkpoint")
            thread_state.stream = replace(stream, mode=mode)
            result = STREAMING_QUERIES[name](session, data_dir)
        if name in REFERENCE_QUERIES:
            assert_matches_sql(result, data_dir, REFERENCE_QUERIES[name])
        else:
            thread_state.folder = f"{work_dir}/at-once"
            thread_state.stream = Stream(
                session, source.unthrottled(), thread_state.folder, Mode.FINAL
            )
            assert collect_multiset(result) == collect_multiset(
                STREAMING_QUERIES[name](session, data_dir)
            )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(3) as pool:
        patch.setattr(replay, "new_folder", lambda *_: thread_state.folder)
        patch.setattr(replay, "Stream", lambda *_: thread_state.stream)
        return {
            name: pool.submit(compare, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_batches_with_crash_match_single_batch(outcomes, name):
    outcomes[name].result()
