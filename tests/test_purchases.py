"""Test that purchases are matched to views with one full decode and one join. Data is synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from footfall.operators.envelopes import may_contain_word
from footfall.sinks.publish import ParquetSink
from footfall.sources.topic import ParquetMessageSource
from footfall.streaming.stream import Mode, Stream
from footfall.streaming.visitors import publish_views_before_purchases
from tests.builders import make_payload, make_event, make_df, message, view, write_rows
from tests.comparing import collect_multiset

VIEW_PAYLOAD = make_payload(view("p"), visitorId="v")
PURCHASE_PAYLOAD = make_payload(make_event("purchase", "p"), visitorId="v")
ESCAPED_PURCHASE_PAYLOAD = PURCHASE_PAYLOAD.replace(b"purchase", b"pur\\u0063hase")
JOIN_STATE_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"


class PurchaseJobHarness:
    """Runs the purchase job in an isolated Spark session with two shuffle partitions."""

    def __init__(self, spark, root) -> None:
        self.spark, self.root = spark.newSession(), root
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.output = ParquetSink(str(root / "output"))

    def run(self, mode: Mode, *messages: tuple):
        write_rows(
            self.root / f"topic/{mode.value}.parquet",
            "tracking_messages",
            list(messages),
        )
        source = ParquetMessageSource(str(self.root / "topic"))
        stream = Stream(self.spark, source, str(self.root / "checkpoint"), mode)
        (query,) = publish_views_before_purchases(stream, self.output)
        return query

    def published(self) -> Counter:
        return collect_multiset(
            self.output.read(self.spark, "log_offset bigint, views bigint")
        )


@pytest.fixture
def job(spark, tmp_path) -> PurchaseJobHarness:
    return PurchaseJobHarness(spark, tmp_path)


def get_join_state_operators(query) -> list:
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    return [
        operator
        for operator in operators
        if operator.operatorName == "symmetricHashJoin"
    ]


def test_may_contain_word_matches_escaped_word_but_not_unrelated_escapes(spark):
    payloads = [
        PURCHASE_PAYLOAD,
        ESCAPED_PURCHASE_PAYLOAD,
        b"\xff" + ESCAPED_PURCHASE_PAYLOAD,
        VIEW_PAYLOAD,
        make_payload(view("café")),
        b"",
        None,
    ]
    messages_df = make_df(
        spark,
        "tracking_messages",
        [message(n, 0, payload) for n, payload in enumerate(payloads)],
    )
    matched_df = messages_df.filter(may_contain_word("purchase")).select("log_offset")
    assert collect_multiset(matched_df) == Counter([(0,), (1,), (2,)])


def test_join_runs_once_per_batch_with_one_state_store_per_partition(job):
    query = job.run(
        Mode.FINAL, message(0, 0, VIEW_PAYLOAD), message(1, 600, PURCHASE_PAYLOAD)
    )
    assert job.published() == Counter([(1, 1)])
    assert {
        operator.numStateStoreInstances for operator in get_join_state_operators(query)
    } == {2}


def test_nearly_empty_state_stores_do_not_preallocate_disk(job):
    spark_package = job.spark._jvm.org.apache.spark
    local_dir = Path(
        spark_package.util.Utils.getLocalDir(spark_package.SparkEnv.get().conf())
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    job.run(Mode.CATCH_UP, message(0, 0, PURCHASE_PAYLOAD))
    new_stores = set(local_dir.glob("StateStoreId*")) - existing_stores
    sizes = [
        file.stat().st_blocks * 512
        for store in new_stores
        for file in store.rglob("MANIFEST*")
    ]
    assert new_stores and sum(sizes) < 1_000_000


def test_join_prefilters_one_side_and_resumes_from_older_state_format(job, capsys):
    job.spark.conf.set(JOIN_STATE_FORMAT_KEY, "2")
    job.run(Mode.CATCH_UP, message(0, 0, VIEW_PAYLOAD)).explain()
    plans_above_scans = capsys.readouterr().out.split("FileScan parquet")[:-1]
    plans_before_decode = [
        fragment.rpartition("from_json")[2] for fragment in plans_above_scans
    ]
    assert ["purchase" in fragment for fragment in plans_before_decode] == [True, False]

    job.spark.conf.unset(JOIN_STATE_FORMAT_KEY)
    job.run(Mode.FINAL, message(1, 600, PURCHASE_PAYLOAD))
    assert job.published() == Counter([(1, 1)])


@pytest.mark.parametrize("store", ["RocksDB", "HDFSBacked"])
def test_handles_escaped_duplicate_empty_and_malformed_purchases(job, store):
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider"
    )
    job.spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    payloads = [
        VIEW_PAYLOAD,
        ESCAPED_PURCHASE_PAYLOAD,
        make_payload(None, {**view("p"), "name": "purchase"}, visitorId="v"),
        make_payload(make_event("purchase", "p"), visitorId="w"),
        make_payload(make_event("purchase", "p"), visitorId=None),
        make_payload(
            make_event("purchase", None), make_event("purchase", ""), visitorId="v"
        ),
        make_payload(make_event(None, "p", pageName="purchase"), visitorId="v"),
        # Intentionally truncated JSON.
        PURCHASE_PAYLOAD[:-1],
        b"",
        None,
    ]
    job.run(
        Mode.FINAL,
        *[message(n, 40 * n, payload) for n, payload in enumerate(payloads)] * 2,
    )
    assert job.published() == Counter([(1, 1), (2, 2), (3, 0)])
