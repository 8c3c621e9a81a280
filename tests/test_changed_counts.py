"""Test that changed counts stay on the executors during the location join. All messages are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from footfall.sinks.publish import ParquetSink
from footfall.sources.tables import Tables
from footfall.streaming.stream import Mode, Stream
from footfall.streaming.trailing_counts import publish_changed_counts
from tests.builders import make_payload, message, view, write_tables
from tests.comparing import collect_multiset


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BuildRight"), ("100", "SortMergeJoin")]
)
def test_broadcasts_small_lookup_but_never_changed_counts(
    spark, tmp_path, capsys, threshold, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    view_message = message(
        0, 0, make_payload(view("p"), view("q"), view("unlisted"), view(""), view(None))
    )
    lookup_lines = ["p,Hall", "p,Hall", "p,Arena", "q,", "q", ",Tent"]
    data_dir = write_tables(
        tmp_path,
        tracking_messages=[view_message, view_message, message(1, 0, None)],
        location_lines=list(enumerate(lookup_lines)),
    )
    tables = Tables(session, data_dir)
    sink = ParquetSink(f"{data_dir}/output")
    stream = Stream(session, tables.topic(), f"{data_dir}/checkpoint", Mode.FINAL)
    (query,) = publish_changed_counts(stream, tables.lookup(), sink)

    product_locations = [("p", "Hall"), ("p", "Arena"), ("", "Tent")]
    published_df = sink.read(session, "products string, location string, cnt bigint")
    assert collect_multiset(published_df) == Counter(
        (*pair, cnt) for pair in product_locations for cnt in (2, 0)
    )
    query.explain()
    assert join in capsys.readouterr().out
