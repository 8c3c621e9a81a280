"""Test that decoding cheaply preserves JSON number literals in any event. Data is synthetic."""

from __future__ import annotations

import pytest

from footfall.operators.envelopes import decode
from tests.builders import make_df, message

# Maps the contents of a JSON events array to the expected decoded products.
EVENT_CASES = {
    "": [],
    'null,{},{"properties":null}': [None, None, None],
    'null,{"properties":{"products":"a"}},{"properties":{"products":1.50}}': [
        None,
        "a",
        "1.50",
    ],
    '{},{"properties":{"products":-1e999}}': [None, "-1e999"],
    '{"properties":{"products":1e3}},{"properties":{"products":1e3}}': ["1e3", "1e3"],
    '{"properties":{"products":-0}}': ["-0"],
    '{"name":"a.b","properties":{"products":"Infinity"}}': ["Infinity"],
}


@pytest.mark.parametrize("fields", [None, ["products", "event_name"]])
def test_decode_preserves_number_literals_in_any_event(spark, fields):
    payloads = [
        *[f'{{"events":[{entries}]}}'.encode() for entries in EVENT_CASES],
        b"{}",
        b"",
        None,
    ]
    messages_df = make_df(
        spark,
        "tracking_messages",
        [message(n, 0, payload) for n, payload in enumerate(payloads)],
    )
    decoded_df = decode(messages_df, fields).orderBy("log_offset")
    rows = decoded_df.selectExpr(
        "transform(events, event -> event.properties.products)"
    ).collect()
    assert [products for (products,) in rows] == [
        *EVENT_CASES.values(),
        None,
        None,
        None,
    ]


def test_event_search_runs_outside_generator_and_only_after_precheck(spark, capsys):
    decode(
        make_df(spark, "tracking_messages", [message(0, 0, b"{}")]).coalesce(1), []
    ).explain()
    plan = capsys.readouterr().out
    (exists_line,) = [line for line in plan.splitlines() if "exists(" in line]
    assert (
        "Generate" not in exists_line
        and "concat_ws(" in exists_line.partition("exists(")[0]
    )
    assert plan.count('{"items":[') == 1
