"""Test decoding against Python's JSON parser. The malformed payloads are intentional."""

from __future__ import annotations

import json
from random import Random

import pytest

from footfall.jobs.located_counts import quarantine_messages
from footfall.operators.envelopes import decode, message_key, extract_message_views
from footfall.sinks.quarantine import read_quarantine
from tests.builders import timestamp_at, make_payload, make_df, message, view
from tests.comparing import collect_multiset
from tests.odd_tables import MALFORMED_PAYLOADS

WELL_FORMED_PAYLOADS = [
    b"{}",
    b' \n{ "events" : null , "context" : null }\t\r\n',
    b'{"events":[null,{},{"properties":null},{"properties":{}}]}',
    b'{"unknown":{"events":5},"corrupt":"x","items":[],"seal":1}',
    b'{"Events":5,"CONTEXT":[]}',
    b'{"\\u0065vents":[],"account":"\xff"}',
    b'{"account":{"a":[1]},"events":[{"name":[],"timestamp":{}}],"context":{"visitorId":[]}}',
]
EXTRA_MALFORMED_PAYLOADS = [
    b"{},{}",
    b"{} x",
    b"{},",
    b"{}]}",
    b'{}],"seal":0}',
    b'{}],"x":[',
    b'{}],"x":[{"userId":"u"}',
    b'],"items":[{}',
    b'{}],"items":[{},{}',
    b'{},{}],"x":[{}',
    b"{},{}]}",
    b"{'account':'web'}",
    b'{"account":NaN}',
    b'{"account":01}',
    b'{"account":"a\nb"}',
    b'{"account":"\\x"}',
    b'{"account":"web",}',
    b"\xef\xbb\xbf{}",
    b'{"events":{}}',
    b'{"events":""}',
    b'{"events":[[]]}',
    b'{"events":[""]}',
    b'{"events":[{"properties":[]}]}',
    b'{"events":[{"properties":""}]}',
    b'{"context":[]}',
    b'{"context":false}',
]


def messages(spark, values):
    return make_df(
        spark, "tracking_messages", [message(n, n, v) for n, v in enumerate(values)]
    )


def is_well_formed(value: bytes) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        envelope = json.loads(
            value.decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return False
    return (
        isinstance(envelope, dict)
        and isinstance(envelope.get("context"), dict | None)
        and isinstance(envelope.get("events"), list | None)
        and all(
            event is None
            or (
                isinstance(event, dict)
                and isinstance(event.get("properties"), dict | None)
            )
            for event in envelope.get("events") or []
        )
    )


def make_corrupted_payload(rng: Random) -> bytes:
    value = bytearray(make_payload(view("p1"), None, visitorId="v1"))
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(value) + 1)
        fragment = rng.choice(
            [b"", b"null", b"{}", b"[]", b"1.5", b"\\u", b"\xc3", b"\0"]
        )
        fragment = rng.choice([fragment, bytes([rng.choice(b'{}[]",:\\ \n1')])])
        fragment = rng.choice(
            [fragment] * 5 + [b'],"x":[', b'],"items":[', b"]}", b",{}"]
        )
        start = rng.choice([start] * 6 + [0, len(value)])
        value[start : start + rng.choice([0, 1, 1, 4, 30])] = fragment
    return bytes(value)


@pytest.mark.parametrize(
    "fields", [None, [], ["visitor_id", "products", "event_name", "account"]]
)
def test_validation_is_independent_of_decoded_fields(spark, fields):
    rng = Random(1)
    fuzzed_payloads = [make_corrupted_payload(rng) for _ in range(4000)]
    values = [
        *WELL_FORMED_PAYLOADS,
        *MALFORMED_PAYLOADS,
        *EXTRA_MALFORMED_PAYLOADS,
        *fuzzed_payloads,
    ]
    valid_df = (
        decode(messages(spark, values), fields)
        .filter("well_formed")
        .select("log_offset")
    )
    assert {values[offset] for (offset,) in valid_df.collect()} == {
        *WELL_FORMED_PAYLOADS,
        *filter(is_well_formed, fuzzed_payloads),
    }


@pytest.mark.parametrize("fields", [None, ["products", "genre", "user_id"]])
def test_numbers_and_booleans_decode_to_raw_json_text(spark, fields):
    literals = [
        "1",
        "-7",
        "1.50",
        "1e3",
        "-2E-07",
        "1e999",
        "0.1234567890123456789",
        "9" * 30,
        "true",
    ]
    literals += ["-0", "0", "-0.0", "-0e1"]
    template = '{"events":[{"properties":{"genre":"\\": 1.0","products": @}}],"context":{"userId":@}}'
    decoded_df = decode(
        messages(
            spark, [template.replace("@", literal).encode() for literal in literals]
        ),
        fields,
    )
    values_df = decoded_df.orderBy("log_offset").selectExpr(
        "events[0].properties.products", "context.userId", "events[0].properties.genre"
    )
    assert [tuple(row) for row in values_df.collect()] == [
        (literal, literal, '": 1.0') for literal in literals
    ]


def test_product_view_requires_exact_flag_match(spark):
    flags = ["1", 1, "0", "true", True, " 1", "01", 1.0, "", None]
    events = [
        view(str(i), **{"core:productView": flag}) for i, flag in enumerate(flags)
    ]
    events.append({"properties": {"core:productview": "1", "products": "other case"}})
    views_df = extract_message_views(
        messages(spark, [make_payload(*events)]), "products"
    )
    assert sorted(product for (product,) in views_df.collect()) == ["0", "1"]


def test_extracts_views_with_escaped_flag_among_duplicate_and_malformed_messages(spark):
    flagged = make_payload({"properties": {"core:productView": 1, "products": "p"}})
    escaped = [
        flagged.replace(b"V", b"\\u0056"),
        flagged.replace(b"core:", b"core\\u003A"),
    ]
    non_views = [
        make_payload(),
        make_payload(referer="productView"),
        flagged[:-1],
        b"",
        None,
    ]
    views_df = extract_message_views(
        messages(spark, [flagged, flagged, *escaped, *non_views]), "products"
    )
    assert collect_multiset(views_df) == {("p",): 4}


def test_invalid_bytes_become_replacement_characters(spark):
    raw_df = make_df(
        spark,
        "tracking_messages",
        [(0, 0, timestamp_at(0), b"k\xff", b'{"account":"a\xe2\x82z"}')],
    )
    assert raw_df.select(message_key()).first().message_key == "k\ufffd"
    assert decode(raw_df).first().account == "a\ufffdz"


def test_quarantine_preserves_raw_bytes_and_arrival_time(spark, tmp_path):
    values = [*MALFORMED_PAYLOADS, bytes(range(256)) * 100]
    malformed_messages = [
        message(n, n + 0.000001, value) for n, value in enumerate(values)
    ]
    input_df = make_df(
        spark,
        "tracking_messages",
        [*malformed_messages, malformed_messages[0], message(99, 0, b"{}")],
    )
    for _ in range(2):
        quarantine_messages(input_df, str(tmp_path), "today")
    quarantined_df = read_quarantine(spark, str(tmp_path))
    assert collect_multiset(quarantined_df.drop("reason")) == collect_multiset(
        input_df.filter("log_offset < 99").drop("msg_key")
    )
    assert all(reason for (reason,) in quarantined_df.select("reason").collect())
