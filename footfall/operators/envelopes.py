"""Decode raw messages into envelopes and flag the invalid ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.events import count_events, views
from footfall.operators.strict_json import parse_json_object, with_parsed_json
from footfall.schemas import ENVELOPE_SCHEMA, prune_envelope_schema


def message_key() -> Column:
    """Return the message key as a UTF-8 string, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("msg_key").cast("string")).alias("message_key")


def value_size_bytes() -> Column:
    """Return the size of the message value in bytes."""
    return F.length("msg_value").cast("bigint").alias("value_bytes")


def may_contain_word(word: str) -> Column:
    """Check whether a raw message may contain ``word`` (ASCII letters), without parsing it.

    JSON encodes a letter either literally or as a Unicode escape, so a value with neither the
    literal word nor the prefix of such an escape cannot contain it.
    """
    text = F.col("msg_value").cast("string")
    return text.contains(word) | (text.contains(r"\u00") & text.rlike(r"\\u00[4-7]"))


def decode(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Decode a batch or streaming DataFrame of messages without dropping any rows.

    The key and value are replaced by ``well_formed``, the envelope's ``account``,
    ``events`` and ``context`` (null if malformed) and ``rejected_value`` (the
    original bytes if malformed). With ``fields``, only the view flag and what
    ``footfall.schemas.prune_envelope_schema`` keeps for those fields are decoded.
    """
    schema = (
        ENVELOPE_SCHEMA
        if fields is None
        else prune_envelope_schema([*fields, "core_product_view"])
    )
    well_formed = F.col("envelope").isNotNull()
    return with_parsed_json(messages, "envelope", F.col("msg_value"), schema).select(
        *[name for name in messages.columns if name not in ("msg_key", "msg_value")],
        well_formed.alias("well_formed"),
        "envelope.*",
        F.when(~well_formed, F.col("msg_value")).alias("rejected_value"),
    )


def extract_message_views(messages: DataFrame, *fields: str) -> DataFrame:
    """Extract product views from raw messages, decoding only what ``fields`` requires."""
    # Pre-filter: a message without the core:productView flag has no views, well-formed or not.
    return views(
        decode(messages.filter(may_contain_word("productView")), fields), *fields
    )


def rejection_reason() -> Column:
    """Return the reason a malformed message was rejected by ``decode``."""
    value = F.col("rejected_value")
    return (
        F.when(value.isNull(), "no value")
        .when(F.length(value) == 0, "empty value")
        .when(
            parse_json_object(value, StructType()).isNull(),
            "not exactly one JSON object",
        )
        .otherwise("events, context or properties of the wrong type")
    )


def with_sorted_map_entries(envelopes: DataFrame) -> DataFrame:
    """Replace maps with key-sorted arrays of entries, so that envelopes can be compared."""

    def to_sorted_entries(mapping: Column) -> Column:
        return F.sort_array(F.map_entries(mapping))

    return envelopes.withColumns(
        {
            "events": F.transform(
                "events",
                lambda event: event.withField(
                    "properties", to_sorted_entries(event["properties"])
                ),
            ),
            "context": to_sorted_entries(F.col("context")),
        }
    )


def find_missing_required_fields(envelopes: DataFrame) -> DataFrame:
    """Find stored envelopes with a null ``account``, null ``events`` or unnamed events."""
    return envelopes.select(
        "envelope_id",
        F.col("account").isNull().alias("no_account"),
        F.col("events").isNull().alias("no_events"),
        count_events(None).alias("unnamed_events"),
    ).filter("no_account OR no_events OR unnamed_events > 0")
