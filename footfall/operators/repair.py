"""Recover views from messages that are valid JSON but do not match the envelope schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.events import VIEW_FLAG
from footfall.operators.strict_json import parse_json_value
from footfall.schemas import CONTEXT_KEYS, GROUP, PROPERTY_KEYS

_MESSAGE_METADATA_COLUMNS = ("log_partition", "log_offset", "arrived_at")


def with_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``envelopes``: the message's JSON array, or its JSON object wrapped in an array.

    The column is null for any other value, which cannot be repaired.
    """
    parsed = messages.withColumn(
        "value", F.explode(F.array(parse_json_value(F.col("msg_value"))))
    )
    return parsed.withColumn("envelopes", _as_variant_array(F.col("value"))).drop(
        "value"
    )


def recover_views(messages: DataFrame) -> DataFrame:
    """Extract the views from each message's ``envelopes``, with envelope and event indexes.

    An object in place of the events array is treated as a single event. A number or boolean
    in a string field is read as its JSON text, and any other type mismatch becomes null.
    """
    envelope = F.col("envelope")
    event = F.col("event")
    events = _as_variant_array(F.try_variant_get(envelope, "$.events", "variant"))
    return (
        messages.select(
            *_MESSAGE_METADATA_COLUMNS,
            F.posexplode("envelopes").alias("envelope_index", "envelope"),
        )
        .select(
            *_MESSAGE_METADATA_COLUMNS,
            "envelope_index",
            _text(envelope, "context", CONTEXT_KEYS["visitor_id"]).alias("visitor_id"),
            F.posexplode(events).alias("event_index", "event"),
        )
        .filter(
            _text(event, "properties", PROPERTY_KEYS["core_product_view"]) == VIEW_FLAG
        )
        .select(
            "log_partition",
            "log_offset",
            "envelope_index",
            "event_index",
            "arrived_at",
            "visitor_id",
            *[
                _text(event, "properties", PROPERTY_KEYS[name]).alias(name)
                for name in GROUP
            ],
        )
    )


def _as_variant_array(value: Column) -> Column:
    is_object = value.try_cast("map<string, variant>").isNotNull()
    return F.when(is_object, F.array(value)).otherwise(value.try_cast("array<variant>"))


def _text(parent: Column, field: str, key: str) -> Column:
    value = F.try_variant_get(parent, f"$.{field}['{key}']", "variant")
    return F.when(F.isnull(_as_variant_array(value)), value.cast("string"))
