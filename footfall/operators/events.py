"""Flatten envelopes to one row per event."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.schemas import (
    CONTEXT_KEYS,
    EVENT_FIELDS,
    FLAT_EVENT_FIELDS,
    PROPERTY_KEYS,
)

# The value of core:productView that marks a product view, and the purchase funnel event names.
VIEW_FLAG = "1"
SEAT_MAP = "seatMapOpen"
ADD_TO_CART = "addToCart"
CHECKOUT = "checkout"
PURCHASE = "purchase"

# The sort key for events in the stored history.
EVENT_ORDER = ("arrived_at", "envelope_id", "event_index")

_PAYLOAD_FIELDS = [
    name for name in FLAT_EVENT_FIELDS if name in CONTEXT_KEYS or name in PROPERTY_KEYS
]


def context_field(name: str) -> Column:
    """Extract a flat column from the envelope's context; null if the map or key is missing."""
    return F.col("context")[CONTEXT_KEYS[name]].alias(name)


def event_field(event: Column, name: str) -> Column:
    """Extract a flat column from an event; null if the event, map or key is missing."""
    if name in EVENT_FIELDS:
        return event[EVENT_FIELDS[name]].alias(name)
    return event["properties"][PROPERTY_KEYS[name]].alias(name)


def is_view(event: Column) -> Column:
    """Check whether an event is a product view. The result is never null."""
    return event_field(event, "core_product_view").eqNullSafe(VIEW_FLAG)


def count_events(*names: str | None) -> Column:
    """Count an envelope's events that match one of ``names``, or all events if none are given."""
    event_names = F.col("events")["name"]
    if names:
        event_names = F.filter(
            event_names, lambda name: reduce(or_, map(name.eqNullSafe, names))
        )
    return _size(event_names)


def count_view_events() -> Column:
    """Count the product view events in an envelope."""
    flag_key = PROPERTY_KEYS["core_product_view"]
    return _size(
        F.filter(
            F.col("events")["properties"], lambda props: props[flag_key] == VIEW_FLAG
        )
    )


def _size(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")


def explode_events(
    envelopes: DataFrame, *fields: str, outer: bool = False
) -> DataFrame:
    """Explode the ``events`` array to one row per element, including null elements.

    Each field is a flat column of the context or the event, ``event_index``,
    ``is_view``, or a column of ``envelopes`` to repeat on each row. With ``outer``,
    an envelope without events produces one row with a null ``event_index``.
    """
    event = F.col("event")
    event_cols = {
        "event_index": F.col("event_index"),
        "is_view": is_view(event).alias("is_view"),
    }
    event_cols |= {
        name: event_field(event, name)
        for name in fields
        if name in PROPERTY_KEYS or name in EVENT_FIELDS
    }
    envelope_cols = [
        context_field(name) if name in CONTEXT_KEYS else name
        for name in fields
        if name not in event_cols
    ]
    # Explode only the struct fields in use, so that a Parquet scan can prune the others.
    struct_fields = [
        "properties",
        *[EVENT_FIELDS[name] for name in event_cols if name in EVENT_FIELDS],
    ]
    pruned_events = F.arrays_zip(
        *[F.col("events")[field].alias(field) for field in struct_fields]
    )
    explode_expr = (
        F.posexplode_outer(pruned_events) if outer else F.posexplode(pruned_events)
    )
    exploded = envelopes.select(
        *envelope_cols, explode_expr.alias("event_index", "event")
    )
    return exploded.select(*[event_cols.get(name, name) for name in fields])


def views(envelopes: DataFrame, *fields: str, outer: bool = False) -> DataFrame:
    """Return one row per product view. Accepts the same fields as ``explode_events``.

    With ``outer``, an envelope without views produces one row with ``is_view`` false
    and null event fields, and ``event_index`` counts views only.
    """
    if outer:
        only_views = envelopes.withColumn("events", F.filter("events", is_view))
        return explode_events(only_views, *fields, outer=True)
    flagged_events = explode_events(envelopes, *dict.fromkeys([*fields, "is_view"]))
    return flagged_events.filter("is_view").select(*fields)


def flatten_events(envelopes: DataFrame, *leading_fields: str) -> DataFrame:
    """Flatten each event to the 16-column flat event schema, preceded by ``leading_fields``.

    ``server_timestamp`` is the arrival time, since self-reported timestamps are
    unreliable. ``host`` and ``genre_id_detail`` are reserved in this format and
    always ""; ``footfall.functions.urls`` derives them on demand.
    """
    return _add_derived_columns(
        explode_events(envelopes, *leading_fields, "arrived_at", *_PAYLOAD_FIELDS),
        leading_fields,
    )


def flatten_views(
    envelopes: DataFrame, *leading_fields: str, outer: bool = False
) -> DataFrame:
    """Flatten only the product view events. See ``views`` for the meaning of ``outer``."""
    return _add_derived_columns(
        views(envelopes, *leading_fields, "arrived_at", *_PAYLOAD_FIELDS, outer=outer),
        leading_fields,
    )


def _add_derived_columns(df: DataFrame, leading_fields: Sequence[str]) -> DataFrame:
    derived_cols = {
        "server_timestamp": F.unix_millis("arrived_at"),
        "host": F.lit(""),
        "genre_id_detail": F.lit(""),
    }
    return df.withColumns(derived_cols).select(*leading_fields, *FLAT_EVENT_FIELDS)


def flat_event_json() -> Column:
    """Serialize a flat event in the archive line format: one JSON object with nulls omitted."""
    return F.to_json(
        F.struct(
            *[
                F.col(name).alias(json_key)
                for name, json_key in FLAT_EVENT_FIELDS.items()
            ]
        ),
        {"ignoreNullFields": "true"},
    )
