"""Schemas for messages, envelopes and flattened events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

MESSAGE_SCHEMA = (
    "log_partition bigint, log_offset bigint, arrived_at timestamp, "
    "msg_key binary, msg_value binary"
)

# Flattened column name -> key in the envelope's context, as sent by trackers.
CONTEXT_KEYS = {
    "user_agent": "userAgent",
    "ipaddress": "ipaddress",
    "collector_time": "serverTimestamp",
    "visitor_id": "visitorId",
    "user_id": "userId",
    "referer": "referer",
}

# Flattened column name -> key in the event's properties, as sent by trackers.
PROPERTY_KEYS = {
    "page_name": "pageName",
    "site_sections": "siteSections",
    "core_product_view": "core:productView",
    "category": "category",
    "sub_category": "subCategory",
    "genre": "genre",
    "genre_id": "genreId",
    "products": "products",
}

# Flattened column name -> top-level field of the event struct.
EVENT_FIELDS = {"event_name": "name", "device_time": "timestamp"}

# The 16 columns of a flattened event, in order -> their JSON field names in the archive.
FLAT_EVENT_FIELDS = {
    "user_agent": "userAgent",
    "ipaddress": "ipaddress",
    "server_timestamp": "serverTimestamp",
    "visitor_id": "visitorId",
    "user_id": "userId",
    "referer": "referer",
    "host": "host",
    "genre_id_detail": "genreIdDetail",
    "page_name": "pageName",
    "site_sections": "siteSections",
    "core_product_view": "coreProductView",
    "category": "category",
    "sub_category": "subCategory",
    "genre": "genre",
    "genre_id": "genreId",
    "products": "products",
}

# Grouping keys for view counts.
GENRE_COLUMNS = ("genre_id", "genre")
GROUP = ("genre_id", "genre", "products")
GROUP_SCHEMA = "genre_id string, genre string, products string"


def build_string_struct(field_names: Iterable[str]) -> StructType:
    """Build a struct of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in field_names])


_STRING_MAP = MapType(StringType(), StringType())
_EVENT_SCHEMA = (
    build_string_struct(["name"])
    .add("properties", _STRING_MAP)
    .add("timestamp", StringType())
)

ENVELOPE_SCHEMA = (
    build_string_struct(["account"])
    .add("events", ArrayType(_EVENT_SCHEMA))
    .add("context", _STRING_MAP)
)


def prune_envelope_schema(columns: Iterable[str]) -> StructType:
    """Prune the envelope schema to the source fields of the given flattened columns.

    ``account`` is included only if requested. The result accepts the same messages as
    ``ENVELOPE_SCHEMA``, but lets the parser skip unused fields.
    """
    required_columns = set(columns)

    def build_pruned_struct(field_mapping: Mapping[str, str]) -> StructType:
        return build_string_struct(
            field
            for column, field in field_mapping.items()
            if column in required_columns
        )

    event_schema = build_pruned_struct(EVENT_FIELDS).add(
        "properties", build_pruned_struct(PROPERTY_KEYS)
    )
    return (
        build_pruned_struct({"account": "account"})
        .add("events", ArrayType(event_schema))
        .add("context", build_pruned_struct(CONTEXT_KEYS))
    )
