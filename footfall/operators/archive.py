"""Parse and audit archive lines, which may be duplicated, truncated or concatenated.

A line is well-formed (``whole``) if it is exactly one JSON object. Lines with identical
text are duplicates of one view, which is attributed to the earliest day it appears on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from footfall.functions.text import digest, non_empty
from footfall.operators.counts import count_views
from footfall.operators.events import VIEW_FLAG
from footfall.operators.skew import HOT_KEY_ROW_THRESHOLD, salted_join
from footfall.operators.strict_json import with_parsed_json
from footfall.operators.trailing import (
    TRAILING_HOUR,
    TrailingWindow,
    compute_trailing_counts,
)
from footfall.schemas import FLAT_EVENT_FIELDS, GROUP
from footfall.storage.scratch import materialize, temporary_tables


def parse_lines(
    lines: DataFrame, fields: Iterable[str] = FLAT_EVENT_FIELDS
) -> DataFrame:
    """Add the ``whole`` flag and the requested flat columns, which are null for malformed lines."""
    field_exprs = {name: F.col("view")[FLAT_EVENT_FIELDS[name]] for name in fields}
    field_types = dict.fromkeys(field_exprs, StringType())
    if "server_timestamp" in field_exprs:
        # A variant accepts any value, so a wrongly typed timestamp does not make the line malformed.
        field_types["server_timestamp"] = VariantType()
        timestamp = field_exprs["server_timestamp"]
        is_integer = F.schema_of_variant(timestamp) == "BIGINT"
        field_exprs["server_timestamp"] = F.when(
            is_integer, timestamp.try_cast("bigint")
        )
    schema = StructType(
        [
            StructField(FLAT_EVENT_FIELDS[name], dtype)
            for name, dtype in field_types.items()
        ]
    )
    parsed = with_parsed_json(lines, "view", F.col("line"), schema)
    return parsed.withColumns({"whole": F.col("view").isNotNull(), **field_exprs}).drop(
        "view"
    )


def count_daily_views(lines: DataFrame) -> DataFrame:
    """Count deduplicated views per ``file_day`` and group."""
    unique_views = (
        parse_lines(lines, ["core_product_view", *GROUP])
        .filter(F.col("core_product_view") == VIEW_FLAG)
        .groupBy(digest("line"), *GROUP)
        .agg(F.min("file_day").alias("file_day"))
    )
    return count_views(unique_views, "file_day", *GROUP)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its minimum ``line_id`` and ``file_day`` and its count, ``copies``."""
    return lines.groupBy("line").agg(
        F.min("line_id").alias("line_id"),
        F.min("file_day").alias("file_day"),
        F.count("*").alias("copies"),
    )


def summarize_daily_integrity(lines: DataFrame) -> DataFrame:
    """Count each day's empty, malformed, duplicate and first-seen lines."""
    line_counts = (
        parse_lines(lines, [])
        .groupBy(
            "file_day",
            "whole",
            (F.col("line") == "").alias("empty"),
            F.when(F.col("whole"), digest("line")).alias("digest"),
        )
        .agg(F.count("*").alias("copies"), F.min("line_id").alias("line_id"))
    )
    is_first = F.col("line_id") == F.min("line_id").over(Window.partitionBy("digest"))

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    is_well_formed = F.col("whole")
    is_empty = F.col("empty")
    first_seen_count = F.count_if(is_well_formed & F.col("is_first"))
    return (
        line_counts.withColumn("is_first", is_first)
        .groupBy("file_day")
        .agg(
            F.sum("copies").alias("lines"),
            count_lines_if(is_empty).alias("empty_lines"),
            count_lines_if(~is_well_formed & ~is_empty).alias("broken_lines"),
            (count_lines_if(is_well_formed) - first_seen_count).alias("repeated_lines"),
            first_seen_count.alias("first_lines"),
        )
    )


def reconcile_windows(
    lines: DataFrame, published: DataFrame, window: TrailingWindow = TRAILING_HOUR
) -> DataFrame:
    """Compare ``archived`` views with ``published`` messages and their summed counts, per window."""
    arrivals = parse_lines(lines, ["server_timestamp"]).select(
        F.timestamp_millis("server_timestamp").alias("arrived_at")
    )
    archived_counts = compute_trailing_counts(arrivals, [], window).withColumnRenamed(
        "cnt", "archived"
    )
    published_counts = published.groupBy("window_end").agg(
        F.count("*").alias("published"), F.sum("cnt").alias("published_views")
    )
    return archived_counts.join(published_counts, "window_end", "full").fillna(0)


def drop_user_lines(lines: DataFrame, erasure_requests: DataFrame) -> DataFrame:
    """Return the lines that remain after erasing the users in ``erasure_requests.user_id``.

    A line is dropped if it belongs to one of those users, if it is a logged-out view from a
    device they have used, or if it is malformed and so cannot be checked. The first pass
    reduces the archive to its distinct (user, device) pairs. The second joins every line on
    a single key, its user or else its device, and salts hot keys across many tasks.
    """
    parsed = parse_lines(lines, ["user_id", "visitor_id"]).filter("whole")
    user_key = F.concat(F.lit("user "), "user_id")
    device_key = F.concat(F.lit("device "), "visitor_id")
    owner_key = (
        F.when(non_empty("user_id"), user_key)
        .when(non_empty("visitor_id"), device_key)
        .otherwise("")
    )
    with temporary_tables(lines.sparkSession) as to_temp_table:
        user_devices = to_temp_table(count_views(parsed, "user_id", "visitor_id"))
        pairs_to_erase = user_devices.filter(non_empty("user_id")).join(
            erasure_requests, "user_id", "semi"
        )
        keys_to_erase = pairs_to_erase.select(
            F.explode(F.array(user_key, F.when(non_empty("visitor_id"), device_key))),
            F.lit(0),
            F.lit(True),
        )
        erased_or_hot_keys = materialize(
            user_devices.select(
                owner_key.alias("owner"), "cnt", F.lit(False).alias("erased")
            )
            .union(keys_to_erase)
            .groupBy("owner")
            .agg(F.sum("cnt").alias("lines"), F.some("erased").alias("erased"))
            .filter(F.col("erased") | (F.col("lines") > HOT_KEY_ROW_THRESHOLD)),
            "owners",
        )
    flagged_lines = salted_join(
        parsed.withColumn("owner", owner_key),
        erased_or_hot_keys,
        ["owner"],
        "lines",
        lines.columns,
        "left",
    )
    return flagged_lines.filter("erased IS NOT TRUE").select(lines.columns)
