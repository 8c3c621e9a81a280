"""Incrementally maintained tables. Merges are idempotent: each named load is applied once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import empty_to_null, non_empty
from footfall.functions.time import utc_date
from footfall.operators.audiences import compute_daily_reach
from footfall.operators.counts import count_views, sum_counts
from footfall.operators.events import context_field, count_view_events, views
from footfall.operators.locations import deduplicate_lookup
from footfall.schemas import GROUP, GROUP_SCHEMA
from footfall.storage.versioned import VersionedTable


def daily_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of view counts per UTC day and group."""
    return VersionedTable(
        spark, path, f"view_date date, {GROUP_SCHEMA}, cnt bigint", "view_date"
    )


def merge_daily_counts(envelopes: DataFrame, path: str, load: str) -> None:
    """Merge a load's views into the daily counts by arrival date, however late the load is."""
    view_date = utc_date("arrived_at").alias("view_date")
    counts_df = count_views(views(envelopes, "arrived_at", *GROUP), view_date, *GROUP)
    table = daily_counts_table(envelopes.sparkSession, path)
    table.merge(
        load,
        counts_df,
        lambda current_df, new_df: sum_counts(current_df.unionByName(new_df), ["cnt"]),
    )


def daily_reach_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of view counts and visitor HyperLogLog sketches per day and genre."""
    schema = "view_date date, genre_id string, views bigint, sketch binary"
    return VersionedTable(spark, path, schema, "view_date")


def merge_daily_reach(envelopes: DataFrame, path: str, load: str) -> None:
    """Merge a load's view counts and visitor sketches into the daily reach table."""

    def combine(current_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            current_df.unionByName(new_df)
            .groupBy("view_date", "genre_id")
            .agg(
                F.sum("views").alias("views"), F.hll_union_agg("sketch").alias("sketch")
            )
        )

    daily_reach_table(envelopes.sparkSession, path).merge(
        load, compute_daily_reach(envelopes), combine
    )


def profiles_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the visitor profile table. ``user_id`` is the latest login, seen at ``user_seen_at``."""
    schema = (
        "visitor_id string, first_seen timestamp, last_seen timestamp, envelopes bigint, "
        "views bigint, user_id string, user_seen_at timestamp"
    )
    return VersionedTable(spark, path, schema)


def merge_profiles(envelopes: DataFrame, path: str, load: str) -> None:
    """Upsert visitor profiles. Loads may overlap in time and arrive in any order."""
    updates_df = envelopes.select(
        context_field("visitor_id"),
        F.col("arrived_at").alias("first_seen"),
        F.col("arrived_at").alias("last_seen"),
        F.lit(1).alias("envelopes"),
        count_view_events().alias("views"),
        empty_to_null(context_field("user_id")).alias("user_id"),
        F.col("arrived_at").alias("user_seen_at"),
    ).filter(non_empty("visitor_id"))

    def combine(current_df: DataFrame, new_df: DataFrame) -> DataFrame:
        latest_login = F.max(
            F.when(F.col("user_id").isNotNull(), F.struct("user_seen_at", "user_id"))
        )
        return (
            current_df.unionByName(new_df)
            .groupBy("visitor_id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("envelopes").alias("envelopes"),
                F.sum("views").alias("views"),
                latest_login["user_id"].alias("user_id"),
                latest_login["user_seen_at"].alias("user_seen_at"),
            )
        )

    profiles_table(envelopes.sparkSession, path).merge(load, updates_df, combine)


def location_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the SCD Type 2 table of product locations. A null validity bound is open-ended."""
    schema = "product string, location string, valid_from timestamp, valid_to timestamp"
    return VersionedTable(spark, path, schema)


def merge_edition(
    lookup: DataFrame, path: str, published_micros: int | None = None
) -> None:
    """Merge a full lookup snapshot into the history, closing removed pairs and inserting new ones.

    Snapshots must be merged oldest first. The initial snapshot has no publication time.
    """
    published_at = F.timestamp_micros(F.lit(published_micros).cast("bigint"))

    def combine(history_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        is_current = F.col("valid_to").isNull()
        joined_df = (
            history_df.filter(is_current)
            .withColumn("known", F.lit(True))
            .join(
                snapshot_df.withColumn("listed", F.lit(True)),
                ["product", "location"],
                "full",
            )
        )
        updated_df = joined_df.select(
            "product",
            "location",
            F.when(F.col("known"), F.col("valid_from"))
            .otherwise(published_at)
            .alias("valid_from"),
            F.when(F.col("listed").isNull(), published_at).alias("valid_to"),
        )
        return history_df.filter(~is_current).unionByName(updated_df)

    load = "initial" if published_micros is None else f"edition-{published_micros}"
    table = location_history_table(lookup.sparkSession, path)
    table.merge(load, deduplicate_lookup(lookup), combine)
