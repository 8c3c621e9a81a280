"""Queries that build a table through incremental merges and return its final state."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import merges
from footfall.operators.envelopes import decode
from footfall.operators.locations import parse_lookup
from footfall.plans import sql_terms as sql
from footfall.sources.tables import Tables
from footfall.storage.scratch import new_folder


def daily_counts_merge(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Build daily view counts per group by merging the history in ascending envelope ID ranges."""
    history = Tables(spark, data_dir).history()
    path = new_folder(spark, "daily-counts")
    min_id, max_id = history.agg(F.min("envelope_id"), F.max("envelope_id")).first()
    if min_id is not None:
        boundaries = {
            min_id + (max_id - min_id + 1) * i // loads for i in range(loads + 1)
        }
        for start, stop in pairwise(sorted(boundaries)):
            batch_df = history.filter(F.col("envelope_id").between(start, stop - 1))
            merges.merge_daily_counts(
                batch_df, path, f"envelopes-{start}-to-{stop - 1}"
            )
    return merges.daily_counts_table(spark, path).read()


DAILY_COUNTS_MERGE_SQL = f"""
WITH {sql.HISTORY_CTES}
SELECT arrived_at::DATE AS view_date, {sql.GROUP_COLUMNS}, count(*) AS cnt FROM product_views GROUP BY ALL
"""


def visitor_profiles_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visitor profiles from the history, then merge in the topic's messages."""
    tables = Tables(spark, data_dir)
    path = new_folder(spark, "profiles")
    merges.merge_profiles(tables.history(), path, "history")
    merges.merge_profiles(
        decode(tables.messages(), ["visitor_id", "user_id"]), path, "topic"
    )
    return merges.profiles_table(spark, path).read().drop("user_seen_at")


VISITOR_PROFILES_MERGE_SQL = f"""
SELECT visitor_id, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       count(*) AS envelopes,
       coalesce(sum(len(list_filter(events, lambda e: e.properties['core:productView'] = '1'))),
                0)::BIGINT AS views,
       first(user_id ORDER BY arrived_at DESC, user_id DESC) FILTER (user_id <> '') AS user_id
FROM (
    (WITH {sql.HISTORY_CTES} SELECT visitor_id, user_id, arrived_at, events FROM envelopes)
    UNION ALL
    (WITH {sql.TOPIC_CTES} SELECT visitor_id, user_id, arrived_at, events FROM envelopes)
)
WHERE visitor_id <> '' GROUP BY visitor_id
"""


def location_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of product locations by merging lookup snapshots in order."""
    tables = Tables(spark, data_dir)
    path = new_folder(spark, "location-history")
    merges.merge_edition(tables.lookup(), path)
    snapshots = tables.read("location_editions")
    for (published_us,) in sorted(
        snapshots.select(F.unix_micros("published_at")).distinct().collect()
    ):
        lines = snapshots.filter(
            F.col("published_at") == F.timestamp_micros(F.lit(published_us))
        )
        merges.merge_edition(parse_lookup(lines), path, published_us)
    return merges.location_history_table(spark, path).read()


LOCATION_HISTORY_MERGE_SQL = f"""
WITH edition_lines AS (
    SELECT make_timestamp(epoch_us(published_at)) AS published, line FROM location_editions
    UNION ALL SELECT NULL, line FROM location_lines
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY published NULLS FIRST) AS number, {sql.LOOKUP_FIELDS}
    FROM edition_lines
),
editions AS (SELECT DISTINCT number, published FROM numbered),
listed AS (
    SELECT *, number - row_number() OVER (PARTITION BY product, location ORDER BY number) AS run
    FROM (SELECT DISTINCT product, location, number FROM numbered WHERE location <> '')
),
runs AS (
    SELECT product, location, min(number) AS opened, max(number) + 1 AS closed
    FROM listed GROUP BY product, location, run
)
SELECT product, location, opening.published AS valid_from, closing.published AS valid_to
FROM runs JOIN editions opening ON opening.number = opened
LEFT JOIN editions closing ON closing.number = closed
"""
