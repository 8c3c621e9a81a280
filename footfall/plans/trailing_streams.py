"""Trailing-hour streaming jobs, run by replaying the stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.archive import reconcile_windows
from footfall.plans import sql_terms as sql
from footfall.plans.replay import ReplayContext
from footfall.schemas import GENRE_COLUMNS, GROUP, GROUP_SCHEMA
from footfall.sources.archive import read_archive
from footfall.sources.lookup import LookupSnapshots
from footfall.streaming import trailing_counts
from footfall.streaming.located_counts import (
    publish_located_counts,
    read_skipped_groups,
)
from footfall.streaming.serving import get_serving_table, upsert_latest_counts

_COUNTS_SCHEMA = f"window_end timestamp, {GROUP_SCHEMA}, cnt bigint"


def _run_main_job(
    replay: ReplayContext,
    archive: str | None = None,
    editions: LookupSnapshots | None = None,
) -> None:
    publish_located_counts(
        replay.stream,
        replay.tables.export_lookup(),
        replay.output,
        quarantine=replay.path("quarantine"),
        skipped=replay.path("skipped"),
        archive=archive,
        editions=editions,
    )


def located_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: count trailing-hour views per group with a location, every 10 seconds."""
    replay = ReplayContext(spark, data_dir)
    _run_main_job(replay)
    return replay.published(f"{_COUNTS_SCHEMA}, location string, message string")


LOCATED_COUNTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.WINDOW_CTES}
SELECT window_counts.*, location, {sql.MESSAGE_JSON} AS message
FROM window_counts JOIN lookup ON products = product WHERE location <> ''
"""


def skipped_groups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return each skipped group's reason, window range and peak count."""
    replay = ReplayContext(spark, data_dir)
    _run_main_job(replay)
    skipped_df = read_skipped_groups(spark, replay.path("skipped"))
    return skipped_df.groupBy(*GROUP, "reason").agg(
        F.min("first_window_end").alias("first_window_end"),
        F.max("last_window_end").alias("last_window_end"),
        F.max("cnt").alias("peak_cnt"),
    )


SKIPPED_GROUPS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.WINDOW_CTES}
SELECT {sql.GROUP_COLUMNS}, if(product IS NULL, 'not_listed', 'empty_location') AS reason,
       min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(cnt) AS peak_cnt
FROM window_counts LEFT JOIN lookup ON products = product
WHERE coalesce(location, '') = '' GROUP BY ALL
"""


def publish_and_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with archiving enabled and reconcile the two outputs per window."""
    replay = ReplayContext(spark, data_dir)
    archive_path = replay.path("archive")
    _run_main_job(replay, archive_path)
    return reconcile_windows(
        read_archive(spark, archive_path), replay.published(_COUNTS_SCHEMA)
    )


PUBLISH_AND_ARCHIVE_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.WINDOW_CTES},
sent AS (
    SELECT window_end, count(*) AS published, sum(cnt)::BIGINT AS published_views
    FROM window_counts JOIN lookup ON products = product WHERE location <> '' GROUP BY ALL
)
SELECT window_end, archived, coalesce(published, 0) AS published,
       coalesce(published_views, 0) AS published_views
FROM (SELECT window_end, count(*) AS archived FROM windowed GROUP BY ALL)
LEFT JOIN sent USING (window_end)
"""


def located_counts_reload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, joining each window to the lookup snapshot in effect at its end."""
    replay = ReplayContext(spark, data_dir)
    _run_main_job(replay, editions=replay.tables.export_editions())
    return replay.published(f"{_COUNTS_SCHEMA}, location string")


LOCATED_COUNTS_RELOAD_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.WINDOW_CTES},
edition_lines AS (
    SELECT make_timestamp(epoch_us(published_at)) AS edition, {sql.LOOKUP_FIELDS}
    FROM location_editions
    UNION ALL
    SELECT TIMESTAMP '0001-01-01', {sql.LOOKUP_FIELDS} FROM location_lines
),
in_force AS (
    SELECT * FROM window_counts
    ASOF JOIN (SELECT DISTINCT edition FROM edition_lines) ON window_end >= edition
)
SELECT window_end, {sql.GROUP_COLUMNS}, cnt, location
FROM in_force JOIN edition_lines ON in_force.edition = edition_lines.edition AND products = product
WHERE location <> ''
"""


def sliding_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trailing-hour views per group every 10 seconds, with or without a location."""
    replay = ReplayContext(spark, data_dir)
    trailing_counts.publish_trailing_counts(replay.stream, replay.output, GROUP)
    return replay.published(_COUNTS_SCHEMA)


def genre_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trailing-hour views per genre every 10 seconds."""
    replay = ReplayContext(spark, data_dir)
    trailing_counts.publish_trailing_counts(replay.stream, replay.output, GENRE_COLUMNS)
    return replay.published(
        "window_end timestamp, genre_id string, genre string, cnt bigint"
    )


GENRE_COUNTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.WINDOW_CTES}
SELECT window_end, genre_id, genre, count(*) AS cnt FROM windowed GROUP BY ALL
"""


def window_view_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total trailing-hour views every 10 seconds, including empty windows."""
    replay = ReplayContext(spark, data_dir)
    trailing_counts.publish_view_totals(replay.stream, replay.output)
    return replay.published("window_end timestamp, views bigint, has_data boolean")


WINDOW_VIEW_TOTALS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.WINDOW_CTES},
all_windows AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 10 SECOND, min(arrived_at)) + INTERVAL 10 SECOND,
        max(arrived_at) + INTERVAL 1 HOUR,
        INTERVAL 10 SECOND)) AS window_end
    FROM messages
)
SELECT window_end, coalesce(cnt, 0) AS views, cnt IS NOT NULL AS has_data
FROM all_windows
LEFT JOIN (SELECT window_end, count(*) AS cnt FROM windowed GROUP BY ALL) USING (window_end)
"""


def changed_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit trailing-hour counts for groups with a location only on change, including a final 0."""
    replay = ReplayContext(spark, data_dir)
    trailing_counts.publish_changed_counts(
        replay.stream, replay.tables.lookup(), replay.output
    )
    return replay.published(
        f"window_end timestamp, {GROUP_SCHEMA}, location string, cnt bigint"
    )


CHANGED_COUNTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.WINDOW_CTES},
paired AS (
    SELECT window_end, {sql.GROUP_COLUMNS}, cnt, 0 AS cnt_before FROM window_counts
    UNION ALL
    SELECT window_end + INTERVAL 10 SECOND, {sql.GROUP_COLUMNS}, 0, cnt FROM window_counts
)
SELECT window_end, {sql.GROUP_COLUMNS}, location, max(cnt) AS cnt
FROM paired JOIN places ON products = product
GROUP BY ALL HAVING max(cnt) <> max(cnt_before)
"""


def top_products_per_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three products per location by trailing-hour views, every 10 seconds."""
    replay = ReplayContext(spark, data_dir)
    trailing_counts.publish_top_products(
        replay.stream, replay.tables.lookup(), replay.output
    )
    return replay.published(
        "window_end timestamp, location string, rank int, products string, cnt bigint"
    )


TOP_PRODUCTS_PER_LOCATION_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.WINDOW_CTES}
SELECT window_end, location,
       row_number() OVER (
           PARTITION BY window_end, location ORDER BY cnt DESC, products)::INT AS rank,
       products, cnt
FROM (SELECT window_end, products, count(*) AS cnt FROM windowed GROUP BY ALL)
JOIN places ON products = product
QUALIFY rank <= 3
"""


def latest_counts_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest trailing-hour counts into the serving table and return its final state."""
    replay = ReplayContext(spark, data_dir)
    upsert_latest_counts(replay.stream, replay.tables.lookup(), replay.path("serving"))
    return get_serving_table(spark, replay.path("serving")).read().drop("version")


LATEST_COUNTS_UPSERT_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES},
latest AS (
    SELECT time_bucket(INTERVAL 10 SECOND, max(arrived_at)) + INTERVAL 10 SECOND FROM messages
)
SELECT {sql.GROUP_COLUMNS}, location,
       count(*) FILTER (arrived_at >= (FROM latest) - INTERVAL 1 HOUR) AS cnt,
       max(arrived_at) AS last_view_at
FROM product_views JOIN places ON products = product
GROUP BY ALL
"""
