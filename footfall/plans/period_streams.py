"""Streaming jobs that aggregate by time window or visitor, replayed over the stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql_terms as sql
from footfall.plans.replay import ReplayContext
from footfall.streaming import hourly, periods, visitors
from footfall.streaming.spikes import publish_spikes


def increment_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per group in 10-second tumbling windows."""
    replay = ReplayContext(spark, data_dir)
    periods.write_increments(replay.stream, replay.path("increments"))
    return periods.get_increments_table(spark, replay.path("increments")).read()


INCREMENT_COUNTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS interval_end,
       {sql.GROUP_COLUMNS}, count(*) AS cnt
FROM product_views GROUP BY ALL
"""


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed health metrics per 10-minute window.

    Includes counts of messages, malformed messages, events and views, and the share of views
    with a known location.
    """
    replay = ReplayContext(spark, data_dir)
    periods.write_feed_health(
        replay.stream, replay.tables.lookup(), replay.path("health")
    )
    return spark.read.parquet(replay.path("health"))


FEED_HEALTH_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES},
marks AS (
    SELECT arrived_at, 'message' AS kind FROM messages
    UNION ALL SELECT arrived_at, 'malformed' FROM messages WHERE NOT well_formed
    UNION ALL SELECT arrived_at, 'event' FROM flat
    UNION ALL SELECT arrived_at, 'view' FROM product_views
    UNION ALL SELECT arrived_at, 'located' FROM product_views SEMI JOIN places ON products = product
)
SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS period_start,
       count(*) FILTER (kind = 'message') AS messages,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'event') AS events,
       count(*) FILTER (kind = 'view') AS views,
       count(*) FILTER (kind = 'located') AS located_views,
       located_views / nullif(views, 0) AS located_share
FROM marks GROUP BY period_start
"""


def high_rate_addresses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with at least 10 views in a one-minute tumbling window."""
    replay = ReplayContext(spark, data_dir)
    periods.write_high_rate_addresses(replay.stream, replay.path("addresses"))
    return spark.read.parquet(replay.path("addresses"))


HIGH_RATE_ADDRESSES_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT date_trunc('minute', arrived_at) AS minute_start, ipaddress, count(*) AS views,
       count(DISTINCT nullif(visitor_id, '')) AS visitors,
       count(DISTINCT nullif(products, '')) AS distinct_products
FROM product_views WHERE ipaddress <> ''
GROUP BY ALL HAVING count(*) >= 10
"""


def approx_unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing-hour views and approximate unique visitors per location every 10 minutes."""
    replay = ReplayContext(spark, data_dir)
    periods.write_unique_visitors(
        replay.stream, replay.tables.lookup(), replay.path("visitors")
    )
    return spark.read.parquet(replay.path("visitors"))


def view_spikes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose 10-minute view rate exceeds three times the previous hour's rate."""
    replay = ReplayContext(spark, data_dir)
    publish_spikes(replay.stream, replay.output)
    return replay.published(
        "period_start timestamp, products string, cnt bigint, previous_hour bigint"
    )


VIEW_SPIKES_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES},
periods AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS period_start, products, count(*) AS cnt
    FROM product_views WHERE products <> '' GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.cnt), 0)::BIGINT AS previous_hour
FROM periods this
LEFT JOIN periods earlier ON earlier.products = this.products
    AND earlier.period_start >= this.period_start - INTERVAL 1 HOUR
    AND earlier.period_start < this.period_start
WHERE this.period_start >= (SELECT min(arrived_at) FROM messages) + INTERVAL 1 HOUR
GROUP BY ALL HAVING this.cnt >= 5 AND 2 * this.cnt > previous_hour
"""


def deduplicated_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views per group, deduplicating redeliveries and resends within 10 minutes."""
    replay = ReplayContext(spark, data_dir)
    hourly.count_without_resends(replay.stream, replay.path("counts"))
    return hourly.get_deduplicated_table(spark, replay.path("counts")).read()


DEDUPLICATED_COUNTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES},
originals AS (
    SELECT arrived_at, events FROM decoded
    QUALIFY coalesce(
        arrived_at > lag(arrived_at) OVER (PARTITION BY msg_value ORDER BY arrived_at)
                     + INTERVAL 10 MINUTE,
        true)
)
SELECT date_trunc('hour', arrived_at) AS hour_start, event.properties['genreId'] AS genre_id,
       event.properties['genre'] AS genre, event.properties['products'] AS products,
       count(*) AS cnt
FROM (SELECT arrived_at, unnest(events) AS event FROM originals)
WHERE event.properties['core:productView'] = '1'
GROUP BY ALL
"""


def event_time_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late views per group and event-time hour, using the device timestamp."""
    replay = ReplayContext(spark, data_dir)
    hourly.count_by_device_time(
        replay.stream, replay.path("counts"), replay.path("late")
    )
    return hourly.get_device_time_table(spark, replay.path("counts")).read()


EVENT_TIME_COUNTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES},
timed AS (
    SELECT *, regexp_full_match(device_time, '[0-9]{{13}}') AS readable,
           least(arrived_at, epoch_ms(if(readable, device_time, NULL)::BIGINT)) AS viewed_at
    FROM product_views
)
SELECT date_trunc('hour', viewed_at) AS hour_start, {sql.GROUP_COLUMNS},
       count(*) FILTER (arrived_at <= viewed_at + INTERVAL 10 MINUTE) AS on_time,
       count(*) FILTER (arrived_at > viewed_at + INTERVAL 10 MINUTE) AS late
FROM timed GROUP BY ALL
"""


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visitor activity, ending a session after more than 30 minutes of inactivity."""
    replay = ReplayContext(spark, data_dir)
    visitors.publish_sessions(replay.stream, replay.output)
    return replay.published(
        "visitor_id string, session_start timestamp, session_end timestamp, "
        "messages bigint, views bigint, distinct_products bigint"
    )


VISITOR_SESSIONS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES},
starts AS (
    SELECT visitor_id, arrived_at, arrived_at AS session_start FROM envelopes WHERE visitor_id <> ''
    QUALIFY coalesce(
        arrived_at > lag(arrived_at) OVER (PARTITION BY visitor_id ORDER BY arrived_at)
                     + INTERVAL 30 MINUTE,
        true)
),
marks AS (
    SELECT visitor_id, arrived_at, false AS is_view, NULL AS products FROM envelopes
    UNION ALL SELECT visitor_id, arrived_at, true, products FROM product_views
)
SELECT visitor_id, session_start, max(marks.arrived_at) AS session_end,
       count(*) FILTER (NOT is_view) AS messages, count(*) FILTER (is_view) AS views,
       count(DISTINCT nullif(products, '')) AS distinct_products
FROM marks ASOF JOIN starts USING (visitor_id, arrived_at)
GROUP BY ALL
"""


def view_to_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, count the visitor's views of that product in the preceding hour."""
    replay = ReplayContext(spark, data_dir)
    visitors.publish_views_before_purchases(replay.stream, replay.output)
    return replay.published(
        "log_partition bigint, log_offset bigint, event_index int, visitor_id string, "
        "products string, purchased_at timestamp, views bigint, first_view_at timestamp"
    )


VIEW_TO_PURCHASE_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES},
once AS (SELECT DISTINCT * FROM flat WHERE visitor_id <> '' AND products <> '')
SELECT p.log_partition, p.log_offset, p.event_index, p.visitor_id, p.products,
       p.arrived_at AS purchased_at,
       count(v.arrived_at) AS views, min(v.arrived_at) AS first_view_at
FROM once p
LEFT JOIN (FROM once WHERE core_product_view = '1') v
    ON v.visitor_id = p.visitor_id AND v.products = p.products
    AND v.arrived_at BETWEEN p.arrived_at - INTERVAL 1 HOUR AND p.arrived_at
WHERE p.event_name = 'purchase'
GROUP BY ALL
"""


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find add-to-cart events with no purchase or repeat add-to-cart within 30 minutes."""
    replay = ReplayContext(spark, data_dir)
    visitors.publish_abandoned_carts(replay.stream, replay.output)
    return replay.published(
        "visitor_id string, products string, carted_at timestamp, abandoned_at timestamp"
    )


ABANDONED_CARTS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES},
carts AS (
    SELECT DISTINCT visitor_id, products, arrived_at AS carted_at,
           arrived_at + INTERVAL 30 MINUTE AS abandoned_at
    FROM flat WHERE event_name = 'addToCart' AND visitor_id <> '' AND products <> ''
)
SELECT carts.* FROM carts
ANTI JOIN flat ON flat.visitor_id = carts.visitor_id AND flat.products = carts.products
    AND arrived_at BETWEEN carted_at AND abandoned_at
    AND (event_name = 'purchase' OR event_name = 'addToCart' AND arrived_at > carted_at)
WHERE abandoned_at < (SELECT max(arrived_at) FROM messages)
"""
