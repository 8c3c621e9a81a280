"""Data quality reports for the input datasets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import MINUTE
from footfall.operators import audits
from footfall.operators.envelopes import decode
from footfall.plans import sql_terms as sql
from footfall.sources.tables import Tables


def location_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose lookup rows would duplicate, drop or corrupt published messages."""
    return audits.find_lookup_issues(Tables(spark, data_dir).lookup())


LOCATION_FILE_AUDIT_SQL = f"""
WITH {sql.LOOKUP_CTES}
SELECT product, count(*) AS lines, count(DISTINCT nullif(location, '')) AS locations,
       count(*) FILTER (coalesce(location, '') = '') AS empty_lines,
       bool_or(regexp_matches(concat(',', product, ',', location, ','), '"|, | ,')) AS suspect_text
FROM lookup GROUP BY product HAVING lines > 1 OR empty_lines > 0 OR suspect_text
"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered messages and missing offsets per topic partition."""
    return audits.audit_offset_coverage(
        Tables(spark, data_dir).read("tracking_messages")
    )


PARTITION_OFFSET_AUDIT_SQL = """
SELECT log_partition, count(*) AS deliveries, count(DISTINCT log_offset) AS messages,
       deliveries - messages AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing,
       count(*) FILTER (step > 1) AS gaps
FROM (SELECT *, log_offset
             - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS step
      FROM tracking_messages)
GROUP BY log_partition
"""


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hottest key in each topic partition, the usual cause of consumer lag."""
    return audits.measure_key_skew(Tables(spark, data_dir).read("tracking_messages"))


PARTITION_KEY_SKEW_SQL = """
SELECT log_partition, sum(cnt)::BIGINT AS deliveries, count(key) AS distinct_keys,
       first(key ORDER BY cnt DESC, key) FILTER (key IS NOT NULL) AS busiest_key,
       max(cnt) FILTER (key IS NOT NULL) / deliveries AS busiest_share
FROM (SELECT log_partition, decode(msg_key, 'replace') AS key, count(*) AS cnt
      FROM tracking_messages GROUP BY ALL)
GROUP BY log_partition
"""


def partition_silences(
    spark: SparkSession, data_dir: str, gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find per-partition arrival gaps longer than ``gap``, during which counts may be too low."""
    return audits.find_arrival_gaps(
        Tables(spark, data_dir).read("tracking_messages"), gap
    )


PARTITION_SILENCES_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT log_partition,
       lag(arrived_at) OVER (PARTITION BY log_partition ORDER BY arrived_at) AS silent_from,
       arrived_at AS silent_until
FROM messages QUALIFY silent_until > silent_from + INTERVAL 10 MINUTE
"""


def resend_delays(
    spark: SparkSession, data_dir: str, period: timedelta = MINUTE
) -> DataFrame:
    """Return a histogram of delays between duplicate payloads, to size the deduplication window."""
    return audits.count_resends_by_delay(
        Tables(spark, data_dir).read("tracking_messages"), period
    )


RESEND_DELAYS_SQL = """
SELECT ceil(delay / 60e6)::BIGINT * 60 AS within_seconds, count(*) AS resends
FROM (SELECT epoch_us(arrived_at)
             - lag(epoch_us(arrived_at)) OVER (PARTITION BY msg_value ORDER BY arrived_at) AS delay
      FROM tracking_messages WHERE msg_value IS NOT NULL)
WHERE delay > 0 GROUP BY ALL
"""


def map_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each key in the context and property maps."""
    return audits.profile_map_keys(Tables(spark, data_dir).history())


MAP_KEY_PROFILE_SQL = f"""
WITH {sql.HISTORY_CTES},
pairs AS (
    SELECT 'context' AS map_name, arrived_at, unnest(map_entries(context)) AS pair FROM decoded
    UNION ALL
    SELECT 'properties', arrived_at, unnest(map_entries(event.properties))
    FROM (SELECT arrived_at, unnest(events) AS event FROM decoded)
)
SELECT map_name, pair.key AS map_key, count(*) AS entries,
       count(*) FILTER (pair.value IS NULL) AS null_values,
       count(*) FILTER (pair.value = '') AS empty_values,
       count(DISTINCT nullif(pair.value, '')) AS distinct_values,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM pairs GROUP BY ALL
"""


def product_genre_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose views are split across genres, along with the most frequent genre."""
    return audits.find_genre_conflicts(Tables(spark, data_dir).history())


PRODUCT_GENRE_CONFLICTS_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.COUNTS_CTE}
SELECT products, count(*) OVER same_product AS variants,
       (sum(cnt) OVER same_product)::BIGINT AS views, genre_id, genre, cnt AS top_views
FROM counts WHERE products <> ''
WINDOW same_product AS (PARTITION BY products)
QUALIFY variants > 1 AND row_number() OVER (
    PARTITION BY products ORDER BY cnt DESC, genre_id NULLS FIRST, genre NULLS FIRST) = 1
"""


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account quantiles of arrival lag behind event times, to tune allowed lateness."""
    messages = Tables(spark, data_dir).messages()
    return audits.compute_lag_quantiles(
        decode(messages, ["account", "collector_time", "device_time"])
    )
