"""Queries that write, audit and maintain the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import archive as jobs
from footfall.operators.archive import summarize_daily_integrity, parse_lines
from footfall.operators.envelopes import value_size_bytes
from footfall.plans import sql_terms as sql
from footfall.plans.replay import ReplayContext
from footfall.schemas import FLAT_EVENT_FIELDS
from footfall.sinks.lines import append_loads, read_lines
from footfall.sources.archive import read_archive
from footfall.sources.tables import Tables
from footfall.storage.scratch import new_folder
from footfall.streaming.archiving import (
    archive_views,
    land_messages,
    read_landed_messages,
)


def archive_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's views into the daily archive and return all archived lines, parsed."""
    replay = ReplayContext(spark, data_dir)
    archive_views(replay.stream, replay.path("archive"), replay.path("quarantine"))
    lines = parse_lines(read_archive(spark, replay.path("archive")))
    return lines.select(F.col("file_day").alias("dt"), *FLAT_EVENT_FIELDS, "line")


ARCHIVE_VIEWS_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT strftime(arrived_at, '%Y%m%d') AS dt, {sql.FLAT_COLUMNS}, {sql.ARCHIVE_LINE_JSON} AS line
FROM product_views
"""


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append historical views to the daily archive in batch and return the archived lines."""
    archive_path = new_folder(spark, "archive")
    jobs.archive_history(Tables(spark, data_dir).history(), archive_path, "history")
    return read_archive(spark, archive_path).withColumnRenamed("file_day", "dt")


ARCHIVE_EVENTS_SQL = f"""
WITH {sql.HISTORY_CTES}
SELECT strftime(arrived_at, '%Y%m%d') AS dt, {sql.ARCHIVE_LINE_JSON} AS line FROM product_views
"""


def land_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deduplicated topic messages in a table and return their metadata and payload hashes."""
    replay = ReplayContext(spark, data_dir)
    land_messages(replay.stream, replay.path("landed"))
    return read_landed_messages(spark, replay.path("landed")).select(
        "log_partition",
        "log_offset",
        "arrived_at",
        "message_key",
        value_size_bytes(),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )


LAND_MESSAGES_STREAM_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT DISTINCT log_partition, log_offset, arrived_at, decode(msg_key, 'replace') AS message_key,
       octet_length(msg_value) AS value_bytes, sha256(msg_value) AS value_sha256
FROM messages
"""


def append_person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load of person records to a new text dataset and return all lines."""
    path = f"{new_folder(spark, 'persons')}/lines"
    records = Tables(spark, data_dir).read("person_records")
    append_loads(records.select("load_no", "name", "age", "gender"), path, "load_no")
    return read_lines(spark, path)


APPEND_PERSON_LINES_SQL = r"""
SELECT regexp_replace(concat(name, ',', age, ',', gender), '[\r\n]', ' ', 'g') AS line
FROM person_records
"""


def archive_backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily view counts from the archive files, joined to the current location lookup."""
    tables = Tables(spark, data_dir)
    path = new_folder(spark, "backfill")
    jobs.backfill_counts(tables.export_archive(), tables.lookup(), path)
    return jobs.backfill_table(spark, path).read()


ARCHIVE_BACKFILL_COUNTS_SQL = f"""
WITH {sql.ARCHIVE_CTE}, {sql.LOOKUP_CTES},
once AS (
    SELECT doc, min(file_day) AS file_day FROM archive
    WHERE (doc ->> 'coreProductView') = '1' GROUP BY line, doc
),
counts AS (
    SELECT file_day, doc ->> 'genreId' AS genre_id, doc ->> 'genre' AS genre,
           doc ->> 'products' AS products, count(*) AS cnt
    FROM once GROUP BY ALL
)
SELECT counts.*, location FROM counts JOIN lookup ON products = product WHERE location <> ''
"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a typed table by day, excluding duplicate and malformed lines."""
    lines = Tables(spark, data_dir).read("archive_lines")
    base_dir = new_folder(spark, "compaction")
    jobs.compact_lines(lines, f"{base_dir}/views", f"{base_dir}/broken")
    return jobs.compacted_table(spark, f"{base_dir}/views").read()


_FLAT_EVENT_PROJECTION = ", ".join(
    f"doc ->> '{json_key}' AS {name}" for name, json_key in FLAT_EVENT_FIELDS.items()
)

ARCHIVE_COMPACTION_SQL = f"""
WITH {sql.ARCHIVE_CTE},
once AS (
    SELECT doc, min(line_id) AS line_id, min(file_day) AS file_day, count(*) AS copies, {_FLAT_EVENT_PROJECTION}
    FROM archive WHERE doc IS NOT NULL GROUP BY line, doc
)
SELECT * EXCLUDE (doc) REPLACE (
    CASE WHEN json_type(doc, '$.serverTimestamp') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(server_timestamp AS BIGINT) END AS server_timestamp)
FROM once
"""


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, malformed, duplicate and usable lines in each daily archive file."""
    return summarize_daily_integrity(Tables(spark, data_dir).read("archive_lines"))


ARCHIVE_INTEGRITY_AUDIT_SQL = f"""
WITH {sql.ARCHIVE_CTE}
SELECT file_day, count(*) AS lines, count(*) FILTER (line = '') AS empty_lines,
       count(*) FILTER (line <> '' AND doc IS NULL) AS broken_lines,
       count(doc) FILTER (line_id > first_id) AS repeated_lines,
       count(doc) FILTER (line_id = first_id) AS first_lines
FROM (SELECT *, min(line_id) OVER (PARTITION BY line) AS first_id FROM archive)
GROUP BY ALL
"""


def archive_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the archive without the views of users who requested erasure."""
    tables = Tables(spark, data_dir)
    output_path = f"{new_folder(spark, 'erasure')}/archive"
    lines = tables.read("archive_lines")
    requests = tables.read("erasure_requests")
    return jobs.erase_users_from_lines(lines, requests, output_path)


ARCHIVE_ERASURE_SQL = f"""
WITH {sql.ARCHIVE_CTE},
whole AS (
    SELECT *, coalesce(doc ->> 'userId', '') AS user_id, coalesce(doc ->> 'visitorId', '') AS device
    FROM archive WHERE doc IS NOT NULL
),
requested AS (SELECT user_id FROM erasure_requests WHERE user_id <> ''),
devices AS (SELECT device FROM whole WHERE device <> '' AND user_id IN (FROM requested))
SELECT line_id, file_day, line FROM whole
WHERE user_id NOT IN (FROM requested) AND NOT (user_id = '' AND device IN (FROM devices))
"""
