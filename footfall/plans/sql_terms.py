"""Shared common table expressions (CTEs) and SQL fragments for this package's DuckDB queries."""

from footfall.schemas import CONTEXT_KEYS, FLAT_EVENT_FIELDS, PROPERTY_KEYS

GROUP_COLUMNS = "genre_id, genre, products"
FLAT_COLUMNS = ", ".join(FLAT_EVENT_FIELDS)

_CONTEXT_COLUMNS = ", ".join(
    f"context['{key}'] AS {name}" for name, key in CONTEXT_KEYS.items()
)
_PROPERTY_COLUMNS = ", ".join(
    f"event.properties['{key}'] AS {name}" for name, key in PROPERTY_KEYS.items()
)

_EVENT_CTES = f"""
envelopes AS (SELECT *, {_CONTEXT_COLUMNS} FROM decoded),
flat AS (
    SELECT * EXCLUDE (event), {_PROPERTY_COLUMNS},
           event.name AS event_name, event."timestamp" AS device_time,
           epoch_us(arrived_at) // 1000 AS server_timestamp, '' AS host, '' AS genre_id_detail
    FROM (SELECT * EXCLUDE (events, context), unnest(events) AS event,
                 (generate_subscripts(events, 1) - 1)::INT AS event_index
          FROM envelopes)
),
product_views AS (SELECT * FROM flat WHERE core_product_view = '1')"""

# Defines `envelopes`, `flat` and `product_views` over the stored history.
HISTORY_CTES = f"""
decoded AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM envelope_history
),{_EVENT_CTES}"""

# Defines `messages` (with a `well_formed` flag), `envelopes`, `flat` and `product_views` over the
# raw topic.
TOPIC_CTES = f"""
messages AS (
    SELECT *, coalesce(
        json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.events'), 'NULL') IN ('ARRAY', 'NULL')
        AND coalesce(json_type(doc, '$.context'), 'NULL') IN ('OBJECT', 'NULL')
        AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.events[*]'))
        AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.events[*].properties')),
        false) AS well_formed
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
                 try_cast(decode(msg_value, 'replace') AS JSON) AS doc
          FROM tracking_messages)
),
decoded AS (
    SELECT log_partition, log_offset, arrived_at, msg_value, unnest(json_transform(doc, '{{
        "account": "VARCHAR",
        "events": [
            {{"name": "VARCHAR", "properties": "MAP(VARCHAR, VARCHAR)", "timestamp": "VARCHAR"}}
        ],
        "context": "MAP(VARCHAR, VARCHAR)"
    }}'))
    FROM messages WHERE well_formed
),{_EVENT_CTES}"""

LOOKUP_FIELDS = (
    "string_split(line, ',')[1] AS product, string_split(line, ',')[2] AS location"
)

# `lookup` has one row per line; `places` deduplicates product-location pairs and drops null or
# empty locations.
LOOKUP_CTES = f"""
lookup AS (SELECT line_no, {LOOKUP_FIELDS} FROM location_lines),
places AS (SELECT DISTINCT product, location FROM lookup WHERE location <> '')"""

COUNTS_CTE = f"""
counts AS (SELECT {GROUP_COLUMNS}, count(*) AS cnt FROM product_views GROUP BY ALL)"""

# `windowed` explodes each view into one row per one-hour sliding window that contains it.
WINDOW_CTES = f"""
windowed AS (
    SELECT {GROUP_COLUMNS}, time_bucket(INTERVAL 10 SECOND, arrived_at)
           + to_seconds(10 * unnest(range(1, 361))) AS window_end
    FROM product_views
),
window_counts AS (SELECT window_end, {GROUP_COLUMNS}, count(*) AS cnt FROM windowed GROUP BY ALL)"""

# `archive` parses each line into `doc`, which is null if the line is not a valid JSON object.
ARCHIVE_CTE = """
archive AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS doc
    FROM archive_lines
)"""

MESSAGE_JSON = """json_merge_patch('{}', json_object(
    'genreId', genre_id, 'genre', genre, 'products', products,
    'count', cnt::VARCHAR, 'location', location))::VARCHAR"""

_JSON_OBJECT_ARGS = ", ".join(
    f"'{json_key}', {name}" for name, json_key in FLAT_EVENT_FIELDS.items()
)
ARCHIVE_LINE_JSON = (
    f"json_merge_patch('{{}}', json_object({_JSON_OBJECT_ARGS}))::VARCHAR"
)

REFERER_HOST = """translate(
    regexp_replace(
        string_split(
            regexp_extract(coalesce(referer, ''), '^(?i:http)[sS]?://([^/?#]*)', 1), '@')[-1],
        ':[0-9]+$', ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
