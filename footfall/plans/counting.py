"""Batch queries for view counts and location enrichment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.text import non_empty
from footfall.jobs.located_counts import publish_located_totals
from footfall.operators import locations, trailing
from footfall.operators.counts import STATISTICS_SQL, count_views, register_tables
from footfall.operators.demand import split_counts_by_bot_label
from footfall.operators.envelopes import extract_message_views
from footfall.operators.events import flatten_views, views
from footfall.operators.trailing import TRAILING_HOUR, TrailingWindow
from footfall.plans import sql_terms as sql
from footfall.schemas import GENRE_COLUMNS, GROUP
from footfall.sinks.publish import JsonLinesSink
from footfall.sources.tables import Tables
from footfall.storage.scratch import new_folder


def located_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over all stored messages and return the messages it published, parsed."""
    tables = Tables(spark, data_dir)
    base_dir = new_folder(spark, "located-counts")
    sink = JsonLinesSink(f"{base_dir}/messages")
    publish_located_totals(
        tables.messages(),
        tables.export_lookup(),
        sink,
        quarantine=f"{base_dir}/quarantine",
        skipped=f"{base_dir}/skipped",
        batch="all",
    )
    return locations.parse_count_messages(sink.read(spark))


LOCATED_COUNTS_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.COUNTS_CTE}
SELECT counts.*, location, {sql.MESSAGE_JSON} AS message
FROM counts JOIN lookup ON products = product WHERE location <> ''
"""


def statistics_from_sql(
    spark: SparkSession, data_dir: str, statement: str = STATISTICS_SQL
) -> DataFrame:
    """Run a Spark SQL statement against the historical views and the location lookup.

    The tables are registered as MT_EVENT_INCREMENT and MT_TABLE_PRODUCTLOCATION. The default
    statement returns view counts joined to their locations.
    """
    tables = Tables(spark, data_dir)
    register_tables(flatten_views(tables.history()), tables.lookup())
    return spark.sql(statement)


def enrich_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join historical view counts to the location lookup, keeping unmatched groups."""
    lookup = Tables(spark, data_dir).lookup()
    return locations.with_location(count_by_product(spark, data_dir), lookup)


ENRICH_WITH_LOCATION_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.LOOKUP_CTES}, {sql.COUNTS_CTE}
SELECT counts.*, location FROM counts LEFT JOIN lookup ON products = product
"""


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the main job would publish for the stored history."""
    counts = locations.get_located_rows(
        count_by_product(spark, data_dir), Tables(spark, data_dir).lookup()
    )
    return counts.select(locations.format_count_message().alias("message"))


RENDER_MESSAGES_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.LOOKUP_CTES}, {sql.COUNTS_CTE}
SELECT {sql.MESSAGE_JSON} AS message
FROM counts JOIN lookup ON products = product WHERE location <> ''
"""


def count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical views per genre and product."""
    return count_views(views(Tables(spark, data_dir).history(), *GROUP), *GROUP)


COUNT_BY_PRODUCT_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.COUNTS_CTE}
SELECT * FROM counts
"""


def count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical views per genre."""
    return count_views(
        views(Tables(spark, data_dir).history(), *GENRE_COLUMNS), *GENRE_COLUMNS
    )


COUNT_BY_GENRE_SQL = f"""
WITH {sql.HISTORY_CTES}
SELECT genre_id, genre, count(*) AS cnt FROM product_views GROUP BY ALL
"""


def core_view_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all product views in the topic."""
    return count_views(extract_message_views(Tables(spark, data_dir).messages()))


CORE_VIEW_TOTAL_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT count(*) AS cnt FROM product_views
"""


def unlocated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's groups that the main job skips for a missing location, with the reason."""
    tables = Tables(spark, data_dir)
    counts = count_views(extract_message_views(tables.messages(), *GROUP), *GROUP)
    return locations.get_unlocated_rows(counts, tables.lookup())


UNLOCATED_PRODUCTS_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.COUNTS_CTE}
SELECT counts.*, 'not_listed' AS reason FROM counts ANTI JOIN lookup ON products = product
UNION ALL
SELECT counts.*, 'empty_location'
FROM counts JOIN lookup ON products = product WHERE coalesce(location, '') = ''
"""


def sliding_counts(
    spark: SparkSession,
    data_dir: str,
    length: timedelta = TRAILING_HOUR.length,
    slide: timedelta = TRAILING_HOUR.slide,
) -> DataFrame:
    """Recompute view counts per group for every sliding window from the stored messages."""
    product_views = extract_message_views(
        Tables(spark, data_dir).messages(), "arrived_at", *GROUP
    )
    return trailing.compute_trailing_counts(
        product_views, GROUP, TrailingWindow(length, slide)
    )


SLIDING_COUNTS_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.WINDOW_CTES}
SELECT * FROM window_counts
"""


def peak_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's peak trailing-hour view count, left joined to its locations."""
    tables = Tables(spark, data_dir)
    keys = ["products"]
    product_views = extract_message_views(
        tables.messages(), "arrived_at", *keys
    ).filter(non_empty("products"))
    peak_counts = trailing.compute_peak_counts(
        trailing.compute_count_steps(product_views, keys, TRAILING_HOUR),
        keys,
        TRAILING_HOUR,
    )
    return locations.with_location(
        peak_counts, locations.deduplicate_lookup(tables.lookup())
    )


PEAK_TRAILING_COUNTS_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}, {sql.WINDOW_CTES},
peaks AS (
    SELECT products, count(*) AS peak_cnt, window_end
    FROM windowed WHERE products <> '' GROUP BY products, window_end
    QUALIFY row_number() OVER (PARTITION BY products ORDER BY peak_cnt DESC, window_end) = 1
)
SELECT peaks.*, location FROM peaks LEFT JOIN places ON products = product
"""


def located_counts_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's views per group and location, split into known bots and all others."""
    tables = Tables(spark, data_dir)
    product_views = extract_message_views(tables.messages(), "visitor_id", *GROUP)
    return split_counts_by_bot_label(
        product_views, tables.read("visitor_labels"), tables.lookup()
    )


LOCATED_COUNTS_WITHOUT_BOTS_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.LOOKUP_CTES}
SELECT {sql.GROUP_COLUMNS}, location,
       count(*) FILTER (is_bot IS NOT TRUE) AS human_views, count(*) FILTER (is_bot) AS bot_views
FROM product_views JOIN places ON products = product LEFT JOIN visitor_labels USING (visitor_id)
GROUP BY ALL
"""
