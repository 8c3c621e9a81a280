"""Product demand reports over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import demand
from footfall.plans import sql_terms as sql
from footfall.sources.tables import Tables


def referer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and unique visitors per referer host."""
    return demand.count_by_referer_host(Tables(spark, data_dir).history())


REFERER_HOST_COUNTS_SQL = f"""
WITH {sql.HISTORY_CTES}
SELECT {sql.REFERER_HOST} AS host, count(*) AS views,
       count(DISTINCT nullif(visitor_id, '')) AS visitors
FROM product_views GROUP BY ALL
"""


def views_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and visitors per browser, operating system and device class."""
    return demand.count_by_device(Tables(spark, data_dir).history())


def views_by_location_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views, visitors and products per location, including the null location."""
    tables = Tables(spark, data_dir)
    return demand.count_by_location_and_day(tables.history(), tables.lookup())


VIEWS_BY_LOCATION_DAILY_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.LOOKUP_CTES}
SELECT arrived_at::DATE AS view_date, location, count(*) AS views,
       count(DISTINCT nullif(visitor_id, '')) AS visitors,
       count(DISTINCT nullif(products, '')) AS distinct_products
FROM product_views LEFT JOIN places ON products = product GROUP BY ALL
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and unique visitors by category, subcategory and genre, with a grand total."""
    return demand.catalogue_rollup(Tables(spark, data_dir).history())


CATEGORY_ROLLUP_SQL = f"""
WITH {sql.HISTORY_CTES}
SELECT (3 - grouping(category) - grouping(sub_category) - grouping(genre_id))::INT AS level,
       category, sub_category, genre_id, count(*) AS views,
       count(DISTINCT nullif(visitor_id, '')) AS visitors
FROM product_views GROUP BY ROLLUP (category, sub_category, genre_id)
"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 products by week-over-week increase in views."""
    return demand.top_weekly_gainers(Tables(spark, data_dir).history())


TRENDING_PRODUCTS_SQL = f"""
WITH {sql.HISTORY_CTES},
weekly AS (
    SELECT date_trunc('week', arrived_at)::DATE AS week_start, products, count(*) AS views
    FROM product_views GROUP BY ALL
),
gains AS (
    SELECT this.*, coalesce(earlier.views, 0) AS previous_views, this.views - previous_views AS gain
    FROM weekly this
    LEFT JOIN weekly earlier
        ON earlier.products = this.products AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, products)::INT AS rank,
       products, views, previous_views, gain
FROM gains
WHERE products <> '' AND gain > 0 AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY rank <= 20
"""


def listed_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per product and location after exploding comma-separated product lists."""
    tables = Tables(spark, data_dir)
    return demand.count_by_listed_product(tables.history(), tables.lookup())


LISTED_PRODUCT_COUNTS_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.LOOKUP_CTES},
pieces AS (
    SELECT DISTINCT envelope_id, event_index, products,
           trim(unnest(string_split(products, ',')), ' ') AS product
    FROM product_views
)
SELECT product, location, count(*) AS views, count(*) FILTER (contains(products, ',')) AS list_views
FROM pieces LEFT JOIN places USING (product) WHERE product <> '' GROUP BY ALL
"""


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, visitors and IP addresses that each account for at least 1% of all views."""
    return demand.find_heavy_hitters(Tables(spark, data_dir).history())
