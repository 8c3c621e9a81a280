"""Visitor behavior reports over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.text import non_empty
from footfall.jobs.merges import daily_reach_table, merge_daily_reach
from footfall.operators import audiences, journeys
from footfall.operators.co_views import find_co_viewed_products
from footfall.operators.events import views
from footfall.operators.graphs import page_rank
from footfall.operators.identity import resolve_identities
from footfall.plans import sql_terms as sql
from footfall.sources.tables import Tables
from footfall.storage.scratch import new_folder

SHOP_HOST = "www.tickets.example"


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors at each step of the view, add-to-cart and purchase funnel, per product."""
    return journeys.compute_conversion_funnel(Tables(spark, data_dir).history())


PRODUCT_FUNNEL_SQL = f"""
WITH {sql.HISTORY_CTES},
steps AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, envelope_id, event_index) AS step
    FROM flat WHERE visitor_id <> '' AND products <> ''
),
viewed AS (
    SELECT *, min(step) FILTER (core_product_view = '1')
              OVER (PARTITION BY visitor_id, products) AS first_view
    FROM steps
),
carted AS (
    SELECT *, min(step) FILTER (event_name = 'addToCart' AND step > first_view)
              OVER (PARTITION BY visitor_id, products) AS first_cart
    FROM viewed WHERE first_view IS NOT NULL
)
SELECT products, count(DISTINCT visitor_id) AS viewers,
       count(DISTINCT visitor_id) FILTER (first_cart IS NOT NULL) AS carters,
       count(DISTINCT visitor_id) FILTER (event_name = 'purchase' AND step > first_cart) AS buyers
FROM carted GROUP BY products
"""


def referer_attribution(
    spark: SparkSession, data_dir: str, own_host: str = SHOP_HOST
) -> DataFrame:
    """Count purchases per external referer, using last-touch attribution over seven days."""
    return journeys.attribute_purchases(Tables(spark, data_dir).history(), own_host)


REFERER_ATTRIBUTION_SQL = f"""
WITH {sql.HISTORY_CTES},
touches AS (
    SELECT envelope_id, visitor_id, arrived_at, {sql.REFERER_HOST} AS site FROM envelopes
    WHERE visitor_id <> '' AND site NOT IN ('', '{SHOP_HOST}')
),
credited AS (
    SELECT p.visitor_id, first(site ORDER BY t.arrived_at DESC, t.envelope_id DESC) AS host
    FROM flat p
    LEFT JOIN touches t ON t.visitor_id = p.visitor_id
        AND t.arrived_at BETWEEN p.arrived_at - INTERVAL 7 DAY AND p.arrived_at
    WHERE event_name = 'purchase' GROUP BY p.envelope_id, p.event_index, p.visitor_id
)
SELECT host, count(*) AS purchases, count(DISTINCT nullif(visitor_id, '')) AS buyers
FROM credited GROUP BY host
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session entries and exits."""
    return journeys.count_page_transitions(Tables(spark, data_dir).history())


PAGE_TRANSITIONS_SQL = f"""
WITH {sql.HISTORY_CTES},
steps AS (
    SELECT page_name,
           CASE WHEN lag(arrived_at) OVER in_order >= arrived_at - INTERVAL 30 MINUTE
                THEN lag(page_name) OVER in_order END AS page_before,
           lead(arrived_at) OVER in_order <= arrived_at + INTERVAL 30 MINUTE AS goes_on
    FROM flat WHERE visitor_id <> '' AND page_name <> ''
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY arrived_at, envelope_id, event_index)
),
moves AS (
    SELECT page_before AS from_page, page_name AS to_page FROM steps
    UNION ALL SELECT page_name, NULL FROM steps WHERE goes_on IS NOT TRUE
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with visitors assigned to cohorts by the week of first view."""
    return journeys.compute_cohort_retention(Tables(spark, data_dir).history())


WEEKLY_RETENTION_SQL = f"""
WITH {sql.HISTORY_CTES},
active AS (
    SELECT DISTINCT visitor_id, date_trunc('week', arrived_at)::DATE AS week
    FROM product_views WHERE visitor_id <> ''
),
cohorts AS (
    SELECT visitor_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY visitor_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS visitors,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (visitor_id) GROUP BY cohort_week, week, cohort_size
"""


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-viewed products for each product, ranked by shared visitors."""
    views_df = views(Tables(spark, data_dir).history(), "visitor_id", "products")
    return find_co_viewed_products(
        views_df.filter(non_empty("visitor_id") & non_empty("products"))
    )


CO_VIEWED_PRODUCTS_SQL = f"""
WITH {sql.HISTORY_CTES},
seen AS (
    SELECT DISTINCT visitor_id, products
    FROM product_views WHERE visitor_id <> '' AND products <> ''
),
pairs AS (
    SELECT a.products, b.products AS other_products, count(*) AS shared_visitors
    FROM seen a JOIN seen b ON a.visitor_id = b.visitor_id AND a.products <> b.products
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT products,
       row_number() OVER (
           PARTITION BY products ORDER BY shared_visitors DESC, other_products)::INT AS rank,
       other_products, shared_visitors
FROM pairs QUALIFY rank <= 10
"""


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visitor ID to a person ID using the connected components of the login graph."""
    return resolve_identities(Tables(spark, data_dir).history())


IDENTITY_STITCHING_SQL = f"""
WITH RECURSIVE {sql.HISTORY_CTES},
logins AS (
    SELECT DISTINCT 'v' || visitor_id AS a, 'u' || user_id AS b
    FROM envelopes WHERE visitor_id <> '' AND user_id <> ''
),
links AS (SELECT a, b FROM logins UNION ALL SELECT b, a FROM logins),
reached(visitor_id, node) AS (
    SELECT DISTINCT visitor_id, 'v' || visitor_id FROM envelopes WHERE visitor_id <> ''
    UNION
    SELECT visitor_id, b FROM reached JOIN links ON node = a
)
SELECT visitor_id, substr(min(node) FILTER (node LIKE 'v%'), 2) AS person_id,
       count(*) FILTER (node LIKE 'v%') AS visitors, count(*) FILTER (node LIKE 'u%') AS users
FROM reached GROUP BY visitor_id
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewed product's PageRank in the product transition graph."""
    history_df = Tables(spark, data_dir).history()
    nodes_df = (
        views(history_df, "products")
        .filter(non_empty("products"))
        .distinct()
        .toDF("node")
    )
    return page_rank(nodes_df, journeys.count_product_transitions(history_df)).toDF(
        "products", "score"
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and genre, then estimate each genre's seven-day reach from them."""
    path = new_folder(spark, "reach")
    merge_daily_reach(Tables(spark, data_dir).history(), path, "history")
    return audiences.compute_trailing_reach(daily_reach_table(spark, path).read())


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre pairs whose audiences have a Jaccard similarity of at least 0.2."""
    return audiences.find_overlapping_genres(Tables(spark, data_dir).history())


def location_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most common top location among viewers of each product with no location."""
    tables = Tables(spark, data_dir)
    return audiences.suggest_locations(tables.history(), tables.lookup())


LOCATION_SUGGESTIONS_SQL = f"""
WITH {sql.HISTORY_CTES}, {sql.LOOKUP_CTES},
named AS (SELECT * FROM product_views WHERE products <> ''),
unplaced AS (SELECT * FROM named ANTI JOIN places ON products = product),
favourites AS (
    SELECT visitor_id, location FROM named JOIN places ON products = product
    WHERE visitor_id <> '' GROUP BY visitor_id, location
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id ORDER BY count(DISTINCT products) DESC, count(*) DESC, location) = 1
),
winners AS (
    SELECT products, location, count(DISTINCT visitor_id) AS votes,
           votes / sum(votes) OVER (PARTITION BY products) AS confidence
    FROM unplaced JOIN favourites USING (visitor_id) GROUP BY products, location
    QUALIFY row_number() OVER (PARTITION BY products ORDER BY votes DESC, location) = 1
)
SELECT products, views, location AS suggested_location, coalesce(votes, 0) AS votes, confidence
FROM (SELECT products, count(*) AS views FROM unplaced GROUP BY products)
LEFT JOIN winners USING (products)
"""
