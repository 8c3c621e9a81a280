"""Demand metrics: views by product, location, device and traffic source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import user_agents
from footfall.functions.text import count_distinct_non_empty, non_empty
from footfall.functions.time import utc_date, week_start
from footfall.functions.urls import referer_host
from footfall.operators.counts import count_views
from footfall.operators.events import context_field, views
from footfall.operators.locations import (
    deduplicate_lookup,
    get_located_rows,
    with_location,
)
from footfall.operators.ranking import top_k
from footfall.schemas import GROUP


def _view_and_visitor_aggs() -> list[Column]:
    """Return the ``views`` and ``visitors`` aggregates for rows pre-aggregated per visitor."""
    return [
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("views"),
        count_distinct_non_empty("visitor_id").alias("visitors"),
    ]


def count_by_referer_host(envelopes: DataFrame) -> DataFrame:
    """Count views and visitors per referer host."""
    with_host = envelopes.withColumn("host", referer_host(context_field("referer")))
    return (
        views(with_host, "host", "visitor_id")
        .groupBy("host")
        .agg(
            F.count("*").alias("views"),
            count_distinct_non_empty("visitor_id").alias("visitors"),
        )
    )


def count_by_device(envelopes: DataFrame) -> DataFrame:
    """Count views and visitors per browser, operating system and device class."""
    keys = ("user_agent", "visitor_id")
    user_agent = F.col("user_agent")
    return (
        count_views(views(envelopes, *keys), *keys)
        .groupBy(
            user_agents.browser(user_agent).alias("browser"),
            user_agents.operating_system(user_agent).alias("operating_system"),
            user_agents.device_class(user_agent).alias("device_class"),
        )
        .agg(*_view_and_visitor_aggs())
    )


def count_by_location_and_day(envelopes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count views, visitors and products per day and location, which is null if unknown."""
    keys = ("view_date", "products", "visitor_id")
    dated_envelopes = envelopes.withColumn("view_date", utc_date("arrived_at"))
    distinct_products = count_distinct_non_empty("products").alias("distinct_products")
    return (
        with_location(
            count_views(views(dated_envelopes, *keys), *keys),
            deduplicate_lookup(lookup),
        )
        .groupBy("view_date", "location")
        .agg(*_view_and_visitor_aggs(), distinct_products)
    )


def split_counts_by_bot_label(
    product_views: DataFrame, labels: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Count known-bot views and all other views for each group that has a location."""
    bots = labels.filter("is_bot").select("visitor_id", "is_bot")
    is_bot, count = F.col("is_bot"), F.col("cnt")
    split_counts = (
        count_views(product_views, *GROUP, "visitor_id")
        .join(bots, "visitor_id", "left")
        .groupBy(*GROUP)
        .agg(
            F.sum(F.when(is_bot, 0).otherwise(count)).alias("human_views"),
            F.sum(F.when(is_bot, count).otherwise(0)).alias("bot_views"),
        )
    )
    located_counts = get_located_rows(split_counts, deduplicate_lookup(lookup))
    return located_counts.select(*GROUP, "location", "human_views", "bot_views")


def catalogue_rollup(envelopes: DataFrame) -> DataFrame:
    """Roll up views and visitors by genre (level 3), subcategory, category and total (level 0)."""
    levels = ("category", "sub_category", "genre_id")
    counts = count_views(views(envelopes, *levels, "visitor_id"), *levels, "visitor_id")
    level = (len(levels) - F.bit_count(F.grouping_id())).alias("level")
    subtotals = counts.groupingSets(
        [levels[:depth] for depth in (1, 2, 3)], *levels
    ).agg(level, *_view_and_visitor_aggs())
    # Unlike a rollup, a global aggregate returns a row even if the input is empty.
    grand_total = counts.agg(F.lit(0).alias("level"), *_view_and_visitor_aggs())
    all_levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("level", *levels, "views", "visitors")


def top_weekly_gainers(envelopes: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by week-over-week view gain, for each week after the first."""
    keys = ("week_start", "products")
    dated_envelopes = envelopes.withColumn("week_start", week_start("arrived_at"))
    product_window = Window.partitionBy("products").orderBy(F.unix_date("week_start"))
    previous_views = F.coalesce(
        F.sum("views").over(product_window.rangeBetween(-7, -7)), F.lit(0)
    )
    gains = (
        count_views(views(dated_envelopes, *keys), *keys)
        .withColumnRenamed("cnt", "views")
        .withColumn("previous_views", previous_views)
        .withColumn(
            "gain",
            F.when(non_empty("products"), F.col("views") - F.col("previous_views")),
        )
    )
    # Rank before filtering, so that the ranking has rows for every week with a view.
    ranked = top_k(gains, ["week_start"], [F.desc("gain"), "products"], k)
    first_week = ranked.agg(F.min("week_start")).scalar()
    gainers = ranked.filter((F.col("gain") > 0) & (F.col("week_start") > first_week))
    return gainers.select(
        "week_start", "rank", "products", "views", "previous_views", "gain"
    )


def count_by_listed_product(envelopes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count views per individual product and location, splitting comma-separated product lists."""
    product_ids = F.transform(
        F.split("products", ","), lambda product_id: F.trim(product_id)
    )
    exploded = count_views(views(envelopes, "products"), "products").select(
        F.explode(F.array_distinct(F.array_remove(product_ids, ""))).alias("piece"),
        "cnt",
        F.when(F.col("products").contains(","), F.col("cnt"))
        .otherwise(0)
        .alias("in_lists"),
    )
    counts = exploded.groupBy(F.col("piece").alias("products")).agg(
        F.sum("cnt").alias("views"), F.sum("in_lists").alias("list_views")
    )
    return with_location(counts, deduplicate_lookup(lookup)).select(
        F.col("products").alias("product"), "location", "views", "list_views"
    )


def find_heavy_hitters(envelopes: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the products, visitors and IP addresses that each have at least ``share`` of the views.

    A single pass builds a frequent-items sketch per field, so only sketches are shuffled.
    Their error is below a tenth of ``share``, and values within that margin below
    ``share`` may also be reported.
    """
    threshold = 0.9 * share
    max_items_tracked = math.ceil(100 / share)
    product_views = views(envelopes, "products", "visitor_id", "ipaddress")
    unpivoted = product_views.withColumnRenamed("visitor_id", "visitorId").unpivot(
        [], None, "field", "value"
    )
    frequent_items = F.expr(
        f"approx_top_k(value, {math.ceil(2 / share)}, {max_items_tracked})"
    )
    return (
        unpivoted.filter(non_empty("value"))
        .groupBy("field")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total"))
        .select("field", F.inline("frequent").alias("value", "views_estimate"), "total")
        .filter(F.col("views_estimate") >= F.col("total") * threshold)
    )
