"""Visitor journey analytics: transitions, funnels, attribution and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rows import stack_rows
from footfall.functions.text import count_distinct_non_empty, non_empty
from footfall.functions.time import MINUTE, WEEK, to_micros, week_start
from footfall.functions.urls import referer_host
from footfall.operators.counts import count_views
from footfall.operators.events import (
    ADD_TO_CART,
    EVENT_ORDER,
    PURCHASE,
    context_field,
    count_events,
    explode_events,
    views,
)
from footfall.operators.timelines import build_history_buckets, with_previous_value
from footfall.storage.scratch import materialize


def _count_transitions(
    events: DataFrame, column: str, max_gap: timedelta, buckets: list[Column]
) -> DataFrame:
    """Count visitor transitions from one value of ``column`` (``source``) to the next (``target``).

    ``source`` is null if there is no previous event within ``max_gap``.
    """
    valid_events = events.filter(non_empty("visitor_id") & non_empty(column))
    lagged = with_previous_value(
        valid_events, "visitor_id", EVENT_ORDER, F.struct("arrived_at", column), buckets
    )
    gap_micros = F.unix_micros("arrived_at") - F.unix_micros("previous.arrived_at")
    source = F.when(gap_micros <= to_micros(max_gap), F.col("previous")[column])
    return count_views(lagged, source.alias("source"), F.col(column).alias("target"))


def count_page_transitions(
    envelopes: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count page transitions. Entries have a null ``from_page`` and exits a null ``to_page``."""
    events = explode_events(envelopes, "visitor_id", "page_name", *EVENT_ORDER)
    transitions = _count_transitions(
        events, "page_name", max_gap, build_history_buckets(envelopes)
    )
    source = F.col("source")
    target = F.col("target")
    count = F.col("cnt")
    null_page = F.lit(None).cast("string")
    # A page's exit count is its incoming transitions minus its outgoing transitions.
    transition_rows = stack_rows(
        (source, target, count),
        (target, null_page, count),
        (source, null_page, F.when(source.isNotNull(), -count)),
    )
    from_page_total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return (
        transitions.select(transition_rows.alias("from_page", "to_page", "transitions"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("transitions").alias("transitions"))
        .filter("transitions > 0")
        .withColumn("share", F.col("transitions") / from_page_total)
    )


def count_product_transitions(
    envelopes: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count consecutive views from a ``source`` product to a different ``target`` as ``weight``."""
    product_views = views(envelopes, "visitor_id", "products", *EVENT_ORDER)
    transitions = _count_transitions(
        product_views, "products", max_gap, build_history_buckets(envelopes)
    )
    return transitions.filter(F.col("source") != F.col("target")).withColumnRenamed(
        "cnt", "weight"
    )


def compute_conversion_funnel(envelopes: DataFrame) -> DataFrame:
    """Count the visitors who viewed each product, then added it to the cart, then bought it.

    A visitor completed the funnel if any cart event falls between their first view
    and their last purchase, so no timeline needs sorting. One aggregation reduces the
    views and purchases to those two bounds and keeps a separate row per cart event.
    Adaptive query execution can then split a hot visitor's cart events in the join.
    """
    join_keys = ["visitor_id", "products"]
    event_name = F.col("event_name")
    position = F.struct(*EVENT_ORDER)
    cart = F.col("cart")
    # An event can be both a view and a cart event.
    stage_rows = stack_rows(
        (
            F.lit(None),
            F.when(F.col("is_view"), position),
            F.when(event_name == PURCHASE, position),
        ),
        (F.when(event_name == ADD_TO_CART, position), F.lit(None), F.lit(None)),
    )
    funnel_events = materialize(
        explode_events(envelopes, *join_keys, *EVENT_ORDER, "event_name", "is_view")
        .filter(non_empty("visitor_id") & non_empty("products"))
        .select(*join_keys, stage_rows.alias("cart", "view", "purchase"))
        .filter(F.coalesce(cart, "view", "purchase").isNotNull())
        .groupBy(*join_keys, cart)
        .agg(
            F.min("view").alias("first_view"), F.max("purchase").alias("last_purchase")
        ),
        "funnel",
    )
    viewers = funnel_events.filter(F.col("first_view").isNotNull()).drop("cart")
    cart_visitors = (
        funnel_events.select(*join_keys, cart)
        .join(viewers, join_keys)
        .filter(cart > F.col("first_view"))
        # Grouping directly by the join keys would reuse the join's partitioning and
        # prevent skewed partitions from being split.
        .select(
            F.struct(*join_keys).alias("pair"),
            (cart < F.col("last_purchase")).alias("bought"),
        )
        .groupBy("pair")
        .agg(F.some("bought").alias("bought"))
        .select("pair.products", F.lit(True).alias("carted"), "bought")
    )
    return (
        viewers.select("products", F.lit(True).alias("viewed"))
        .unionByName(cart_visitors, allowMissingColumns=True)
        .groupBy("products")
        .agg(
            F.count_if("viewed").alias("viewers"),
            F.count_if("carted").alias("carters"),
            F.count_if("bought").alias("buyers"),
        )
    )


def attribute_purchases(
    envelopes: DataFrame, own_host: str, lookback: timedelta = WEEK
) -> DataFrame:
    """Count purchases and buyers per external referrer host, using last-touch attribution.

    ``host`` is null for purchases with no external referral within ``lookback``.
    """
    host = F.col("host")
    visitor_id = F.col("visitor_id")
    is_touch = ~host.isin("", own_host) & (visitor_id != "")
    touch = F.when(is_touch, F.struct("envelope_id", "arrived_at", host))
    activity = materialize(
        envelopes.select(
            F.coalesce(context_field("visitor_id"), F.lit("")).alias("visitor_id"),
            "arrived_at",
            "envelope_id",
            referer_host(context_field("referer")).alias("host"),
            count_events(PURCHASE).alias("purchases"),
        )
        .filter(is_touch | (F.col("purchases") > 0))
        .groupBy(visitor_id, "arrived_at")
        .agg(F.max(touch).alias("touch"), F.sum("purchases").alias("purchases")),
        "touches",
    )
    last_touch = F.coalesce("touch", "previous")
    touch_age = F.unix_micros("arrived_at") - F.unix_micros(last_touch["arrived_at"])
    return (
        with_previous_value(activity, "visitor_id", ["arrived_at"], F.col("touch"))
        .filter("purchases > 0")
        .groupBy(
            F.when(touch_age <= to_micros(lookback), last_touch["host"]).alias("host")
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct_non_empty(visitor_id).alias("buyers"),
        )
    )


def compute_cohort_retention(envelopes: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by the week of their first view."""
    active_weeks = (
        views(envelopes, "visitor_id", "arrived_at")
        .filter(non_empty("visitor_id"))
        .select("visitor_id", week_start("arrived_at").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor_id")))
    )
    weeks_later = (
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        active_weeks.groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )
