"""Audience analysis: genre reach, genre overlap and location suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.sketches import estimate_distinct_count, hll_sketch
from footfall.functions.text import non_empty
from footfall.functions.time import utc_date
from footfall.operators.counts import count_views
from footfall.operators.events import views
from footfall.operators.locations import deduplicate_lookup, with_location
from footfall.operators.ranking import top_k
from footfall.storage.scratch import materialize

_SIGNATURE_SIZE = 256
_LG_NOMINAL_ENTRIES = 12


def compute_daily_reach(envelopes: DataFrame) -> DataFrame:
    """Compute ``views`` and an HLL ``sketch`` of visitors per day and genre.

    Each day with any traffic also gets a row with a null genre, so that the
    summaries record the latest date with traffic.
    """
    dated_envelopes = envelopes.withColumn("view_date", utc_date("arrived_at"))
    daily_reach = (
        views(dated_envelopes, "view_date", "genre_id", "visitor_id")
        .filter(non_empty("genre_id") & non_empty("visitor_id"))
        .groupBy("view_date", "genre_id")
        .agg(F.count("*").alias("views"), hll_sketch("visitor_id").alias("sketch"))
    )
    return daily_reach.unionByName(
        dated_envelopes.select("view_date").distinct(), allowMissingColumns=True
    )


def compute_trailing_reach(daily_reach: DataFrame, days: int = 7) -> DataFrame:
    """Compute views and estimated visitors per genre over the ``days`` ending on each ``end_date``."""
    max_date = daily_reach.agg(F.max("view_date")).scalar()
    end_dates = F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda offset: F.date_add("view_date", offset),
    )
    return (
        daily_reach.filter(F.col("genre_id").isNotNull())
        .withColumn("end_date", F.explode(end_dates))
        .filter(F.col("end_date") <= max_date)
        .groupBy("end_date", "genre_id")
        .agg(
            F.sum("views").alias("views"),
            estimate_distinct_count("sketch").alias("visitors_estimate"),
        )
    )


def find_overlapping_genres(
    envelopes: DataFrame, min_overlap: float = 0.2, min_visitors: int = 5
) -> DataFrame:
    """Find genre pairs whose audiences have a Jaccard similarity of at least ``min_overlap``.

    Similarity is estimated with theta sketches, which are exact up to 4,096 visitors and have
    a standard error below 0.008 beyond that. To avoid false negatives from this error, pairs
    up to 0.04 below ``min_overlap`` may also be reported.
    """
    genre_visitors = materialize(
        views(envelopes, "genre_id", "visitor_id")
        .filter(non_empty("genre_id") & non_empty("visitor_id"))
        .select("genre_id", F.xxhash64("visitor_id").alias("visitor"))
        .distinct(),
        "audiences",
    )
    sketch = F.theta_sketch_agg("visitor", _LG_NOMINAL_ENTRIES)
    genre_stats = materialize(
        genre_visitors.groupBy("genre_id")
        .agg(F.count("*").alias("size"), sketch.alias("sketch"))
        .filter(F.col("size") >= min_visitors),
        "genres",
    )
    sketches = genre_stats.drop("size")
    union = F.theta_union("sketch_a", "sketch_b", _LG_NOMINAL_ENTRIES)
    # Restrict the intersection to the union's sample so that their errors cancel out.
    intersection = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), union
    )
    jaccard = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    return (
        _find_candidate_pairs(
            genre_visitors, genre_stats.drop("sketch"), min_overlap, min_visitors
        )
        .join(sketches.toDF("genre_id_a", "sketch_a"), "genre_id_a")
        .join(sketches.toDF("genre_id_b", "sketch_b"), "genre_id_b")
        .select("genre_id_a", "genre_id_b", jaccard.alias("overlap_estimate"))
        .filter(F.col("overlap_estimate") >= min_overlap - 0.04)
    )


def _find_candidate_pairs(
    genre_visitors: DataFrame,
    audience_sizes: DataFrame,
    min_overlap: float,
    min_visitors: int,
) -> DataFrame:
    """Find pairs of genres with similar audience sizes whose signatures share a visitor.

    A signature is a genre's bottom-k visitor hashes, so this join does not grow with
    traffic. Overlapping genres share at least n of these hashes, so n - 1 can be dropped
    from each signature without losing the pair (prefix filtering). Dropping the most
    frequent visitors stops crawlers from making every pair of genres a candidate.
    """
    signatures = top_k(genre_visitors, ["genre_id"], ["visitor"], _SIGNATURE_SIZE).join(
        audience_sizes, "genre_id"
    )
    size = F.col("size")
    # The first bound is guaranteed for small audiences. Once a union exceeds the signature
    # size, assume that at least a third of the expected number of visitors is shared.
    min_shared = F.least(
        F.ceil(
            F.greatest(size, (size + min_visitors) / (1 + min_overlap)) * min_overlap
            - 1e-9
        ),
        F.lit(max(1, int(_SIGNATURE_SIZE * min_overlap / 3))),
    )
    frequency_window = Window.partitionBy("genre_id").orderBy(
        F.desc("spread"), "visitor"
    )
    pruned_signatures = (
        signatures.withColumn(
            "spread", F.count("*").over(Window.partitionBy("visitor"))
        )
        .withColumn("position", F.row_number().over(frequency_window))
        .filter(F.col("position") >= min_shared)
        .select("visitor", "genre_id", "size")
    )
    return (
        pruned_signatures.toDF("visitor", "genre_id_a", "size_a")
        .join(pruned_signatures.toDF("visitor", "genre_id_b", "size_b"), "visitor")
        .filter(F.col("genre_id_a") < F.col("genre_id_b"))
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_overlap
        )
        .select("genre_id_a", "genre_id_b")
        .distinct()
    )


def suggest_locations(envelopes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest a location for each viewed product that has none in the lookup.

    Each viewer of the product gets one vote, for the location where they viewed the
    most distinct products, so a crawler has the same weight as any other visitor.
    ``confidence`` is the top location's share of the votes. A product whose viewers
    viewed no product with a known location gets a null suggestion.
    """
    keys = ("visitor_id", "products")
    view_counts = count_views(
        views(envelopes, *keys).filter(non_empty("products")), *keys
    )
    enriched_counts = materialize(
        with_location(view_counts, deduplicate_lookup(lookup)), "placed-views"
    )
    location = F.col("location")
    visitor_locations = (
        enriched_counts.filter(non_empty("visitor_id") & location.isNotNull())
        .groupBy("visitor_id", "location")
        .agg(F.count("*").alias("products"), F.sum("cnt").alias("views"))
    )
    top_locations = top_k(
        visitor_locations,
        ["visitor_id"],
        [F.desc("products"), F.desc("views"), location],
        1,
    )
    vote_counts = (
        enriched_counts.filter(location.isNull())
        .drop("location")
        .join(top_locations.select("visitor_id", "location"), "visitor_id", "left")
        .groupBy("products", "location")
        .agg(F.count(location).alias("votes"), F.sum("cnt").alias("views"))
    )
    most_voted = F.min(F.struct((-F.col("votes")).alias("fewer_votes"), location))
    return vote_counts.groupBy("products").agg(
        F.sum("views").alias("views"),
        most_voted["location"].alias("suggested_location"),
        F.max("votes").alias("votes"),
        F.try_divide(F.max("votes"), F.sum("votes")).alias("confidence"),
    )
