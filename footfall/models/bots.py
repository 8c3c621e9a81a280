"""Score visitors as bot or human with a classifier trained on manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty
from footfall.functions.time import MINUTE, period_index
from footfall.functions.user_agents import is_bot_user_agent
from footfall.models.classifier import score_visitors
from footfall.operators.events import (
    ADD_TO_CART,
    PURCHASE,
    context_field,
    count_events,
    count_view_events,
)
from footfall.storage.scratch import materialize


def build_traffic_features(envelopes: DataFrame) -> DataFrame:
    """Build per-visitor features for traffic volume, request rate, event mix and client context."""
    envelope_metrics = {
        "envelopes": F.lit(1),
        "entries": count_events(),
        "views": count_view_events(),
        "buying": count_events(ADD_TO_CART, PURCHASE),
        "logged_in": non_empty(context_field("user_id")),
        "referred": non_empty(context_field("referer")),
        "declared": is_bot_user_agent(context_field("user_agent")),
    }
    visitor_id = context_field("visitor_id")
    per_minute_df = (
        envelopes.filter(non_empty(visitor_id))
        .groupBy(visitor_id, period_index("arrived_at", MINUTE))
        .agg(
            *[
                F.sum(value.cast("bigint")).alias(name)
                for name, value in envelope_metrics.items()
            ]
        )
    )
    envelope_count = F.sum("envelopes")
    smoothed_event_count = F.sum("entries") + 1
    return per_minute_df.groupBy("visitor_id").agg(
        F.log(envelope_count).alias("volume"),
        F.log(F.avg("envelopes")).alias("mean_pace"),
        F.log(F.max("envelopes")).alias("peak_pace"),
        F.log(smoothed_event_count / envelope_count).alias("envelope_size"),
        (F.sum("views") / smoothed_event_count).alias("view_share"),
        (F.sum("buying") / smoothed_event_count).alias("buying_share"),
        (F.sum("logged_in") / envelope_count).alias("logged_in_share"),
        (F.sum("referred") / envelope_count).alias("referred_share"),
        (F.sum("declared") / envelope_count).alias("declared_share"),
    )


def score_bots(envelopes: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return each visitor's bot probability, training on the non-null labels in ``verdicts_df``."""
    features_df = materialize(build_traffic_features(envelopes), "bot-features")
    labels_df = verdicts_df.select(
        "visitor_id", F.col("is_bot").alias("label")
    ).dropna()
    return score_visitors(features_df.join(labels_df, "visitor_id"), features_df)
