"""Predict each visitor's probability of making a purchase in the next week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty
from footfall.functions.time import DAY, period_index
from footfall.functions.user_agents import is_bot_user_agent
from footfall.models.classifier import score_visitors
from footfall.models.holdout import Cutoff
from footfall.operators.events import (
    ADD_TO_CART,
    CHECKOUT,
    PURCHASE,
    SEAT_MAP,
    context_field,
    count_events,
    count_view_events,
)
from footfall.storage.scratch import materialize

_HORIZON_DAYS = 7


def aggregate_daily_activity(envelopes: DataFrame) -> DataFrame:
    """Aggregate activity counts per visitor and ``day``."""
    envelope_metrics = {
        "envelopes": F.lit(1),
        "views": count_view_events(),
        "seat_maps": count_events(SEAT_MAP),
        "carts": count_events(ADD_TO_CART),
        "checkouts": count_events(CHECKOUT),
        "purchases": count_events(PURCHASE),
        "logged_in": non_empty(context_field("user_id")),
        "declared_bot": is_bot_user_agent(context_field("user_agent")),
    }
    visitor_id = context_field("visitor_id")
    return (
        envelopes.filter(non_empty(visitor_id))
        .groupBy(visitor_id, period_index("arrived_at", DAY).alias("day"))
        .agg(
            *[
                F.sum(value.cast("bigint")).alias(name)
                for name, value in envelope_metrics.items()
            ]
        )
    )


def _build_features(activity_df: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Build visitor features as of the cutoff. Weekly rates keep different cutoffs comparable."""
    num_weeks = max(cutoff.known_days, 1) / 7
    rate_cols = ("envelopes", "views", "seat_maps", "carts", "checkouts", "purchases")
    return (
        activity_df.filter(F.col("day") < cutoff.day)
        .groupBy("visitor_id")
        .agg(
            *[F.log1p(F.sum(name) / num_weeks).alias(name) for name in rate_cols],
            F.log1p(F.count("*") / num_weeks).alias("active_days"),
            F.log(cutoff.day - F.max("day")).alias("days_away"),
            ((F.sum("carts") + F.sum("purchases")) / (F.sum("envelopes") + 5)).alias(
                "intent"
            ),
            (F.sum("logged_in") / F.sum("envelopes")).alias("logged_in"),
            (F.sum("declared_bot") / F.sum("envelopes")).alias("declared_bot"),
        )
    )


def _add_purchase_label(
    visitors_df: DataFrame, activity_df: DataFrame, cutoff: Cutoff, label_col: str
) -> DataFrame:
    """Flag the visitors who have a purchase in ``activity_df`` at or after the cutoff."""
    purchases_df = activity_df.filter(
        (F.col("day") >= cutoff.day) & (F.col("purchases") > 0)
    )
    buyers_df = purchases_df.select(
        "visitor_id", F.lit(True).alias(label_col)
    ).distinct()
    return visitors_df.join(buyers_df, "visitor_id", "left").fillna(False, [label_col])


def score_purchase_propensity(envelopes: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Return each known visitor's ``score`` at the cutoff and whether they ``bought`` afterwards.

    Training labels come from the week before the cutoff, and training features from the
    activity before that week. With less than two weeks of history, it is split in half instead.
    """
    activity_df = materialize(aggregate_daily_activity(envelopes), "activity")
    history_df = activity_df.filter(F.col("day") < cutoff.day)
    train_cutoff = cutoff.earlier(min(_HORIZON_DAYS, cutoff.known_days // 2))
    train_df = _add_purchase_label(
        _build_features(history_df, train_cutoff), history_df, train_cutoff, "label"
    )
    scores_df = score_visitors(train_df, _build_features(history_df, cutoff))
    return _add_purchase_label(scores_df, activity_df, cutoff, "bought")
