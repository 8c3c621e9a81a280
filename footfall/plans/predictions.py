"""Models trained on the stored history, with the most recent data held out for evaluation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.bots import score_bots
from footfall.models.forecast import forecast_views
from footfall.models.holdout import Cutoff
from footfall.models.propensity import score_purchase_propensity
from footfall.models.recommendations import recommend_products
from footfall.models.segments import segment_visitors
from footfall.sources.tables import Tables

LABEL_HOLDOUT_START = datetime(2025, 3, 21, tzinfo=UTC)


def bot_scores(
    spark: SparkSession, data_dir: str, held_out_from: datetime = LABEL_HOLDOUT_START
) -> DataFrame:
    """Score each visitor's bot probability, training on manual labels before ``held_out_from``."""
    tables = Tables(spark, data_dir)
    train_labels = tables.read("visitor_labels").filter(
        F.col("reviewed_at") < held_out_from
    )
    return score_bots(tables.history(), train_labels)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's purchase probability and actual outcome for the final week of data."""
    history = Tables(spark, data_dir).history()
    return score_purchase_propensity(history, Cutoff.before_last_week(history))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per visitor, training on views before the final week."""
    history = Tables(spark, data_dir).history()
    return recommend_products(Cutoff.before_last_week(history).before(history))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into eight segments by the subcategories they view."""
    return segment_visitors(Tables(spark, data_dir).history())


def hourly_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views per category for the final week of data."""
    history = Tables(spark, data_dir).history()
    return forecast_views(history, Cutoff.before_last_week(history))
