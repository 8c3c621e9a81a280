"""Logistic regression classifier used to score visitors."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.storage.scratch import cached

_REGULARIZATION = 0.02


def score_visitors(labeled_df: DataFrame, visitors_df: DataFrame) -> DataFrame:
    """Train on the boolean ``label`` column and return each visitor's probability as ``score``.

    Every column of ``visitors_df`` except ``visitor_id`` is a numeric feature. If either class
    is missing from ``labeled_df``, no model is trained and all visitors get the smoothed prior.
    """
    feature_cols = [name for name in visitors_df.columns if name != "visitor_id"]
    features = array_to_vector(
        F.array(*[F.col(c).cast("double") for c in feature_cols])
    ).alias("features")
    with cached(labeled_df.select(features, F.col("label").cast("double"))) as train_df:
        num_examples, num_positives = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            prior = (num_positives + 1) / (num_examples + 2)
            return visitors_df.select("visitor_id", F.lit(prior).alias("score"))
        model = LogisticRegression(regParam=_REGULARIZATION, maxIter=50, tol=1e-4).fit(
            train_df
        )
    predictions_df = model.transform(visitors_df.select("visitor_id", features))
    return predictions_df.select(
        "visitor_id", vector_to_array("probability")[1].alias("score")
    )
