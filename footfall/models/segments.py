"""Cluster visitors by the subcategories they view."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty
from footfall.operators.counts import count_views
from footfall.operators.events import views
from footfall.operators.ranking import with_position
from footfall.operators.skew import salted_join
from footfall.storage.scratch import new_folder, temporary_tables

_MAX_ATTEMPTS = 20
# Type tag of a sparse vector in Spark's VectorUDT storage format.
_SPARSE_VECTOR_TYPE = 0


def segment_visitors(envelopes: DataFrame, k: int = 8, num_runs: int = 2) -> DataFrame:
    """Assign each visitor a ``segment`` from 0 to ``k - 1`` by running k-means on their profiles.

    A profile is a sparse vector of the visitor's share of views in each subcategory. The
    lowest-cost model out of ``num_runs`` is used. If there are at most ``k`` distinct
    profiles, each gets its own segment.
    """
    keys = ("visitor_id", "sub_category")
    views_df = views(envelopes, *keys).filter(
        non_empty("visitor_id") & non_empty("sub_category")
    )
    with temporary_tables(envelopes.sparkSession) as materialize_temp:
        profiles_df = _to_sparse_vectors(
            _build_visitor_profiles(
                materialize_temp(count_views(views_df, *keys)), materialize_temp
            )
        )
    sample_digests = sorted(
        row.digest for row in profiles_df.select("digest").distinct().head(k + 1)
    )
    if len(sample_digests) <= k:
        segment = (
            F.array_position(
                F.lit(sample_digests).cast("array<string>"), F.col("digest")
            )
            - 1
        )
        return profiles_df.select(
            "visitor_id", segment.cast("int").alias("segment"), "views"
        )
    models = list(
        islice(_fit_nonempty_clusterings(profiles_df.select("features"), k), num_runs)
    )
    if not models:
        raise RuntimeError(f"{_MAX_ATTEMPTS} runs of k-means all left a segment empty")
    predictions_df = min(
        models, key=lambda model: model.summary.trainingCost
    ).transform(profiles_df)
    return predictions_df.select(
        "visitor_id", F.col("prediction").alias("segment"), "views"
    )


def _fit_nonempty_clusterings(features_df: DataFrame, k: int) -> Iterator[KMeansModel]:
    """Yield k-means models for successive seeds, skipping any with an empty cluster.

    On small or heavily skewed data, k-means|| can find fewer than ``k`` initial centres.
    When that happens, the next attempt uses more initialization steps.
    """
    init_steps = 2
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=k, seed=seed, initSteps=init_steps, maxIter=100, tol=1e-3).fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            yield model
        else:
            init_steps += k


def _build_visitor_profiles(
    counts_df: DataFrame, materialize_temp: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each visitor's ``views``, sparse vector struct (``features``) and its ``digest``."""
    viewer_counts_df = counts_df.groupBy("sub_category").agg(
        F.count("*").alias("viewers")
    )
    feature_index_df = materialize_temp(
        with_position(viewer_counts_df, [], "viewers", "sub_category")
    )
    entry = F.struct((F.col("position") - 1).cast("int").alias("axis"), "cnt")
    features = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        F.lit(feature_index_df.count()).alias("size"),
        F.col("entries.axis").alias("indices"),
        F.transform("entries.cnt", lambda count: count / F.col("views")).alias(
            "values"
        ),
    )
    return (
        salted_join(
            counts_df, feature_index_df, ["sub_category"], "viewers", ["visitor_id"]
        )
        .groupBy("visitor_id")
        .agg(
            F.sum("cnt").alias("views"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select(
            "visitor_id",
            "views",
            F.sha2(F.to_json(features), 256).alias("digest"),
            features.alias("features"),
        )
    )


def _to_sparse_vectors(profiles_df: DataFrame) -> DataFrame:
    """Convert the ``features`` struct to a sparse vector with a Parquet round trip.

    Spark has no built-in function that builds a sparse vector, but the reader can load the
    stored struct as a ``VectorUDT``.
    """
    spark = profiles_df.sparkSession
    path = f"{new_folder(spark, 'profiles')}/rows"
    profiles_df.write.parquet(path)
    schema = profiles_df.drop("features").schema.add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)
