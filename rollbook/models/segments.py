"""Engagement segmentation of external learners using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    IS_COMPLETED,
    IS_LEARNER,
    IS_MOBILE,
    IS_NEVER_STARTED,
)
from rollbook.functions.sql import aliased_columns
from rollbook.sources.scratch import materialize, run_concurrently

_FEATURES = ("ln(enrollments)", "completed_share", "idle_share", "mobile_share")


def segment_learners(
    rows: DataFrame, segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster learners by enrollment count and completed, never-started and mobile shares.

    All four features are standardized. Many learners have identical feature vectors, so k-means
    runs on the distinct vectors, weighted by learner count. The best of ``num_runs`` fits with
    different seeds is used.
    """
    feature_aggs = aliased_columns(
        enrollments="count(*)",
        completed_share=f"count_if({IS_COMPLETED}) / count(*)",
        idle_share=f"count_if({IS_NEVER_STARTED}) / count(*)",
        mobile_share=f"count_if({IS_MOBILE}) / count(*)",
    )
    learners = materialize(
        rows.filter(IS_LEARNER).groupBy("username").agg(*feature_aggs)
    )
    stats = learners.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in _FEATURES)
    ).first()
    scaled = [
        (F.expr(x) - mean) / sd
        for x, (mean, sd) in zip(_FEATURES, stats)
        if sd and sd > 1e-12
    ]
    if not scaled:
        return learners.withColumn("segment", F.lit(0))

    features_df = learners.withColumn("features", array_to_vector(F.array(*scaled)))
    points = materialize(features_df.groupBy("features").count())
    models = run_concurrently(
        *(partial(_fit_kmeans, points, segments, seed) for seed in range(num_runs))
    )
    return min(models, key=_model_sort_key).transform(features_df).drop("features")


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", seed=seed, tol=1e-2
    )
    return kmeans.fit(points)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Order models by most non-empty clusters, then by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
