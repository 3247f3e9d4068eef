"""k-means clustering on recency, frequency and monetary value (RFM), used to validate the rule-based segments."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    sqrt,
)

from cohortlake.plans.tables import Star
from cohortlake.reports.rfm import SEGMENTS, with_rfm_scores, build_rfm_snapshots
from cohortlake.session import materialize

log = logging.getLogger(__name__)

# Clustering has converged once at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.02

_FEATURE_EXPRS = {"r": "double(recency)", "f": "ln(frequency)", "m": "ln(monetary)"}

Centroids = dict[int, list[float]]


def cluster_customers(star: Star, month: str) -> DataFrame:
    """Return each scored customer with their segment, ``cluster_no`` and ``distance`` to the cluster centroid.

    Lloyd's algorithm is initialized from the segments, which ``pyspark.ml``'s ``KMeans`` does not support. No
    iteration increases the squared error, so the clusters fit at least as well as the segments. Each cluster number
    identifies its initial segment, and the result does not depend on a seed or on partitioning. Each iteration is a
    single aggregation.
    """
    features_df = materialize(
        _standardize_features(
            with_rfm_scores(build_rfm_snapshots(star.sales, [month]))
        ),
        "points",
    )
    if features_df.isEmpty():
        return features_df.selectExpr(
            "customer_id_std", "segment", "0 as cluster_no", "0d as distance"
        )
    segment_index = array_position(lit(list(SEGMENTS)), features_df.segment) - 1
    assignment = _nearest_centroid(
        _update_centroids(features_df, segment_index, segment_index)[0]
    )
    centroids, _ = _update_centroids(features_df, assignment, assignment)
    while True:
        next_centroids, reassigned_fraction = _update_centroids(
            features_df, _nearest_centroid(centroids), assignment
        )
        log.debug("k-means: %.1f%% of customers would move", 100 * reassigned_fraction)
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        assignment = _nearest_centroid(centroids)
        centroids = next_centroids
    clustered_df = features_df.withColumn("cluster_no", assignment.cast("int"))
    distance = sqrt(F.expr(f"{_squared_distances(centroids)}[cluster_no]"))
    return clustered_df.select(
        "customer_id_std", "segment", "cluster_no", distance.alias("distance")
    )


def _standardize_features(customers_df: DataFrame) -> DataFrame:
    stats_exprs = (
        f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
        for expr in _FEATURE_EXPRS.values()
    )
    z_score_exprs = (
        (
            f"({expr} - {mean!r}d) / {stddev!r}d as {feature}"
            if has_variance
            else f"0d as {feature}"
        )
        for (feature, expr), (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRS.items(), customers_df.selectExpr(*stats_exprs).first()
        )
    )
    return customers_df.selectExpr("customer_id_std", "segment", *z_score_exprs)


def _update_centroids(
    features_df: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroids under ``assignment`` and the fraction of points reassigned since ``prev_assignment``."""
    aggregates = (
        array(*map(avg, _FEATURE_EXPRS)),
        count("*"),
        F.expr("count_if(number != previous)"),
    )
    assigned_df = features_df.select(
        *_FEATURE_EXPRS, assignment.alias("number"), prev_assignment.alias("previous")
    )
    cluster_ids, means, sizes, reassigned_counts = zip(
        *assigned_df.groupBy("number").agg(*aggregates).collect()
    )
    return dict(zip(cluster_ids, means)), sum(reassigned_counts) / sum(sizes)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = F.expr(_squared_distances(centroids))
    return array_position(distances, array_min(distances)) - 1


def _squared_distances(centroids: Centroids) -> str:
    """Build a SQL array expression of a point's squared distance to each centroid, with null for empty clusters."""

    def build_distance_expr(cluster_id: int) -> str:
        squared_diffs = (
            f"pow({feature} - {coordinate!r}d, 2)"
            for feature, coordinate in zip(
                _FEATURE_EXPRS, centroids.get(cluster_id, ())
            )
        )
        return " + ".join(squared_diffs) or "null"

    return f"array({', '.join(map(build_distance_expr, range(len(SEGMENTS))))})"
