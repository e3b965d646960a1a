"""Cluster locations by their hourly pickup profile.

Uses a custom k-means because MLlib's initialization depends on input partitioning. Profiles stay
distributed; only the centroids (a few rows of 24 values) are collected between iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, array_literal
from cabstand.schemas import PICKUP_TIME
from cabstand.storage.scratch import checkpoint

_HOURS = range(24)

# Fixed-point unit for averaging shares, so centroids do not depend on row order.
_SHARE_UNIT = 2.0**-40

Centres = Sequence[Sequence[float]]


def zone_profile_clusters(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster locations by the share of their pickups in each hour of the day.

    Every location is assigned to its nearest centroid, and a cluster's id is its lowest location
    id. Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint(_build_hourly_profiles(trips))
    centroids, cluster_ids, visited = [], [], []
    while centroids not in visited:
        visited.append(centroids)
        centroids, cluster_ids = _update_centres(
            profiles, _add_missing_centres(profiles, centroids, num_clusters)
        )
    return _assign_clusters(profiles, centroids).select(
        "pulocationid",
        "pickups",
        "peak_hour",
        F.get(array_literal(cluster_ids, "int"), "cluster").alias("cluster_id"),
        F.sqrt("squared_distance").alias("distance"),
    )


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    hourly_counts = [
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        for hour in _HOURS
    ]
    counts = F.col("counts")
    return (
        trips.filter(all_not_null(PICKUP_TIME, "pulocationid"))
        .groupBy("pulocationid", F.hour(PICKUP_TIME).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("pickups"), F.array(*hourly_counts).alias("counts"))
        .select(
            "pulocationid",
            "pickups",
            (F.array_position(counts, F.array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform(counts, lambda count: count / F.col("pickups")).alias(
                "profile"
            ),
        )
    )


def _assign_clusters(profiles: DataFrame, centroids: Centres) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the ``squared_distance`` to it."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    centroid_array = array_literal(centroids, "array<double>")
    min_distance = F.array_min("distances")
    nearest_index = (F.array_position("distances", min_distance) - 1).cast("int")
    with_distances = profiles.withColumn(
        "distances", F.transform(centroid_array, squared_distance)
    )
    return with_distances.withColumns(
        {"cluster": nearest_index, "squared_distance": min_distance}
    )


def _add_missing_centres(
    profiles: DataFrame, centroids: Centres, num_clusters: int
) -> Centres:
    """Add centroids by weighted farthest-first selection, up to a total of ``num_clusters``.

    Weighting by pickups prevents a low-volume location from getting its own cluster.
    """
    centroids = list(centroids)
    weighted_error = F.coalesce("squared_distance", F.lit(1.0)) * F.col("pickups")
    while len(centroids) < num_clusters:
        candidates = _assign_clusters(profiles, centroids).filter(weighted_error > 0)
        farthest = (
            candidates.orderBy(weighted_error.desc(), "pulocationid")
            .select("profile")
            .first()
        )
        if farthest is None:
            break
        centroids.append(farthest.profile)
    return centroids


def _update_centres(
    profiles: DataFrame, centroids: Centres
) -> tuple[Centres, list[int]]:
    """Return the mean profile and the lowest location id of each non-empty cluster."""
    cluster_stats = (
        _assign_clusters(profiles, centroids)
        .select(
            "cluster", "pulocationid", F.posexplode("profile").alias("hour", "share")
        )
        .groupBy("cluster", "hour")
        .agg(
            F.min("pulocationid").alias("name"),
            (F.sum((F.col("share") / _SHARE_UNIT).cast("long")) / F.count("*")).alias(
                "units"
            ),
        )
    )
    means = {
        (row.name, row.hour): row.units * _SHARE_UNIT for row in cluster_stats.collect()
    }
    cluster_ids = sorted({cluster_id for cluster_id, _ in means})
    return [
        [means[cluster_id, hour] for hour in _HOURS] for cluster_id in cluster_ids
    ], cluster_ids
