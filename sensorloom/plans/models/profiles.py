"""Cluster rooms by the shape of their daily temperature profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    sqrt,
    when,
)

from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.plans.analytics.values import get_distinct_values
from sensorloom.runtime.concurrent import run_concurrently
from sensorloom.runtime.scratch import checkpoint
from sensorloom.schemas import DOUBLE, INT, LONG, struct
from sensorloom.sinks.table_set import Table, TableSet

SLOT_HOURS = 3
SLOTS = tuple(f"from_{hour:02d}h" for hour in range(0, 24, SLOT_HOURS))

CENTROIDS = "cluster_centres"
CENTROID_TABLES = {
    CENTROIDS: Table(
        struct(cluster_id=INT, sensors=LONG, **dict.fromkeys(SLOTS, DOUBLE))
    )
}

# k-means only finds a local optimum, so keep the best of several seeded runs.
RESTARTS = 10

# Round well below sensor precision so that equal profiles match despite floating-point error.
_DECIMALS = 10


def build_daily_profiles(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Return the mean-centred average of each slot for sensors with values in all ``SLOTS``."""
    slot = floor(F.hour("message_date") / SLOT_HOURS)
    slot_means_df = (
        get_distinct_values(readings, plot_labels, ["Celsius"])
        .groupBy("sensor_id")
        .agg(
            count("*").alias("value_count"),
            *(
                avg(when(slot == index, col("value"))).alias(name)
                for index, name in enumerate(SLOTS)
            ),
        )
    )
    profile_mean = sum(col(name) for name in SLOTS) / len(SLOTS)
    centred_columns = {
        name: F.round(col(name) - profile_mean, _DECIMALS) for name in SLOTS
    }
    return filter_not_null(slot_means_df, *SLOTS).withColumns(centred_columns)


def cluster_profiles(
    profiles_df: DataFrame, output_path: str, num_clusters: int = 4
) -> DataFrame:
    """Write the centroids and return each sensor's cluster and distance to its centroid."""
    clustered_df = _assign_clusters(checkpoint(profiles_df), num_clusters)
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("sensors"), *(avg(name).alias(name) for name in SLOTS)
    )
    output = TableSet(profiles_df.sparkSession, output_path, CENTROID_TABLES)
    output.commit(replace={CENTROIDS: centroids_df})

    saved_centroids_df = output.read(CENTROIDS).withColumnsRenamed(
        {name: f"centre_{name}" for name in SLOTS}
    )
    distance = sqrt(sum((col(name) - col(f"centre_{name}")) ** 2 for name in SLOTS))
    return lookup_join(
        clustered_df, saved_centroids_df, ["cluster_id"], "inner"
    ).select(
        "sensor_id", "value_count", "cluster_id", distance.alias("centre_distance")
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``. With at most ``num_clusters`` distinct profiles, each is a cluster."""
    distinct_profiles = profiles_df.select(*SLOTS).distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        centroids = lit([list(profile) for profile in sorted(distinct_profiles)]).cast(
            "array<array<double>>"
        )
        position = array_position(centroids, array(*SLOTS))
        return profiles_df.withColumn("cluster_id", (position - 1).cast("int"))

    features_df = VectorAssembler(
        inputCols=list(SLOTS), outputCol="features"
    ).transform(profiles_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed)
        return kmeans.setPredictionCol("cluster_id").fit(features_df)

    models = run_concurrently(
        profiles_df.sparkSession, fit_kmeans, range(RESTARTS)
    ).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
