"""Cluster creeks by species composition to help choose comparable index creeks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import SPECIES
from creektally.execution import materialize
from creektally.functions.numbers import row_sum, deterministic_sum
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import drop_null_rows
from creektally.sources.snapshot import load_all

_CREEKS_PER_TASK = 100_000


def build_species_profiles(
    surveys: DataFrame, live_fish: DataFrame, min_sightings: int = 20
) -> DataFrame:
    """Compute species shares for each creek with at least ``min_sightings`` of known species."""
    species = F.col("strLiveSpecies")
    counts_by_survey = live_fish.groupBy(F.col("parentglobalid").alias("globalid")).agg(
        *(F.count_if(species == name).alias(name) for name in SPECIES)
    )
    joined = drop_null_rows(surveys, "strStream").join(counts_by_survey, "globalid")
    counts_by_creek = sum_by(joined, ["strStream"], SPECIES).withColumn(
        "sightings", row_sum(*SPECIES)
    )
    return counts_by_creek.filter(F.col("sightings") >= min_sightings).withColumns(
        {name: F.col(name) / F.col("sightings") for name in SPECIES}
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each profile a k-means cluster (``run_type``) and squared distance to its centroid."""
    profiles = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*SPECIES))
    )
    creek_count = profiles.count()
    if creek_count == 0:
        clustered = profiles.withColumn("run_type", F.lit(0))
    else:
        # Seeded initialization depends on partitioning and row order, so derive both from the data.
        repartitioned = profiles.repartition(
            creek_count // _CREEKS_PER_TASK + 1, "strStream"
        )
        # The default solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="run_type"
        )
        clustered = k_means.fit(
            repartitioned.sortWithinPartitions("strStream")
        ).transform(profiles)

    centroids = clustered.groupBy("run_type").agg(
        *(
            (deterministic_sum(name) / F.count("*")).alias(f"mean_{name}")
            for name in SPECIES
        )
    )
    squared_distance = row_sum(
        *((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in SPECIES)
    )
    return clustered.join(F.broadcast(centroids), "run_type").select(
        "strStream", "sightings", "run_type", squared_distance.alias("squared_distance")
    )


def creek_run_type_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster creeks with enough sightings into four run types."""
    return cluster_profiles(
        build_species_profiles(*load_all(spark, folder, "surveys", "live_fish"))
    )
