"""Map layers on a longitude/latitude grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.analytics.redds import get_geolocated_redds
from creektally.codes import YES
from creektally.execution import materialize
from creektally.functions.geo import grid_cell, is_usable
from creektally.operators.aggregates import sum_by, with_group_aggregates
from creektally.operators.columns import drop_null_rows
from creektally.operators.components import with_components
from creektally.operators.joins import union_by_name
from creektally.plans.carcasses import new_carcasses
from creektally.plans.visits import load_visits, join_to_visits

_CELL_KEYS = ("cell_x", "cell_y")


def compute_density_by_cell(
    visits: DataFrame,
    live_fish: DataFrame,
    carcasses: DataFrame,
    cells_per_degree: int = 1_000,
) -> DataFrame:
    """Count sightings, redd-building sightings, new carcasses and surveys per year and grid cell."""
    key_cols = ["parentglobalid", *grid_cell(cells_per_degree)]
    sightings = live_fish.filter(is_usable()).select(
        *key_cols,
        F.lit(1).alias("sightings"),
        (F.col("ysnReddBuilding") == YES).cast("int").alias("building_sightings"),
    )
    carcass_records = carcasses.filter(is_usable()).select(
        *key_cols, new_carcasses().alias("new_carcasses")
    )
    per_visit = sum_by(
        union_by_name([sightings, carcass_records]), ["parentglobalid", *_CELL_KEYS]
    )
    dated_counts = join_to_visits(
        per_visit, drop_null_rows(visits, "dtmDate"), "survey_year"
    )
    return sum_by(
        dated_counts.withColumn("survey_count", F.lit(1)), ["survey_year", *_CELL_KEYS]
    )


def find_spawning_grounds(
    visits: DataFrame, live_fish: DataFrame, cells_per_degree: int = 2_000
) -> DataFrame:
    """Label each grid cell that ever had a redd with its connected component of adjacent cells."""
    # Cell ids are column-major, with padding so that neighbor offsets do not wrap between columns.
    column_stride = 200 * cells_per_degree
    cells = materialize(
        get_geolocated_redds(visits, live_fish)
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("sightings"))
        .withColumn("cell", F.col("cell_x") * column_stride + F.col("cell_y"))
    )
    # Edges are undirected, so checking N, SE, E and NE covers all eight neighbors.
    neighbor_offsets = F.explode(
        F.lit([1, column_stride - 1, column_stride, column_stride + 1])
    )
    edges = materialize(
        cells.select("cell", neighbor_offsets.alias("step"))
        .select("cell", (F.col("cell") + F.col("step")).alias("neighbour"))
        .join(cells.select(F.col("cell").alias("neighbour")), "neighbour", "left_semi")
    )
    clusters = with_group_aggregates(
        with_components(cells, "cell", edges),
        ["component"],
        F.min_by("cell_x", "cell").alias("ground_x"),
        F.min_by("cell_y", "cell").alias("ground_y"),
        F.count("*").alias("ground_cells"),
        F.sum("sightings").alias("ground_sightings"),
        spread_by="cell",
    )
    return clusters.drop("cell", "component")


def spawning_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build a map layer of sightings and carcasses per year on a 0.001-degree grid."""
    return compute_density_by_cell(
        *load_visits(spark, folder, "live_fish", "carcasses")
    )


def spawning_ground_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Identify spawning grounds by clustering adjacent grid cells with redd sightings."""
    return find_spawning_grounds(*load_visits(spark, folder, "live_fish"))
