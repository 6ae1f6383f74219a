"""Observer networks. Counts can be calibrated only among observers linked by shared surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_with_cleanup, release
from creektally.operators.aggregates import sum_by, with_group_aggregates
from creektally.operators.components import with_components
from creektally.operators.joins import skew_safe_join, union_by_name
from creektally.plans.roster import get_crew_members
from creektally.plans.visits import load_visits

# Crews up to this size are exploded into partner pairs. Larger crews are counted with bitmaps.
MAX_SMALL_CREW_SIZE = 64


def compute_crew_networks(
    visits: DataFrame,
    observers: DataFrame,
    max_small_crew_size: int = MAX_SMALL_CREW_SIZE,
) -> DataFrame:
    """Compute each observer's survey count, distinct partner count and connected component."""
    named_members = (
        get_crew_members(visits, observers)
        .toDF("crew", "name")
        .filter(F.trim("name") != "")
    )
    members = materialize(
        with_group_aggregates(
            materialize(named_members),
            ["crew"],
            F.count("*").alias("crew_size"),
            F.min("name").alias("first_name"),
            spread_by="name",
        )
    )
    surveys = members.select("name", F.lit(1).alias("survey_count"))
    observer_totals = materialize_with_cleanup(
        lambda: sum_by(
            union_by_name([surveys, _count_partners(members, max_small_crew_size)]),
            ["name"],
        )
    )
    edges = members.select("first_name", "name")
    components = materialize_with_cleanup(
        with_components, observer_totals, "name", edges
    )
    release(members, observer_totals)
    networks = with_group_aggregates(
        components,
        ["component"],
        F.min("name").alias("network_id"),
        F.count("*").alias("network_size"),
        spread_by="name",
    )
    return networks.withColumnRenamed("name", "observer_name").drop("component")


def _count_partners(members: DataFrame, max_small_crew_size: int) -> DataFrame:
    """Return partial ``partners`` counts that sum to the exact distinct count for each ``name``."""
    is_small_crew = F.col("crew_size") <= max_small_crew_size
    rosters = (
        members.filter(is_small_crew)
        .groupBy("crew")
        .agg(F.collect_list("name").alias("lineup"))
    )
    pairs = (
        rosters.select(F.explode("lineup").alias("name"), "lineup")
        .select("name", F.explode("lineup").alias("partner"))
        .filter("name != partner")
        .distinct()
    )
    large_crews = members.filter(~is_small_crew)
    if large_crews.isEmpty():
        return pairs.select("name", F.lit(1).alias("partners"))
    name_indices = _assign_name_indices(large_crews)
    small_only_pairs = _filter_pairs_without_shared_crew(
        materialize(pairs), large_crews, name_indices
    )
    return union_by_name(
        [
            small_only_pairs.select("name", F.lit(1).alias("partners")),
            _reach(large_crews, name_indices),
        ]
    )


def _assign_name_indices(members: DataFrame) -> DataFrame:
    """Assign each name an index (``number``), crew count (``crews``) and crew-set hash (``circle``).

    Names are ordered by their largest crew so that the indices within a crew are close together.
    """
    # Two hash sums fingerprint the set of crews without collecting it into an array.
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "crew").cast("decimal(20,0)")) for seed in (0, 1)
    )
    name_stats = members.groupBy("name").agg(
        F.concat_ws(":", *(hash_sum.cast("string") for hash_sum in hash_sums)).alias(
            "circle"
        ),
        F.count("*").alias("crews"),
        F.max(F.struct("crew_size", "crew")).alias("largest"),
    )
    ordered = name_stats.orderBy("largest", "name").drop("largest")
    return materialize(
        ordered.withColumn("number", F.monotonically_increasing_id() + 1)
    )


def _reach(members: DataFrame, name_indices: DataFrame) -> DataFrame:
    """Count each observer's distinct ``partners`` in large crews without generating pairs.

    Each crew is encoded as one bitmap per bucket of 32,768 indices. The bitmaps are ORed together
    for each distinct set of crews (``circle``).
    """
    indexed_members = materialize(
        skew_safe_join(
            members, name_indices, ["name"], spread_by="crew", row_counts="crews"
        )
    )
    bitmaps = indexed_members.groupBy(
        "crew", F.bitmap_bucket_number("number").alias("block")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"))
    crew_sets = indexed_members.select("crew", "circle").distinct()
    partner_counts = materialize(
        skew_safe_join(crew_sets, bitmaps, ["crew"], spread_by="circle")
        .groupBy("circle", "block")
        .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("people"))
        .groupBy("circle")
        .agg((F.sum("people") - 1).alias("partners"))
    )
    return skew_safe_join(
        name_indices, partner_counts, ["circle"], spread_by="name"
    ).select("name", "partners")


def _filter_pairs_without_shared_crew(
    pairs: DataFrame, members: DataFrame, name_indices: DataFrame
) -> DataFrame:
    """Keep pairs that share no large crew, probing only from the observer with fewer crews."""
    pair_cols = ("name", "partner")
    ranked_pairs = pairs
    for side in pair_cols:
        crew_count_ranks = name_indices.select("name", F.struct("crews", "name")).toDF(
            side, f"{side}_rank"
        )
        ranked_pairs = ranked_pairs.join(crew_count_ranks, side)
    rank_cols = [f"{side}_rank" for side in pair_cols]
    join_key_exprs = {
        "rare": F.least(*rank_cols)["name"],
        "frequent": F.greatest(*rank_cols)["name"],
    }
    memberships = members.select("crew", "name")
    shared_crew_pairs = (
        ranked_pairs.withColumns(join_key_exprs)
        .join(memberships.toDF("crew", "rare"), "rare")
        .join(memberships.toDF("crew", "frequent"), ["crew", "frequent"], "left_semi")
    )
    return pairs.join(
        shared_crew_pairs.select(*pair_cols), list(pair_cols), "left_anti"
    )


def observer_crew_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group observers into networks connected by shared surveys, across all years."""
    return compute_crew_networks(*load_visits(spark, folder, "observers"))
